"""Batch queries over topic messages: publishing, decoding, validation and topic health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.columns import prevent_filter_pushdown
from clicktide.functions.payloads import parse_payload
from clicktide.jobs.messaging import (
    QUARANTINED_MESSAGE_SCHEMA,
    publish,
    screen_messages,
)
from clicktide.operators import topic_health
from clicktide.operators.messages import (
    POSITION_COLUMNS,
    decode,
    deduplicate_messages,
    payload_bytes,
    with_shifted_time,
)
from clicktide.plans.inputs import topic_events
from clicktide.sources.archive import read_archive
from clicktide.sources.tables import read_table
from clicktide.sources.topics import create_temp_topic
from clicktide.storage import create_work_dir


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a new six-partition topic and return each message's raw payload and parsed fields."""
    topic = create_temp_topic(spark)
    publish(read_table(spark, data_dir, "outbox_events"), topic)
    messages = topic.read().withColumn(
        "fields", prevent_filter_pushdown(parse_payload("payload"))
    )
    return messages.select(
        *POSITION_COLUMNS, F.col("payload").cast("string"), "fields.*"
    )


def sink_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the deduplicated archive, as after broker data loss, and return its events."""
    topic = create_temp_topic(spark)
    publish(deduplicate_messages(read_table(spark, data_dir, "event_archive")), topic)
    return decode(topic.read()).select("user_id", "event_type", "value", "event_time")


def fn_shift_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each outbox event back by its delay and flag those that move to a different one-minute window."""
    return with_shifted_time(
        read_table(spark, data_dir, "outbox_events"), "delay_seconds"
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored message into a typed event, with nulls for unparseable fields."""
    return decode(read_table(spark, data_dir, "topic_messages"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored messages into accepted and quarantined outputs and return the latter with rejection reasons."""
    work_dir = create_work_dir(spark, "screening")
    screen_messages(
        read_table(spark, data_dir, "topic_messages"),
        f"{work_dir}/accepted",
        f"{work_dir}/quarantine",
    )
    quarantined = read_archive(
        spark, f"{work_dir}/quarantine", QUARANTINED_MESSAGE_SCHEMA
    )
    return quarantined.select(
        *POSITION_COLUMNS, "reason", payload_bytes().alias("payload_bytes")
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's hourly throughput and share of messages, for sizing micro-batches."""
    return topic_health.compute_hourly_partition_load(
        read_table(spark, data_dir, "topic_messages")
    )


def payload_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which payload fields producers send and when, to detect schema drift."""
    return topic_health.profile_payload_fields(
        read_table(spark, data_dir, "topic_messages")
    )


def message_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much producer retries inflate daily event counts and value totals."""
    return topic_health.count_daily_retries(topic_events(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between event time and arrival at the topic."""
    return topic_health.estimate_lateness_percentiles(topic_events(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that could be dropped under each of ten window size and watermark delay combinations."""
    return topic_health.compare_watermarks(topic_events(spark, data_dir))
