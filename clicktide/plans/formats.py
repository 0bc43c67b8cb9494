"""Row-level format conversions for timestamps, payloads and keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions import times
from clicktide.functions.columns import prevent_filter_pushdown
from clicktide.functions.payloads import parse_payload
from clicktide.operators.messages import POSITION_COLUMNS, encode
from clicktide.operators.sessions import with_session_key
from clicktide.sources.tables import read_table


def fn_binary_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload as a string, returning null for invalid UTF-8."""
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    return read_table(spark, data_dir, "topic_messages").select(
        *POSITION_COLUMNS, payload_text.alias("payload_text")
    )


def fn_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads with the declared schema and flag JSON objects, leaving ``event_time`` as a string."""
    messages = read_table(spark, data_dir, "topic_messages")
    parsed = messages.withColumn(
        "fields", prevent_filter_pushdown(parse_payload("payload"))
    )
    return parsed.select(
        *POSITION_COLUMNS, F.col("fields").isNotNull().alias("is_object"), "fields.*"
    )


def fn_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each outbox event to the JSON string that would be published as its payload."""
    return encode(read_table(spark, data_dir, "outbox_events")).select(
        F.col("payload").cast("string")
    )


def fn_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's raw time string and parsed timestamp (null if invalid)."""
    parsed_timestamp = times.parse_message_time("event_time").alias("instant")
    return fn_from_json(spark, data_dir).select(
        *POSITION_COLUMNS, F.col("event_time").alias("time_text"), parsed_timestamp
    )


def fn_format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outbox event's timestamp and its formatted directory label."""
    time_label = times.format_time_label("event_time").alias("event_date_time")
    return read_table(spark, data_dir, "outbox_events").select("event_time", time_label)


def fn_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site event's raw time string and epoch seconds (null if invalid)."""
    epoch_seconds = times.epoch_seconds(times.parse_site_time("event_time")).alias(
        "epoch_seconds"
    )
    return read_table(spark, data_dir, "site_events").select(
        "event_time", epoch_seconds
    )


def fn_from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored session's start to epoch seconds, then format it as a site log timestamp."""
    sessions = read_table(spark, data_dir, "session_store")
    session_starts = sessions.select(
        "session_key", times.epoch_seconds("session_start").alias("epoch_seconds")
    )
    return session_starts.withColumn(
        "start_text", times.format_site_time(F.timestamp_seconds("epoch_seconds"))
    )


def fn_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC event date of each archived row."""
    event_date = times.utc_date("event_time").alias("event_date")
    return read_table(spark, data_dir, "event_archive").select(
        *POSITION_COLUMNS, event_date
    )


def fn_concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored session key and the key recomputed from its user ID, session ID and start time."""
    sessions = read_table(spark, data_dir, "session_store").withColumnRenamed(
        "session_key", "stored_key"
    )
    return with_session_key(sessions.drop("session_date")).select(
        "stored_key", "session_key"
    )


def fn_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored session's duration from its start and end, in whole seconds and fractional minutes."""
    duration_seconds = times.epoch_seconds("session_end") - times.epoch_seconds(
        "session_start"
    )
    return read_table(spark, data_dir, "session_store").select(
        "session_key",
        duration_seconds.alias("duration_sec"),
        (duration_seconds / times.MINUTE).alias("duration_min"),
    )
