"""Streaming queries that process the stored messages to completion and return their output."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.times import HOUR, utc_date
from clicktide.jobs.ingest import correct_totals, ingest, totals_in_files
from clicktide.jobs.messaging import publish, verify_archived
from clicktide.jobs.session_upkeep import (
    read_closed_sessions,
    start_closed_session_stream,
    start_session_stream,
    timed_session_table,
)
from clicktide.operators.activity import (
    WINDOW_KEY,
    WINDOW_MEASURES,
    WINDOW_TOTALS_SCHEMA,
)
from clicktide.operators.messages import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    decode,
    decode_valid_events,
)
from clicktide.operators.topic_health import consumer_lag
from clicktide.plans.inputs import utc_midnight
from clicktide.plans.outputs import (
    collect_stream_batches,
    run_to_final_state,
    snapshot_serving_totals,
)
from clicktide.runtime import session_settings, create_small_dataframe
from clicktide.sinks.changelog import Changelog
from clicktide.sinks.layouts import ACTIVITY_TABLE
from clicktide.sinks.relational import scratch_table
from clicktide.sinks.sized_archive import DEFAULT_FILE_ROWS, batch_of_file
from clicktide.sources.archive import DAILY_EVENT_SCHEMA, read_archive
from clicktide.sources.tables import read_table, stream_table
from clicktide.sources.topics import (
    DEFAULT_MAX_MESSAGES,
    START_POSITIONS,
    FileTopic,
    open_topic,
    create_temp_topic,
)
from clicktide.storage import create_work_dir
from clicktide.streaming import aggregates
from clicktide.streaming.aggregates import NO_WATERMARK, aggregate_window_totals
from clicktide.streaming.progress import PROGRESS_SCHEMA, recent_batches
from clicktide.streaming.replay import Replay, replay_by_day
from clicktide.streaming.runner import (
    AVAILABLE_NOW,
    run_one_batch,
    run_concurrent_streams,
    start_archive,
    start_foreach_batch,
    start_upsert_stream,
)

# Cutoff times for restarting the totals job and for starting the two new subscribers.
RESTART_TIME = utc_midnight("2026-03-26")
SUBSCRIPTION_TIME = utc_midnight("2026-03-27")

# Approximate number of micro-batches used to drain a backlog too large for the default rate limit.
BACKLOG_BATCHES = 8


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _create_daily_replay(spark: SparkSession, data_dir: str) -> Replay:
    return replay_by_day(
        read_table(spark, data_dir, "topic_messages"),
        f"{create_work_dir(spark, 'replay')}/days",
    )


def _read_rate_limited_stream(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    messages = read_table(spark, data_dir, "topic_messages")
    max_batch_size = max(
        DEFAULT_MAX_MESSAGES, math.ceil(messages.count() / BACKLOG_BATCHES)
    )
    topic = open_topic(spark, f"{folder}/topic", max_batch_size)
    topic.deliver(messages)
    return topic.subscribe(f"{folder}/checkpoints", "earliest")


def _offset_ranges(positions: DataFrame, *by: str) -> DataFrame:
    return positions.groupBy(*by, "msg_partition").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages into a prepopulated serving table and a new archive, and return the serving table."""
    work_dir = create_work_dir(spark, "ingest")
    initial_totals = read_table(spark, data_dir, "activity_store")
    with scratch_table(spark, ACTIVITY_TABLE) as table:
        table.append(initial_totals)
        ingest(
            _read_message_stream(spark, data_dir),
            f"{work_dir}/archive",
            table,
            f"{work_dir}/checkpoints",
            AVAILABLE_NOW,
        )
        return snapshot_serving_totals(table, started_as=initial_totals)


def publish_consume_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, consume the topic, verify the archive against it and return the serving table."""
    work_dir = create_work_dir(spark, "end-to-end")
    archive_dir = f"{work_dir}/archive"
    checkpoint_dir = f"{work_dir}/checkpoints"
    topic = create_temp_topic(spark)
    publish(read_table(spark, data_dir, "outbox_events"), topic)
    with scratch_table(spark, ACTIVITY_TABLE) as table:
        ingest(
            topic.subscribe(checkpoint_dir, "earliest"),
            archive_dir,
            table,
            checkpoint_dir,
            AVAILABLE_NOW,
        )
        verify_archived(
            topic.read(), read_archive(spark, archive_dir, DAILY_EVENT_SCHEMA)
        )
        return snapshot_serving_totals(table)


def stream_ingest_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily micro-batches, backfill late events from the archive and return the hourly serving table."""
    work_dir = create_work_dir(spark, "consumer")
    archive_dir = f"{work_dir}/archive"
    messages = _create_daily_replay(spark, data_dir).stream
    with scratch_table(spark, ACTIVITY_TABLE) as table:
        ingest(
            messages,
            archive_dir,
            table,
            f"{work_dir}/checkpoints",
            AVAILABLE_NOW,
            window_seconds=HOUR,
        )
        correct_totals(
            read_archive(spark, archive_dir, DAILY_EVENT_SCHEMA), table, HOUR
        )
        return snapshot_serving_totals(table)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream to file-based archive and totals sinks concurrently and return each sink's daily event count."""
    work_dir = create_work_dir(spark, "fanout")
    totals = totals_in_files(spark, f"{work_dir}/totals")
    ingest(
        _read_message_stream(spark, data_dir),
        f"{work_dir}/archive",
        totals,
        f"{work_dir}/checkpoints",
        AVAILABLE_NOW,
    )
    archived = read_archive(spark, f"{work_dir}/archive", DAILY_EVENT_SCHEMA)
    sink_counts = archived.select(
        "event_date", F.lit(1).alias("archived"), F.lit(0).alias("totalled")
    ).union(totals.read().select(utc_date("window_start"), F.lit(0), "event_count"))
    return sink_counts.groupBy("event_date").agg(
        F.sum("archived").alias("archived_events"),
        F.sum("totalled").alias("totalled_events"),
    )


def sink_parquet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all decoded messages into a date-partitioned archive and return its contents."""
    work_dir = create_work_dir(spark, "archive")
    events = decode(_read_message_stream(spark, data_dir))
    start_archive(
        events, f"{work_dir}/archive", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return read_archive(spark, f"{work_dir}/archive", DAILY_EVENT_SCHEMA)


def stream_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages as they arrive using a processing-time trigger, and return counts and offsets per partition."""
    work_dir = create_work_dir(spark, "periodic")
    topic = FileTopic(spark, f"{work_dir}/topic")
    events = decode(topic.subscribe(f"{work_dir}/checkpoints"))
    query = start_archive(
        events,
        f"{work_dir}/archive",
        f"{work_dir}/checkpoints/archive",
        "500 milliseconds",
    )
    try:
        topic.deliver(read_table(spark, data_dir, "topic_messages"))
        query.processAllAvailable()
    finally:
        query.stop()
    return _offset_ranges(
        read_archive(spark, f"{work_dir}/archive", DAILY_EVENT_SCHEMA)
    )


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job, restart it from its checkpoint to process newer messages and return the serving table."""
    work_dir = create_work_dir(spark, "resume")
    topic = FileTopic(spark, f"{work_dir}/topic")
    messages = read_table(spark, data_dir, "topic_messages")
    before_restart = F.col("broker_time") < RESTART_TIME
    with scratch_table(spark, ACTIVITY_TABLE) as table:
        for new_messages in (
            messages.filter(before_restart),
            messages.filter(~before_restart),
        ):
            topic.deliver(new_messages)
            totals = aggregate_window_totals(
                decode_valid_events(
                    topic.subscribe(f"{work_dir}/checkpoints", "earliest")
                )
            )
            start_upsert_stream(
                totals, table, f"{work_dir}/checkpoints/totals", AVAILABLE_NOW
            ).awaitTermination()
        return snapshot_serving_totals(table)


def stream_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the offset ranges consumed per partition by subscribers starting at ``latest`` and ``earliest``.

    Both are stopped before the later messages arrive, and then restarted.
    """
    work_dir = create_work_dir(spark, "subscribers")
    topic = FileTopic(spark, f"{work_dir}/topic")
    logs = {
        start: Changelog(spark, f"{work_dir}/{start}/log", POSITION_SCHEMA)
        for start in START_POSITIONS
    }

    def subscribe(start_from: str) -> StreamingQuery:
        checkpoint_dir = f"{work_dir}/{start_from}/checkpoints"
        positions = topic.subscribe(checkpoint_dir, start_from).select(
            *POSITION_COLUMNS
        )
        return start_foreach_batch(
            positions, logs[start_from].append, f"{checkpoint_dir}/log", AVAILABLE_NOW
        )

    messages = read_table(spark, data_dir, "topic_messages")
    before_subscription = F.col("broker_time") < SUBSCRIPTION_TIME
    for new_messages in (
        messages.filter(before_subscription),
        messages.filter(~before_subscription),
    ):
        topic.deliver(new_messages)
        run_concurrent_streams(
            latest=lambda: subscribe("latest"), earliest=lambda: subscribe("earliest")
        )
    latest, earliest = (
        log.read().withColumn("start_from", F.lit(start)) for start, log in logs.items()
    )
    return _offset_ranges(latest.union(earliest), "start_from")


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stored messages in rate-limited micro-batches and return each message's batch number."""
    work_dir = create_work_dir(spark, "capped")
    return collect_stream_batches(
        _read_rate_limited_stream(spark, data_dir, work_dir).select(*POSITION_COLUMNS),
        POSITION_SCHEMA,
    )


def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a rate-limited stream with one restart and return per-partition consumer lag after each micro-batch."""
    work_dir = create_work_dir(spark, "consumer-lag")
    events = decode(
        _read_rate_limited_stream(spark, data_dir, work_dir),
        F.current_timestamp().alias("archived_at"),
    )
    start_query = partial(
        start_archive, events, f"{work_dir}/archive", f"{work_dir}/checkpoints/archive"
    )
    run_one_batch(start_query)
    start_query(AVAILABLE_NOW).awaitTermination()
    archived = read_archive(
        spark, f"{work_dir}/archive", f"{DAILY_EVENT_SCHEMA}, archived_at timestamp"
    )
    return consumer_lag(archived, batch="archived_at")


def stream_archive_file_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive daily micro-batches with a target file size and return file statistics per batch and date partition."""
    archive_dir = create_work_dir(spark, "sized-archive")
    replay = _create_daily_replay(spark, data_dir)
    events = decode(replay.stream)
    checkpoint_dir = create_work_dir(spark, "checkpoint")
    start_archive(
        events, archive_dir, checkpoint_dir, AVAILABLE_NOW, file_rows=DEFAULT_FILE_ROWS
    ).awaitTermination()
    batch_date = replay.label_of(batch_of_file()).cast("date").alias("batch_date")
    return (
        read_archive(spark, archive_dir, DAILY_EVENT_SCHEMA)
        .select(batch_date, "event_date", "_metadata.file_path")
        .groupBy("batch_date", "event_date", "file_path")
        .count()
        .groupBy("batch_date", "event_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("files"),
            F.max("count").alias("largest_file_rows"),
        )
    )


def foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each daily micro-batch's message count and offset range per partition with a ``foreachBatch`` handler."""
    work_dir = create_work_dir(spark, "receipts")
    schema = (
        "msg_partition int, messages bigint, first_offset bigint, last_offset bigint"
    )
    changelog = Changelog(spark, f"{work_dir}/log", schema)

    def log_offset_ranges(batch: DataFrame, batch_id: int) -> None:
        changelog.append(_offset_ranges(batch), batch_id)

    positions = _create_daily_replay(spark, data_dir).stream.select(*POSITION_COLUMNS)
    start_foreach_batch(
        positions, log_offset_ranges, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return (
        changelog.read()
        .select(F.col("entry_no").alias("batch_no"), "*")
        .drop("entry_no")
    )


def stream_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals per user and event type in one-hour tumbling windows."""
    totals = aggregate_window_totals(
        decode_valid_events(_read_message_stream(spark, data_dir)), HOUR
    )
    return run_to_final_state(totals, WINDOW_TOTALS_SCHEMA, WINDOW_KEY)


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute totals over daily micro-batches, dropping events whose window is behind the watermark."""
    totals = aggregate_window_totals(
        decode_valid_events(_create_daily_replay(spark, data_dir).stream)
    )
    return run_to_final_state(totals, WINDOW_TOTALS_SCHEMA, WINDOW_KEY)


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, watermark, state and timing metrics per daily micro-batch, to size and monitor the totals job."""
    work_dir = create_work_dir(spark, "progress")
    replay = _create_daily_replay(spark, data_dir)
    table = totals_in_files(spark, f"{work_dir}/table")
    # Retain progress updates for every daily batch and the final one, with headroom for idle updates.
    with session_settings(
        spark,
        {"spark.sql.streaming.numRecentProgressUpdates": str(len(replay.labels) + 10)},
    ):
        totals = aggregate_window_totals(decode_valid_events(replay.stream))
        query = start_upsert_stream(
            totals, table, f"{work_dir}/checkpoint", AVAILABLE_NOW
        )
        query.awaitTermination()
    return create_small_dataframe(spark, recent_batches(query), PROGRESS_SCHEMA)


def stream_update_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute aggregation's changelog: running totals for the keys each daily micro-batch updated."""
    replay = _create_daily_replay(spark, data_dir)
    totals = aggregate_window_totals(
        decode_valid_events(replay.stream), lateness=NO_WATERMARK
    )
    batch_date = replay.label_of(F.col("batch_no")).cast("date").alias("batch_date")
    changelog = collect_stream_batches(totals, WINDOW_TOTALS_SCHEMA)
    return changelog.select(batch_date, *WINDOW_KEY, *WINDOW_MEASURES)


def stream_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily micro-batches, reconcile the totals with the archive and return the corrected windows."""
    work_dir = create_work_dir(spark, "correction")
    totals = totals_in_files(spark, f"{work_dir}/totals")
    ingest(
        _create_daily_replay(spark, data_dir).stream,
        f"{work_dir}/archive",
        totals,
        f"{work_dir}/checkpoints",
        AVAILABLE_NOW,
    )
    return correct_totals(
        read_archive(spark, f"{work_dir}/archive", DAILY_EVENT_SCHEMA), totals
    )


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate site-wide totals per event type in five-minute windows that slide every minute."""
    totals = aggregates.aggregate_sliding_totals(
        decode_valid_events(_read_message_stream(spark, data_dir))
    )
    return run_to_final_state(
        totals, aggregates.SLIDING_TOTALS_SCHEMA, ["window_start", "event_type"]
    )


def stream_approx_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and approximate distinct user counts per hour and event type."""
    totals = aggregates.aggregate_hourly_users(
        decode_valid_events(_read_message_stream(spark, data_dir))
    )
    return run_to_final_state(
        totals, aggregates.HOURLY_USERS_SCHEMA, ["hour_start", "event_type"]
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's lifetime totals and latest event type across daily micro-batches."""
    totals = aggregates.aggregate_user_totals(
        decode_valid_events(_create_daily_replay(spark, data_dir).stream)
    )
    return run_to_final_state(totals, aggregates.USER_TOTALS_SCHEMA, ["user_id"])


def stream_dedup_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries across daily micro-batches so each event is emitted once."""
    events = aggregates.deduplicate_events(
        decode_valid_events(_create_daily_replay(spark, data_dir).stream)
    )
    return collect_stream_batches(events, aggregates.EVENT_SCHEMA).drop("batch_no")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream and return metrics for all sessions, including open ones."""
    work_dir = create_work_dir(spark, "live-sessions")
    table = timed_session_table(spark, f"{work_dir}/table")
    events = decode_valid_events(_read_message_stream(spark, data_dir))
    start_session_stream(
        events, table, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read()


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each session in the message stream once it closes, keeping only open sessions in state."""
    work_dir = create_work_dir(spark, "closed-sessions")
    events = decode_valid_events(_read_message_stream(spark, data_dir))
    start_closed_session_stream(
        events, f"{work_dir}/archive", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return read_closed_sessions(spark, f"{work_dir}/archive")
