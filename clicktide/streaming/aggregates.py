"""Streaming aggregations over valid events. Most emit the keys updated in each micro-batch.

All are native Spark aggregations with partial (map-side) aggregation before the shuffle, so a hot key, such as a
user or a retried message with a third of the traffic, does not overload one state partition.

``lateness`` is the watermark delay: how far behind the latest event time a window stays open. Once it closes, its
state is evicted and its late events are dropped. With ``NO_WATERMARK`` no events are dropped and no state is evicted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import DAY, HOUR, MINUTE, epoch_seconds, shift_back
from clicktide.operators.activity import activity_aggregates, flatten_window
from clicktide.operators.audience import SKETCH_PRECISION
from clicktide.operators.messages import POSITION_COLUMNS
from clicktide.operators.session_merge import TYPE_STATE_SCHEMA, is_session_row
from clicktide.operators.sessions import (
    SESSION_GAP,
    count_distinct_types,
    is_bounce,
    rare_type,
    slot_index,
    event_type_aggregates,
    with_rare_types,
)

DEFAULT_LATENESS = "30 seconds"
NO_WATERMARK = None
_TWO_MILLENNIA = 730_485 * DAY

SLIDING_TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, event_count bigint, total_value bigint"
HOURLY_USERS_SCHEMA = (
    "hour_start timestamp, event_type string, event_count bigint, users bigint"
)
USER_TOTALS_SCHEMA = (
    "user_id int, event_count bigint, total_value bigint, first_event timestamp, last_event timestamp, "
    "last_event_type string"
)
CLOSED_SESSION_SCHEMA = f"user_id int, session_start timestamp, session_end timestamp, total_events bigint, {TYPE_STATE_SCHEMA}"
EVENT_SCHEMA = "user_id int, event_type string, event_time timestamp, value int"


def _with_watermark(events: DataFrame, lateness: str | None) -> DataFrame:
    return (
        events
        if lateness is NO_WATERMARK
        else events.withWatermark("event_time", lateness)
    )


def _aggregate_by_window(
    events: DataFrame,
    window: Column,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    lateness: str | None,
) -> DataFrame:
    windowed = _with_watermark(events, lateness).select("*", window)
    # Spark's watermark starts at the Unix epoch, which would close pre-1970 windows before the first event arrives.
    # Clamp their close time to just after the epoch. The metadata tells Spark which key to compare with the watermark.
    closes_at = F.greatest("window.end", F.timestamp_seconds(F.lit(1)))
    keyed = windowed.withColumns(
        {"closes_at": closes_at, "window": F.struct("window.start", "window.end")}
    )
    keyed = keyed.withMetadata("closes_at", windowed.schema["window"].metadata)
    return flatten_window(
        keyed.groupBy("closes_at", "window", *keys).agg(*agg_exprs).drop("closes_at")
    )


def aggregate_window_totals(
    events: DataFrame,
    window_seconds: int = MINUTE,
    lateness: str | None = DEFAULT_LATENESS,
) -> DataFrame:
    """Compute the total value and event count per user, event type and tumbling window."""
    window = F.window("event_time", f"{window_seconds} seconds")
    return _aggregate_by_window(
        events, window, ["user_id", "event_type"], activity_aggregates(), lateness
    )


def aggregate_sliding_totals(
    events: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
    lateness: str | None = DEFAULT_LATENESS,
) -> DataFrame:
    """Compute the site-wide total value and event count per event type and sliding window."""
    return _aggregate_by_window(
        events,
        F.window("event_time", window_duration, slide_duration),
        ["event_type"],
        activity_aggregates(),
        lateness,
    )


def aggregate_hourly_users(
    events: DataFrame, lateness: str | None = DEFAULT_LATENESS
) -> DataFrame:
    """Count events and approximate distinct users per hour and event type, with one fixed-size HLL sketch per group."""
    approx_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_PRECISION))
    agg_exprs = [F.count("*").alias("event_count"), approx_users.alias("users")]
    hourly_counts = _aggregate_by_window(
        events, F.window("event_time", "1 hour"), ["event_type"], agg_exprs, lateness
    )
    return hourly_counts.withColumnRenamed("window_start", "hour_start").drop(
        "window_end"
    )


def aggregate_user_totals(events: DataFrame) -> DataFrame:
    """Compute each user's lifetime totals and latest event type by event time, breaking ties by topic position."""
    return events.groupBy("user_id").agg(
        *activity_aggregates(),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max_by("event_type", F.struct("event_time", *POSITION_COLUMNS)).alias(
            "last_event_type"
        ),
    )


def deduplicate_events(
    events: DataFrame, lateness: str | None = NO_WATERMARK
) -> DataFrame:
    """Deduplicate events by user, type, time and value, emitting each in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of an event to one task. Instead, the state tracks the start
    times of the first and last micro-batch containing the event, and the event is new while the two are equal.
    """
    return (
        _with_watermark(events, lateness)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("user_id", "event_type", "event_time", "value")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def aggregate_closed_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Sessionize events, emitting each session once event time is ``gap_seconds`` + ``lateness`` past its last event.

    Session state has a fixed size. A session's events of each ``rare_type`` form separate session windows, which fall
    within the session and are emitted no later than it; :func:`closed_sessions` adds them to the distinct type count.

    An event that arrives after its session has closed either starts a new session or is dropped.
    Spark's watermark starts at 1970 and would drop all older events, so it is shifted 2,000 years ahead here.
    """
    rare_type_keys = F.array_distinct(F.array(F.lit(None), rare_type()))
    time_columns = {
        "true_time": F.col("event_time"),
        "event_time": shift_back("event_time", F.lit(-_TWO_MILLENNIA)),
    }
    return (
        _with_watermark(
            events.withColumns(time_columns).withColumn(
                "rare_type", F.explode(rare_type_keys)
            ),
            lateness,
        )
        .groupBy(
            "user_id",
            "rare_type",
            F.session_window("event_time", f"{gap_seconds} seconds"),
        )
        .agg(
            F.min("true_time").alias("session_start"),
            F.max("true_time").alias("session_end"),
            F.count("*").alias("total_events"),
            *event_type_aggregates(),
        )
        .drop("session_window")
    )


def closed_sessions(session_windows: DataFrame) -> DataFrame:
    """Compute per-session metrics from the stored output of :func:`aggregate_closed_sessions`."""
    first_hour = slot_index(HOUR, "session_start")
    last_hour = slot_index(HOUR, "session_end")
    rare_type_occurrences = session_windows.filter(~is_session_row()).select(
        "user_id",
        first_hour.alias("slot"),
        "rare_type",
        F.col("session_start").alias("seen"),
    )
    hours = F.when(F.col("rare_lanes").isNotNull(), F.sequence(first_hour, last_hour))
    session_slots = (
        session_windows.filter(is_session_row())
        .drop("rare_type")
        .withColumn("slot", F.explode_outer(hours))
    )
    is_within_session = F.col("seen").between(
        F.col("session_start"), F.col("session_end")
    )
    return (
        with_rare_types(session_slots, rare_type_occurrences)
        .filter(is_session_row() | is_within_session)
        .groupBy("user_id", "session_start", "session_end", "total_events")
        .agg(count_distinct_types())
        .withColumn(
            "session_duration_sec",
            epoch_seconds("session_end") - epoch_seconds("session_start"),
        )
        .withColumn("is_bounce", is_bounce())
    )
