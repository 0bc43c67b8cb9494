"""Sessionization: split each user's events into sessions wherever inactivity exceeds the session gap.

Sorting each user's events in one task fails on skewed data, such as a crawler or a null user with a third of the
rows. Instead, time is bucketed into *slots* no longer than the gap. A user's events in one slot always share a
session, so Spark can pre-aggregate them into a *fragment* before the shuffle. Only fragments are sorted per user,
and their number depends on the time range, not on event volume or event type cardinality.

*Events* here and in the other operators have ``user_id`` (of any type), ``event_type`` and a non-null
``event_time`` timestamp; :func:`normalize_events` produces this schema. Times are rounded down to whole seconds.
All events with a null ``user_id`` are treated as one user.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType, TimestampType

from clicktide.functions.columns import ColumnOrName, prevent_filter_pushdown, flag
from clicktide.functions.times import (
    MINUTE,
    epoch_seconds,
    ntz_to_utc,
    parse_site_time,
    period_index,
    utc_date,
)

# Inactivity of exactly this length continues the session; one second more starts a new one.
SESSION_GAP = 30 * MINUTE

# Maps each bounce rule to the session metric that must equal 1 for a bounce.
BOUNCE_RULES = {"single_type": "unique_event_types", "single_event": "total_events"}

# Common site and player event types. These lists only affect performance; see event_type_aggregates.
SITE_TYPES = (
    "view",
    "click",
    "scroll",
    "search",
    "add_to_cart",
    "checkout",
    "purchase",
    "signup",
    "error",
)
PLAYER_TYPES = ("play", "pause", "seek", "buffer", "stop")
_TYPE_BITS = {
    event_type: 1 << index for index, event_type in enumerate(SITE_TYPES + PLAYER_TYPES)
}
# Any other type is *rare*. Rare types are hashed into buckets, one per bit of a 64-bit integer.
_RARE_TYPE_BUCKETS = 64


def normalize_events(
    df: DataFrame,
    user: str = "user_id",
    event_type: str = "event_type",
    time: str = "event_time",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename an event table's columns to the standard schema and drop rows with a null or unparseable time.

    The time column may be a timestamp (read as UTC if it has no time zone), epoch seconds, or a site log string.
    """
    time_type = df.schema[time].dataType
    if isinstance(time_type, StringType):
        event_time = prevent_filter_pushdown(parse_site_time(time))
    elif isinstance(time_type, TimestampNTZType):
        event_time = prevent_filter_pushdown(ntz_to_utc(time))
    elif isinstance(time_type, IntegralType):
        event_time = F.timestamp_seconds(time)
    elif isinstance(time_type, TimestampType):
        event_time = F.col(time)
    else:
        raise TypeError(
            f"column {time} of type {time_type.simpleString()} is not an event time"
        )
    events = df.select(
        F.col(user).alias("user_id"),
        F.col(event_type).alias("event_type"),
        event_time.alias("event_time"),
        *keep,
    )
    return events.filter(F.col("event_time").isNotNull())


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null ``user_id``."""
    return events.filter(F.col("user_id").isNotNull())


def slot_index(slot_seconds: int, time: ColumnOrName = "event_time") -> Column:
    """Return the index of the slot that contains ``time``."""
    if slot_seconds < 1:
        raise ValueError("a session gap or slot must last at least one second")
    return period_index(epoch_seconds(time), slot_seconds)


def fragments(
    events: DataFrame,
    slot_seconds: int,
    by: Sequence[ColumnOrName] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate by user, ``slot`` and ``by`` into ``first_sec``, ``last_sec``, ``events`` and ``measures``."""
    event_sec = epoch_seconds("event_time")
    return events.groupBy("user_id", slot_index(slot_seconds).alias("slot"), *by).agg(
        F.min(event_sec).alias("first_sec"),
        F.max(event_sec).alias("last_sec"),
        F.count("*").alias("events"),
        *measures,
    )


def rare_type() -> Column:
    """Return the event type if it is rare, otherwise null."""
    return F.when(~F.col("event_type").isin(*_TYPE_BITS), F.col("event_type")).alias(
        "rare_type"
    )


def _lane(event_type: Column) -> Column:
    return F.when(
        event_type.isNotNull(), F.pmod(F.hash(event_type), F.lit(_RARE_TYPE_BUCKETS))
    )


def event_type_aggregates() -> list[Column]:
    """Return two fixed-size bitmask aggregates: the common types present, and the hash buckets with a rare type."""
    type_to_bit = F.map_from_arrays(
        F.lit(list(_TYPE_BITS)), F.lit(list(_TYPE_BITS.values()))
    )
    bucket_bit = F.call_function("shiftleft", F.lit(1).cast("long"), _lane(rare_type()))
    return [
        F.bit_or(F.try_element_at(type_to_bit, "event_type")).alias("type_bits"),
        F.bit_or(bucket_bit).alias("rare_lanes"),
    ]


def get_rare_types_by_slot(events: DataFrame, slot_seconds: int) -> DataFrame:
    """Return the distinct ``rare_type`` values for each user and ``slot``."""
    is_rare = ~F.col("event_type").isin(*_TYPE_BITS)
    return (
        events.filter(is_rare)
        .select("user_id", slot_index(slot_seconds).alias("slot"), rare_type())
        .distinct()
    )


def with_rare_types(slots: DataFrame, rare_types: DataFrame) -> DataFrame:
    """Return each row of ``slots`` with a null ``rare_type``, plus a copy per rare type for its user and ``slot``.

    The join runs after the slots are sorted, so a client that sends a unique type per event cannot overload a task.
    The join key includes the hash bucket from ``rare_lanes``, which distributes even a single slot's rare types.
    """
    bucket_mask = F.col("rare_lanes")
    buckets = F.filter(
        F.sequence(F.lit(0), F.lit(_RARE_TYPE_BUCKETS - 1)),
        lambda i: F.bit_get(bucket_mask, i) == 1,
    )
    null_bucket = F.lit(None).cast("int")
    exploded = slots.withColumn(
        "_lane",
        F.explode_outer(
            F.when(bucket_mask.isNotNull(), F.array_append(buckets, null_bucket))
        ),
    )
    type_lookup = rare_types.withColumnsRenamed({"user_id": "_user", "slot": "_slot"})
    same_slot = F.col("user_id").eqNullSafe(F.col("_user")) & (
        F.col("slot") == F.col("_slot")
    )
    joined = exploded.join(
        type_lookup, same_slot & (F.col("_lane") == _lane(F.col("rare_type"))), "left"
    )
    return joined.drop("_lane", "_user", "_slot")


def build_typed_fragments(
    slots: DataFrame, events: DataFrame, slot_seconds: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Add a row per rare type to the fragments in ``slots``, for use with :func:`count_distinct_types`.

    ``slots`` holds fragments with session IDs and :func:`event_type_aggregates`. The ``events`` and ``sums``
    columns are null in the added rows to avoid double counting.
    """
    masked_measures = {
        name: F.when(F.col("rare_type").isNull(), F.col(name))
        for name in ("events", *sums)
    }
    return with_rare_types(
        slots, get_rare_types_by_slot(events, slot_seconds)
    ).withColumns(masked_measures)


def count_distinct_types() -> Column:
    """Return an aggregate that counts the distinct non-null event types in typed fragments."""
    common_type_count = F.coalesce(F.bit_count(F.bit_or("type_bits")), F.lit(0))
    return (common_type_count + F.count_distinct("rare_type")).alias(
        "unique_event_types"
    )


def assign_session_ids(
    intervals: DataFrame, gap_seconds: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``session_id``, numbered from 1 per user and ``by``, to intervals that each lie within one session.

    An interval spans ``first_sec`` to ``last_sec``. Intervals may overlap, so the input can contain both fragments
    and whole sessions.
    """
    user_window = Window.partitionBy("user_id", *by).orderBy("first_sec")
    max_prior_end = F.max("last_sec").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = flag(
        max_prior_end.isNull() | (F.col("first_sec") - max_prior_end > gap_seconds)
    )
    return intervals.withColumn("session_id", F.sum(is_new_session).over(user_window))


def build_session_fragments(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP,
    by: Sequence[ColumnOrName] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Build fragments with a ``session_id``. Grouping them by user and any other columns needs no extra shuffle."""
    return assign_session_ids(fragments(events, gap_seconds, by, measures), gap_seconds)


def build_session_slots(
    events: DataFrame, gap_seconds: int, measures: Sequence[Column]
) -> DataFrame:
    """Build one row per user and slot with ``session_id``, time bounds and ``measures`` over its per-type fragments.

    Use this for string-valued measures. Spark would sort all events to aggregate those from the events directly.
    """
    bounds = F.min("first_sec").alias("first_sec"), F.max("last_sec").alias("last_sec")
    slots = (
        fragments(events, gap_seconds, by=["event_type"])
        .groupBy("user_id", "slot")
        .agg(*bounds, *measures)
    )
    return assign_session_ids(slots, gap_seconds)


def _sum_aggregates(sums: Mapping[str, ColumnOrName]) -> list[Column]:
    return [F.sum(column).alias(name) for name, column in sums.items()]


def session_span_aggregates() -> list[Column]:
    """Return aggregates that compute a session's start, end, event count and duration from its intervals."""
    return [
        F.timestamp_seconds(F.min("first_sec")).alias("session_start"),
        F.timestamp_seconds(F.max("last_sec")).alias("session_end"),
        F.sum("events").alias("total_events"),
        (F.max("last_sec") - F.min("first_sec")).alias("session_duration_sec"),
    ]


def is_bounce(rule: str = "single_type") -> Column:
    """Return 1 if a session has one distinct event type (or one event, under ``single_event``), otherwise 0."""
    if rule not in BOUNCE_RULES:
        raise ValueError(
            f"unknown bounce rule {rule!r}; choose from {list(BOUNCE_RULES)}"
        )
    return flag(F.col(BOUNCE_RULES[rule]) == 1)


def build_session_spans(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP,
    sums: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Build sessions without event type metrics, which is cheaper when only times and counts are needed."""
    sums = sums or {}
    return (
        build_session_fragments(events, gap_seconds, measures=_sum_aggregates(sums))
        .groupBy("user_id", "session_id")
        .agg(*session_span_aggregates(), *(F.sum(name).alias(name) for name in sums))
    )


def build_sessions(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP,
    sums: Mapping[str, ColumnOrName] | None = None,
    bounce_rule: str = "single_type",
) -> DataFrame:
    """Build one row per session with its ID, time bounds, event count, distinct type count, duration and bounce flag.

    ``sums`` maps additional output column names to per-event expressions that are summed over each session.
    """
    sums = sums or {}
    slots = build_session_fragments(
        events, gap_seconds, measures=[*event_type_aggregates(), *_sum_aggregates(sums)]
    )
    return (
        build_typed_fragments(slots, events, gap_seconds, list(sums))
        .groupBy("user_id", "session_id")
        .agg(
            *session_span_aggregates(),
            count_distinct_types(),
            *(F.sum(name).alias(name) for name in sums),
        )
        .select(
            "user_id",
            "session_id",
            "session_start",
            "session_end",
            "total_events",
            "unique_event_types",
            "session_duration_sec",
            is_bounce(bounce_rule).alias("is_bounce"),
            *sums,
        )
    )


def session_date() -> Column:
    """Return the session's date, defined as the UTC date of its start."""
    return utc_date("session_start").alias("session_date")


def session_key() -> Column:
    """Return the ``user_id-session_id-session_date`` key used in outputs. A null ``user_id`` is omitted from it."""
    return F.concat_ws("-", "user_id", "session_id", "session_date").alias(
        "session_key"
    )


def with_session_key(sessions: DataFrame) -> DataFrame:
    """Add ``session_date`` and ``session_key``."""
    return sessions.select("*", session_date()).select("*", session_key())
