"""Audience metrics: per-user activity summaries, top users and active user counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import explode_literals
from clicktide.functions.times import MINUTE, utc_date
from clicktide.operators.basics import rank_top_n
from clicktide.operators.sessions import (
    SESSION_GAP,
    count_distinct_types,
    fragments,
    is_bounce,
    assign_session_ids,
    build_session_fragments,
    event_type_aggregates,
    build_typed_fragments,
)
from clicktide.storage import materialize

# A sketch has 2**14 registers: at most 16 KB, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def summarize_user_activity(
    events: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return each user's session count, first and last event time, event count, distinct type count and time span."""
    slots = build_session_fragments(
        events, gap_seconds, measures=event_type_aggregates()
    )
    return (
        build_typed_fragments(slots, events, gap_seconds)
        .groupBy("user_id")
        .agg(
            F.max("session_id").alias("session_count"),
            F.timestamp_seconds(F.min("first_sec")).alias("first_event"),
            F.timestamp_seconds(F.max("last_sec")).alias("last_event"),
            F.sum("events").alias("total_events"),
            count_distinct_types(),
            (F.max("last_sec") - F.min("first_sec")).alias("span_sec"),
        )
        .withColumn("is_bounce", is_bounce())
    )


def get_top_users(
    events: DataFrame, count: int = 20, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return the top ``count`` users by event count, with their event share, sessions and peak events per minute."""
    if gap_seconds < MINUTE:
        raise ValueError(
            "the gap must be at least a minute, because events are counted by the minute"
        )
    user_totals = materialize(
        assign_session_ids(fragments(events, MINUTE), gap_seconds)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("total_events"),
            F.max("session_id").alias("sessions"),
            F.max("events").alias("peak_per_minute"),
        ),
        "users",
    )
    order_by = [F.desc("total_events"), F.asc_nulls_first("user_id")]
    event_share = (
        F.col("total_events") / user_totals.agg(F.sum("total_events")).scalar()
    )
    return rank_top_n(user_totals, order_by, count, "user_rank").select(
        "user_rank",
        "user_id",
        "total_events",
        event_share.alias("share"),
        "sessions",
        "peak_per_minute",
    )


def active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Return exact distinct user counts for each active date and the rolling ``window_days`` window ending on it.

    Each visit date is exploded into the dates until the user's next visit, capped at ``window_days``. Each user then
    appears at most once per date, so a plain count replaces a distinct count.
    """
    next_visit = F.lead("visit_date").over(
        Window.partitionBy("user_id").orderBy("visit_date")
    )
    last_covered_date = F.least(
        F.date_add("visit_date", window_days - 1), F.date_sub(next_visit, 1)
    )
    return (
        events.select("user_id", utc_date("event_time").alias("visit_date"))
        .distinct()
        .withColumn("last_covered", last_covered_date)
        .withColumn(
            "activity_date", F.explode(F.sequence("visit_date", "last_covered"))
        )
        .groupBy("activity_date")
        .agg(
            F.count_if(F.col("visit_date") == F.col("activity_date")).alias(
                "daily_users"
            ),
            F.count("*").alias("weekly_users"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("weekly_users"))
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of user IDs for each date."""
    # Hash first to support IDs of any type, including the empty string, which the sketch would otherwise skip.
    return events.groupBy(utc_date("event_time").alias("activity_date")).agg(
        F.count("*").alias("total_events"),
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION).alias("users_sketch"),
    )


def estimate_active_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling ``window_days`` active user counts using only the daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", explode_literals(range(window_days)))
        .groupBy(F.date_add("activity_date", F.col("age")).alias("activity_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("total_events"))).alias("total_events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users_sketch"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias(
                "weekly_users"
            ),
        )
        .filter(F.col("total_events").isNotNull())
        .withColumn("weekly_users", F.greatest("weekly_users", "daily_users"))
    )
