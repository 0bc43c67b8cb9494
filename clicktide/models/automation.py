"""Detect automated clients from the volume and timing of their events.

There are no training labels, so detection uses rule-based signals that an analyst can inspect and tune. A highly
active human may trigger one signal, so a user is flagged only for two or more, or for near-constant intervals
between events (the ``clockwork`` signal).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import flag
from clicktide.functions.times import DAY, HOUR, MINUTE, period_index
from clicktide.operators.sequences import link_events
from clicktide.operators.sessions import SESSION_GAP, filter_identified_events
from clicktide.operators.skew import scaled_shuffle_partitions
from clicktide.storage import materialize


@dataclass(frozen=True)
class AutomationThresholds:
    """Thresholds that trigger each automation signal."""

    # high_volume: event count as a multiple of the 99th percentile across all users.
    volume_ratio: float = 10.0
    # tireless: average number of clock hours with an event per active day, over a minimum number of days.
    hours_per_day: float = 8.0
    min_days: int = 3
    # marathon: duration of a single session.
    session_seconds: int = 4 * HOUR
    # bursts: event count in a single minute.
    events_per_minute: int = 60
    # clockwork: low variation in the intervals between active seconds, given enough samples. Measured as the
    # standard deviation of the log intervals, which is robust to overnight gaps. Humans score well above 1.
    pause_variation: float = 0.4
    min_pauses: int = 30


def build_activity_profiles(
    events: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return one row per user with the metrics behind the signals, aggregated by minute, then session, then user."""
    log_interval = F.log(F.nullif(F.col("second") - F.col("prev_second"), F.lit(0)))

    def flag_new_period(period_seconds: int) -> Column:
        return flag(
            ~period_index("prev_second", period_seconds).eqNullSafe(
                period_index("second", period_seconds)
            )
        )

    additive_metrics = {
        "total_events": F.col("copies"),
        "active_hours": flag_new_period(HOUR),
        "active_days": flag_new_period(DAY),
        "pauses": flag(log_interval.isNotNull()),
        "log_sum": log_interval,
        "log_squares": log_interval * log_interval,
    }
    sums = [F.sum(name).alias(name) for name in additive_metrics]
    variance = F.try_divide("log_squares", "pauses") - F.pow(
        F.try_divide("log_sum", "pauses"), 2
    )
    return (
        link_events(events, gap_seconds)
        .as_ticks()
        .withColumns(additive_metrics)
        .groupBy("user_id", "slot", "session_id", period_index("second", MINUTE))
        .agg(
            *sums, F.min("second").alias("first_sec"), F.max("second").alias("last_sec")
        )
        .groupBy("user_id", "session_id")
        .agg(
            *sums,
            F.max("total_events").alias("peak"),
            (F.max("last_sec") - F.min("first_sec")).alias("length")
        )
        .groupBy("user_id")
        .agg(
            *sums,
            F.max("peak").alias("peak_per_minute"),
            F.max("length").alias("longest_session_sec")
        )
        .select(
            "user_id",
            "total_events",
            "active_days",
            (F.col("active_hours") / F.col("active_days")).alias("hours_per_day"),
            "longest_session_sec",
            "peak_per_minute",
            "pauses",
            F.sqrt(F.abs(variance)).alias("pause_variation"),
        )
    )


def flag_automated_users(
    events: DataFrame,
    thresholds: AutomationThresholds = AutomationThresholds(),
    gap_seconds: int = SESSION_GAP,
) -> DataFrame:
    """Return each identified user's activity profile, triggered ``signals`` and ``is_automated`` flag.

    Anonymous events are excluded because they come from many different visitors.
    """
    with scaled_shuffle_partitions(events):
        profiles = materialize(
            build_activity_profiles(filter_identified_events(events), gap_seconds),
            "rhythms",
        )
    p99_events = profiles.agg(F.percentile_approx("total_events", 0.99)).first()[0]
    has_min_days = F.col("active_days") >= thresholds.min_days
    has_min_pauses = F.col("pauses") >= thresholds.min_pauses
    signals = {
        "high_volume": F.col("volume_ratio") >= thresholds.volume_ratio,
        "tireless": has_min_days & (F.col("hours_per_day") >= thresholds.hours_per_day),
        "marathon": F.col("longest_session_sec") >= thresholds.session_seconds,
        "bursts": F.col("peak_per_minute") >= thresholds.events_per_minute,
        "clockwork": has_min_pauses
        & (F.col("pause_variation") <= thresholds.pause_variation),
    }
    return profiles.withColumn(
        "volume_ratio", F.col("total_events") / F.lit(p99_events)
    ).select(
        "*",
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in signals.items())
        ).alias("signals"),
        ((sum(map(flag, signals.values())) >= 2) | signals["clockwork"]).alias(
            "is_automated"
        ),
    )


def exclude_automated_users(rows: DataFrame, user_flags: DataFrame) -> DataFrame:
    """Drop rows, such as sessions, that belong to users flagged by :func:`flag_automated_users`."""
    return rows.join(
        user_flags.filter("is_automated").select("user_id"), "user_id", "left_anti"
    )
