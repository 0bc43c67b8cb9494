"""Point-in-time user history features as of the start of each session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import ColumnOrName, flag
from clicktide.functions.times import WEEK, epoch_seconds
from clicktide.operators.conversion import PURCHASE
from clicktide.operators.sessions import SESSION_GAP, build_sessions


def _user_history_window():
    return Window.partitionBy("user_id").orderBy(epoch_seconds("session_start"))


def sum_prior_sessions(measure: ColumnOrName) -> Column:
    """Sum a session measure over the user's prior sessions, returning 0 for their first session."""
    return F.coalesce(
        F.sum(measure).over(
            _user_history_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )


def build_history_features(
    events: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Build one feature row per session from the user's prior sessions only, so future events cannot leak in."""
    sessions = build_sessions(
        events, gap_seconds, sums={"purchases": flag(F.col("event_type") == PURCHASE)}
    )
    previous_end = F.lag(epoch_seconds("session_end")).over(_user_history_window())
    mean_duration = F.try_divide(
        sum_prior_sessions("session_duration_sec"), F.col("session_id") - 1
    )
    return sessions.select(
        "user_id",
        "session_id",
        "session_start",
        (epoch_seconds("session_start") - previous_end).alias("idle_sec"),
        sum_prior_sessions("total_events").alias("prior_events"),
        sum_prior_sessions("is_bounce").alias("prior_bounces"),
        sum_prior_sessions("purchases").alias("prior_purchases"),
        F.count("*")
        .over(_user_history_window().rangeBetween(-WEEK, -1))
        .alias("recent_sessions"),
        mean_duration.alias("avg_prior_duration_sec"),
    )
