"""Predict which users will make a return visit."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import explode_literals, flag
from clicktide.functions.times import DAY, WEEK, epoch_seconds, period_index
from clicktide.models.logistic import fit_logistic_regression
from clicktide.operators.sessions import SESSION_GAP, build_session_fragments
from clicktide.storage import materialize


def _build_user_snapshots(
    events: DataFrame, cutoff: datetime, horizon_seconds: int, gap_seconds: int
) -> DataFrame:
    """Build labelled user snapshots at the cutoff (``as_of`` 0) and one horizon earlier (``as_of`` -1)."""
    cutoff_sec = epoch_seconds(F.lit(cutoff))
    period, as_of = F.col("period"), F.col("as_of")

    def count_sessions_before(end_period: Column) -> Column:
        return F.coalesce(
            F.max(F.when(period < end_period, F.col("session_id"))), F.lit(0)
        )

    event_period = period_index(
        epoch_seconds("event_time") - cutoff_sec, horizon_seconds
    ).alias("period")
    last_seen = F.max(F.when(period < as_of, F.col("last_sec")))
    return (
        build_session_fragments(events, gap_seconds, by=[event_period])
        .withColumn("as_of", explode_literals([-1, 0]))
        .groupBy("user_id", "as_of")
        .agg(
            count_sessions_before(as_of).alias("past_sessions"),
            (count_sessions_before(as_of) - count_sessions_before(as_of - 1)).alias(
                "latest_sessions"
            ),
            (count_sessions_before(as_of - 1) - count_sessions_before(as_of - 2)).alias(
                "earlier_sessions"
            ),
            (cutoff_sec + as_of * horizon_seconds - last_seen).alias("absent_sec"),
            F.max(flag(period == as_of)).alias("returned"),
        )
        .filter(F.col("past_sessions") > 0)
    )


def predict_returns(
    events: DataFrame,
    cutoff: datetime,
    horizon_seconds: int = WEEK,
    gap_seconds: int = SESSION_GAP,
    max_inactive_horizons: int = 4,
) -> DataFrame:
    """Return the ``probability`` of a visit within the horizon, and the label, for each user seen before ``cutoff``.

    The model is trained on the snapshot from one horizon earlier, whose labels are fully observed by ``cutoff``.
    Session counts use fixed lookback windows, so they are comparable across both snapshots. Inactivity is capped
    at ``max_inactive_horizons`` horizons, so outlier timestamps such as 1970 do not distort the fit.
    """
    snapshots = materialize(
        _build_user_snapshots(events, cutoff, horizon_seconds, gap_seconds),
        "user-snapshots",
    )
    inactive_days = (
        F.least("absent_sec", F.lit(max_inactive_horizons * horizon_seconds)) / DAY
    )
    has_single_session = flag(F.col("past_sessions") == 1)
    features = [
        F.log1p("latest_sessions"),
        F.log1p("earlier_sessions"),
        F.log1p(inactive_days),
        has_single_session,
    ]
    probability = fit_logistic_regression(
        snapshots.filter(F.col("as_of") == -1), features, "returned"
    )
    return snapshots.filter(F.col("as_of") == 0).select(
        "user_id", "past_sessions", "returned", probability.alias("probability")
    )
