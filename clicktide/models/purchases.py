"""Predict whether a session will contain a purchase, using features available in its first second."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import flag
from clicktide.functions.times import epoch_seconds
from clicktide.models.history import sum_prior_sessions
from clicktide.models.logistic import fit_logistic_regression
from clicktide.operators.conversion import (
    ADD_TO_CART,
    PURCHASE,
    PURCHASE_FUNNEL,
    first_event_epoch,
)
from clicktide.operators.sessions import (
    SESSION_GAP,
    build_session_fragments,
    session_span_aggregates,
)
from clicktide.storage import materialize

# Funnel steps that signal purchase intent.
INTENT_TYPES = (ADD_TO_CART, "checkout")


def _summarize_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    measures = [
        *(first_event_epoch(step).alias(step) for step in PURCHASE_FUNNEL),
        F.count_if(F.col("event_type").isin(*INTENT_TYPES)).alias("intents"),
    ]
    entry_step_flags = F.array(
        *(flag(F.min(step) == F.min("first_sec")) for step in PURCHASE_FUNNEL)
    )
    return (
        build_session_fragments(events, gap_seconds, measures=measures)
        .groupBy("user_id", "session_id")
        .agg(
            *session_span_aggregates(),
            flag(F.min(PURCHASE).isNotNull()).alias("purchased"),
            F.sum("intents").alias("intents"),
            entry_step_flags.alias("opens_with"),
        )
        .select(
            "user_id",
            "session_start",
            "session_end",
            "purchased",
            "opens_with",
            (F.col("session_id") - 1).alias("prior_sessions"),
            sum_prior_sessions("purchased").alias("prior_purchased"),
            sum_prior_sessions("intents").alias("prior_intents"),
            sum_prior_sessions("total_events").alias("prior_events"),
        )
    )


def _build_features() -> list[Column]:
    """Build session entry and user history features. Additive smoothing keeps short histories near typical values."""
    prior_sessions = F.col("prior_sessions")
    prior_events = F.col("prior_events")
    return [
        *(F.col("opens_with")[index] for index in range(len(PURCHASE_FUNNEL))),
        F.log1p(prior_sessions),
        flag(prior_sessions == 0),
        F.log((F.col("prior_purchased") + 0.5) / (prior_sessions + 5)),
        F.log((F.col("prior_intents") + 1) / (prior_events + 20)),
        F.log((prior_events + 10) / (prior_sessions + 2)),
    ]


def predict_purchases(
    events: DataFrame, cutoff: datetime, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return the purchase ``probability`` and observed label for each session starting at or after ``cutoff``.

    The model is trained on sessions known to be closed at ``cutoff``. ``prior_share``, the fraction of the
    user's prior sessions with a purchase, serves as the baseline.
    """
    sessions = materialize(_summarize_sessions(events, gap_seconds), "session-features")
    closed_before_cutoff = epoch_seconds("session_end") + gap_seconds < epoch_seconds(
        F.lit(cutoff)
    )
    probability = fit_logistic_regression(
        sessions.filter(closed_before_cutoff), _build_features(), "purchased"
    )
    return sessions.filter(F.col("session_start") >= cutoff).select(
        "user_id",
        "session_start",
        F.coalesce(F.try_divide("prior_purchased", "prior_sessions"), F.lit(0.0)).alias(
            "prior_share"
        ),
        "purchased",
        probability.alias("probability"),
    )
