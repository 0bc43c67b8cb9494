"""Predict a user's next event type within a session from the current event type."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import epoch_seconds
from clicktide.operators.paths import count_linked_transitions
from clicktide.operators.sequences import link_typed_events
from clicktide.operators.sessions import SESSION_GAP, slot_index
from clicktide.operators.skew import join_salted
from clicktide.storage import materialize


def _most_frequent_next_type() -> Column:
    return F.min_by("to_type", F.struct(-F.col("transitions"), "to_type"))


def predict_next_events(
    events: DataFrame, cutoff: datetime, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return a ``predicted_type`` for each typed event at or after ``cutoff`` that has a successor in its session.

    The prediction is the type's most frequent successor before ``cutoff``. Unseen types fall back to the most
    frequent successor overall. ``next_type`` is the label. The model is materialized before the join, so Spark
    broadcasts it only if its actual size is small. Otherwise salting spreads frequent event types across tasks.
    """
    linked = link_typed_events(events, gap_seconds)
    # The slot predicates are logically redundant, but Spark can push them down before sorting high-volume users.
    cutoff_slot = slot_index(gap_seconds, F.lit(cutoff))
    cutoff_sec = epoch_seconds(F.lit(cutoff))
    training_data = linked.as_ticks().filter(
        (F.col("slot") <= cutoff_slot) & (F.col("second") < cutoff_sec)
    )
    counts = materialize(
        count_linked_transitions(training_data).dropna(), "transitions"
    )
    top_successors = counts.groupBy(F.col("from_type").alias("event_type")).agg(
        _most_frequent_next_type().alias("favourite"),
        F.sum("transitions").alias("transitions"),
    )
    fallback = (
        counts.groupBy("to_type")
        .agg(F.sum("transitions").alias("transitions"))
        .agg(_most_frequent_next_type())
    )
    scoring_data = (
        linked.one_by_one()
        .filter(
            (F.col("slot") >= cutoff_slot)
            & (F.col("prev_second") >= cutoff_sec)
            & F.col("continues")
        )
        .select(
            "user_id",
            F.col("events_before").alias("event_no"),
            F.col("prev_type").alias("event_type"),
            F.col("event_type").alias("next_type"),
        )
    )
    return join_salted(
        scoring_data, top_successors, "event_type", weight="transitions"
    ).select(
        *scoring_data.columns,
        F.coalesce("favourite", fallback.scalar()).alias("predicted_type")
    )
