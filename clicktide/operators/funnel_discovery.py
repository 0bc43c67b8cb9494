"""Discover frequent funnels in sessions by sequential pattern mining, without predefined steps."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import epoch_seconds
from clicktide.operators.sessions import (
    SESSION_GAP,
    build_session_fragments,
    slot_index,
)
from clicktide.operators.skew import (
    repartition_by_row_count,
    is_hot_key,
    join_salted,
    scaled_shuffle_partitions,
)
from clicktide.storage import materialize

_SESSION = ["user_id", "session_id"]
# A funnel is keyed by the ID of its parent (prefix) funnel and by its last step.
_FUNNEL = ["parent", "event_type"]


def _build_type_occurrences(
    events: DataFrame, gap_seconds: int
) -> tuple[DataFrame, int]:
    """Return the distinct event ``seconds`` per ``session``, event type and slot, and the total session count.

    ``last_sec`` is the latest of those seconds, and ``prev_sec`` the type's latest in the session's earlier slots.
    """
    slot_key = F.struct("slot", "user_id").alias("place")
    session = F.min("row_no").over(Window.partitionBy(*_SESSION)).alias("session")
    slots = build_session_fragments(events, gap_seconds).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    slots = materialize(slots.select(slot_key, session, "events"), "slots")
    typed_events = (
        events.filter(F.col("event_type").isNotNull())
        .withColumn("slot", slot_index(gap_seconds))
        .select(slot_key, "event_type", epoch_seconds("event_time").alias("second"))
    )
    # Deduplicate hot slots (e.g. from a retry loop), whose duplicate events would otherwise skew the join.
    is_hot_slot = is_hot_key(slots, ["place"], "events")
    typed_events = typed_events.filter(~is_hot_slot).unionByName(
        typed_events.filter(is_hot_slot).distinct()
    )
    # Aggregate after the join: collect_set sorts all of a task's rows, and join tasks are bounded, unlike scan tasks.
    occurrences = (
        join_salted(typed_events, slots, "place", "events")
        .groupBy("session", "event_type", "place.slot")
        .agg(F.collect_set("second").alias("seconds"))
        .select(
            "session", "event_type", "seconds", F.array_max("seconds").alias("last_sec")
        )
        .withColumn(
            "prev_sec",
            F.lag("last_sec").over(
                Window.partitionBy("session", "event_type").orderBy("last_sec")
            ),
        )
    )
    return (
        materialize(occurrences, "sightings"),
        slots.select("session").distinct().count(),
    )


def _match_first_steps(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each event type per session, with its epoch second in ``reached``."""
    first_occurrences = occurrences.filter(F.col("prev_sec").isNull())
    return first_occurrences.select(
        "session",
        F.lit(0).alias("parent"),
        "event_type",
        F.array_min("seconds").alias("reached"),
    )


def _match_next_steps(
    matches: DataFrame, funnels: DataFrame, occurrences: DataFrame, row_count: int
) -> DataFrame:
    """Extend each session's matches of ``funnels`` with the next occurrence of each event type not yet in the funnel.

    At most one occurrence row per type is the next after a funnel's end, so the matches need no aggregation.
    """
    funnel_end = F.col("reached")
    is_next = (funnel_end <= F.col("last_sec")) & (
        F.col("prev_sec").isNull() | (F.col("prev_sec") < funnel_end)
    )
    prefix_matches = matches.join(funnels, _FUNNEL).select(
        "session", F.col("funnel").alias("parent"), "reached"
    )
    used_steps = funnels.select(
        F.col("funnel").alias("parent"), F.explode("steps").alias("event_type")
    )
    return (
        repartition_by_row_count(prefix_matches, row_count, "session")
        .join(repartition_by_row_count(occurrences, row_count, "session"), "session")
        .filter(is_next)
        .join(used_steps, _FUNNEL, "left_anti")
        .select(
            "session",
            *_FUNNEL,
            F.array_min(F.filter("seconds", lambda second: second >= funnel_end)).alias(
                "reached"
            ),
        )
    )


def _filter_frequent_funnels(
    matches: DataFrame, min_sessions: int, parents: DataFrame | None = None
) -> DataFrame:
    """Return the funnels completed by at least ``min_sessions`` sessions, with a ``funnel`` ID and ``steps`` array."""
    frequent = (
        matches.groupBy(*_FUNNEL)
        .agg(F.count("*").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
    )
    if parents is None:
        funnels = frequent.withColumns(
            {"steps": F.array("event_type"), "before": F.lit(None).cast("long")}
        )
    else:
        prefixes = parents.select(
            F.col("funnel").alias("parent"), "steps", F.col("sessions").alias("before")
        )
        funnels = frequent.join(prefixes, "parent").withColumn(
            "steps", F.array_append("steps", F.col("event_type"))
        )
    return materialize(
        funnels.withColumn("funnel", F.monotonically_increasing_id()), "funnels"
    )


def discover_funnels(
    events: DataFrame,
    min_share: float = 0.01,
    max_steps: int = 5,
    gap_seconds: int = SESSION_GAP,
) -> DataFrame:
    """Find all sequences of up to ``max_steps`` distinct event types that occur in at least ``min_share`` of sessions.

    Steps need not be consecutive, and events in the same second match in either order. ``step_rate`` is the
    conversion rate of the last step: sessions that complete the funnel over those that complete all earlier steps.

    Funnels grow one step per iteration. Only frequent funnels are extended, and only by frequent types, from each
    session's earliest completion time (``reached``). A session's events are never collected in one place.
    """
    with scaled_shuffle_partitions(events):
        occurrences, session_count = _build_type_occurrences(events, gap_seconds)
    occurrence_count = occurrences.count()
    matches = materialize(
        repartition_by_row_count(
            _match_first_steps(occurrences), occurrence_count, "session"
        ),
        "reached",
    )
    min_sessions = math.ceil(Fraction(str(min_share)) * session_count)
    levels = [_filter_frequent_funnels(matches, min_sessions)]
    frequent_occurrences = occurrences.join(
        levels[0].select("event_type"), "event_type", "left_semi"
    )
    while len(levels) < max_steps and not levels[-1].isEmpty():
        matches = _match_next_steps(
            matches,
            levels[-1],
            frequent_occurrences,
            occurrence_count + matches.count(),
        )
        # The last level's matches are only counted, so they need no materialization.
        if len(levels) + 1 < max_steps:
            matches = materialize(matches, "reached")
        levels.append(_filter_frequent_funnels(matches, min_sessions, levels[-1]))
    return reduce(DataFrame.unionByName, levels).select(
        *(
            F.get("steps", index).alias(f"step_{index + 1}")
            for index in range(max_steps)
        ),
        "sessions",
        F.try_divide("sessions", F.lit(session_count)).alias("session_share"),
        (F.col("sessions") / F.col("before")).alias("step_rate"),
    )
