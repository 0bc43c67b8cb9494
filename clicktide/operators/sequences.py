"""Link each event to the same user's previous event.

Events are sorted by time and type within each (user, slot) partition. Each slot starts with a synthetic boundary
row, built from the session fragments, that summarizes the user's history. Events are therefore shuffled once, and a
high-volume user is spread over as many tasks as they have slots.

A single slot can still be a hot key, e.g. because of a retry loop. In hot slots, duplicate events are pre-aggregated
into one *tick* with a count, which limits a slot to one row per second and event type.

Boundary rows that also carry an event type take several shuffles to build. For typed events, only high-volume users
are therefore split into slots; all other users have short histories and are partitioned by user alone.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import flag, sum_or_zero
from clicktide.functions.times import MINUTE, epoch_seconds
from clicktide.operators.sessions import (
    SESSION_GAP,
    build_session_fragments,
    build_session_slots,
    slot_index,
)
from clicktide.operators.skew import (
    repartition_by_row_count,
    is_hot_key,
    is_large_key,
    join_salted,
    repeat_rows,
)
from clicktide.storage import materialize

_EVENT = ["user_id", "event_type", "event_time"]


class LinkedEvents(NamedTuple):
    """Events with ``user_id``, ``slot``, ``second`` and ``event_type``, each linked to the user's previous event.

    ``session_id`` and ``events_before`` give the position in the user's history. ``prev_second`` is the time of the
    previous event, and ``continues`` is true if that event is in the same session.
    """

    ordinary: DataFrame
    flooded: DataFrame

    def as_ticks(self) -> DataFrame:
        """Return pre-aggregated rows for counting. Each describes the first of ``copies`` duplicate events."""
        return self.ordinary.unionByName(self.flooded)

    def one_by_one(self) -> DataFrame:
        """Expand pre-aggregated rows to return one row per event."""
        is_first_copy = F.col("copy_no") == 0
        per_copy_cols = {
            "events_before": F.col("events_before") + F.col("copy_no"),
            "continues": F.col("continues") | ~is_first_copy,
            "prev_second": F.when(is_first_copy, F.col("prev_second")).otherwise(
                F.col("second")
            ),
        }
        if "prev_type" in self.flooded.columns:
            per_copy_cols["prev_type"] = F.when(
                is_first_copy, F.col("prev_type")
            ).otherwise(F.col("event_type"))
        expanded = repeat_rows(
            self.flooded, "copies", spread_by=["user_id", "second"]
        ).withColumns(per_copy_cols)
        return self.ordinary.unionByName(expanded.drop("copy_no")).drop("copies")


def _build_slot_boundary_rows(slots: DataFrame) -> DataFrame:
    """Build one row per user and slot that represents the last event before the slot and counts all earlier events."""
    user_window = Window.partitionBy("user_id").orderBy("first_sec")
    return slots.select(
        "user_id",
        "slot",
        "session_id",
        F.lag("last_sec").over(user_window).alias("second"),
        F.lag("last_type").over(user_window).alias("event_type"),
        (F.sum("events").over(user_window) - F.col("events")).alias("copies"),
        F.lag("session_id")
        .over(user_window)
        .eqNullSafe(F.col("session_id"))
        .alias("same_session"),
        F.col("events").alias("slot_events"),
    )


def _link_within_slots(
    ticks: DataFrame, boundary_rows: DataFrame, max_rows: int
) -> DataFrame:
    slot_window = Window.partitionBy("user_id", "slot").orderBy("second", "event_type")
    cumulative_window = slot_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        repartition_by_row_count(
            ticks.unionByName(boundary_rows, allowMissingColumns=True),
            max_rows,
            "user_id",
            "slot",
        )
        .withColumns(
            {
                "session_id": F.first("session_id").over(cumulative_window),
                "events_before": F.sum("copies").over(cumulative_window)
                - F.col("copies"),
                "prev_second": F.lag("second").over(slot_window),
                "prev_type": F.lag("event_type").over(slot_window),
                "continues": F.coalesce(
                    F.lag("same_session").over(slot_window), F.lit(True)
                ),
            }
        )
        .filter(F.col("same_session").isNull())
        .drop("same_session", "slot_events")
    )


def _link_events_by_slot(
    events: DataFrame, slots: DataFrame, gap_seconds: int
) -> LinkedEvents:
    boundary_rows = materialize(_build_slot_boundary_rows(slots), "slots")
    is_hot_slot = is_hot_key(boundary_rows, ["user_id", "slot"], "slot_events")
    slotted_events = events.select(
        "user_id",
        slot_index(gap_seconds).alias("slot"),
        epoch_seconds("event_time").alias("second"),
        "event_type",
    )
    hot_ticks = (
        slotted_events.filter(is_hot_slot)
        .groupBy(*slotted_events.columns)
        .agg(F.count("*").alias("copies"))
    )
    slot_row_count = F.col("slot_events") + 1
    normal_row_count, hot_row_count = boundary_rows.agg(
        *(
            sum_or_zero(F.when(condition, slot_row_count))
            for condition in (~is_hot_slot, is_hot_slot)
        )
    ).first()
    return LinkedEvents(
        _link_within_slots(
            slotted_events.filter(~is_hot_slot).withColumn("copies", F.lit(1)),
            boundary_rows.filter(~is_hot_slot),
            normal_row_count,
        ),
        _link_within_slots(hot_ticks, boundary_rows.filter(is_hot_slot), hot_row_count),
    )


def link_events(events: DataFrame, gap_seconds: int = SESSION_GAP) -> LinkedEvents:
    """Link each event to the previous one. ``events`` is read eagerly, and again when the result is evaluated."""
    slots = build_session_fragments(events, gap_seconds).withColumn(
        "last_type", F.lit(None).cast("string")
    )
    return LinkedEvents(
        *(
            df.drop("prev_type")
            for df in _link_events_by_slot(events, slots, gap_seconds)
        )
    )


def _link_typed_events_by_slot(events: DataFrame, gap_seconds: int) -> LinkedEvents:
    has_type = F.col("event_type").isNotNull()
    last_typed_event = F.max(
        F.when(has_type, F.struct("last_sec", "event_type"))
    ).alias("last")
    typed_event_count = F.sum(F.when(has_type, F.col("events"))).alias("events")
    slots = (
        build_session_slots(events, gap_seconds, [last_typed_event, typed_event_count])
        .filter(F.col("events") > 0)
        .withColumns(
            {"last_sec": F.col("last.last_sec"), "last_type": F.col("last.event_type")}
        )
    )
    return _link_events_by_slot(events.filter(has_type), slots, gap_seconds)


def _link_typed_events_by_user(
    events: DataFrame, max_rows: int, gap_seconds: int
) -> DataFrame:
    """Sessionize and link the typed events in a single shuffle, with each user's full history in one partition."""
    user_window = Window.partitionBy("user_id").orderBy("second", "event_type")
    cumulative_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    epoch_events = events.select(
        "user_id", epoch_seconds("event_time").alias("second"), "event_type"
    )
    return (
        repartition_by_row_count(epoch_events, max_rows, "user_id")
        .withColumn("pause", F.col("second") - F.lag("second").over(user_window))
        .withColumn(
            "session_id",
            1 + F.sum(flag(F.col("pause") > gap_seconds)).over(cumulative_window),
        )
        .filter(F.col("event_type").isNotNull())
        .withColumns(
            {
                "events_before": F.row_number().over(user_window).cast("long") - 1,
                "prev_second": F.lag("second").over(user_window),
                "prev_type": F.lag("event_type").over(user_window),
                "continues": F.lag("session_id")
                .over(user_window)
                .eqNullSafe(F.col("session_id")),
                "slot": slot_index(gap_seconds, F.timestamp_seconds("second")),
                "copies": F.lit(1),
            }
        )
        .drop("pause")
    )


def link_typed_events(
    events: DataFrame, gap_seconds: int = SESSION_GAP
) -> LinkedEvents:
    """Like :func:`link_events`, but adds ``prev_type``. Events with a null type are used only for sessionization."""
    user_event_counts = materialize(
        events.groupBy("user_id").agg(F.count("*").alias("events")), "users"
    )
    is_high_volume = is_large_key(user_event_counts, ["user_id"], "events")
    linked_by_slot = _link_typed_events_by_slot(
        materialize(events.filter(is_high_volume).select(_EVENT), "busy"), gap_seconds
    )
    linked_by_user = _link_typed_events_by_user(
        events.filter(~is_high_volume),
        user_event_counts.filter(~is_high_volume).agg(sum_or_zero("events")).first()[0],
        gap_seconds,
    )
    return LinkedEvents(
        linked_by_slot.ordinary.unionByName(linked_by_user), linked_by_slot.flooded
    )


def label_events(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Label each event with the time since the previous event, a new-session flag and its session ID.

    Times are epoch seconds. If several events share a session's first second, only one is flagged.
    """
    linked = link_events(events, gap_seconds).one_by_one()
    return linked.select(
        "user_id",
        "event_type",
        F.col("second").alias("event_time"),
        F.col("prev_second").alias("prev_event_time"),
        ((F.col("second") - F.col("prev_second")) / MINUTE).alias("time_diff_min"),
        flag(~F.col("continues")).alias("new_session"),
        "session_id",
    )


def with_session_count(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Add the user's total session count to each event, including sessions after the event."""
    session_counts = (
        build_session_fragments(events, gap_seconds)
        .groupBy("user_id")
        .agg(
            F.max("session_id").alias("session_count"), F.sum("events").alias("_events")
        )
    )
    return join_salted(events, session_counts, "user_id", weight="_events")
