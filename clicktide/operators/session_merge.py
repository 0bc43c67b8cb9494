"""Incrementally merge new events into stored sessions without rereading historical events.

A stored session is treated as a longer fragment. Distinct type counts are not mergeable, so a session stores its
common types as a bitmask, and each rare type as an extra row with the user, the session start and ``rare_type``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import epoch_seconds
from clicktide.operators.sessions import (
    SESSION_GAP,
    SITE_TYPES,
    fragments,
    is_bounce,
    assign_session_ids,
    get_rare_types_by_slot,
    rare_type,
    slot_index,
    session_span_aggregates,
    event_type_aggregates,
    with_rare_types,
)
from clicktide.storage import materialize

SESSION_MEASURES_SCHEMA = (
    "session_start timestamp, session_end timestamp, total_events bigint, unique_event_types bigint, "
    "session_duration_sec bigint, is_bounce int"
)
TYPE_STATE_SCHEMA = "type_bits int, rare_lanes bigint, rare_type string"


def is_session_row() -> Column:
    """Return whether a stored row is a session row rather than a rare-type row."""
    return F.col("rare_type").isNull()


def preaggregate_events(
    events: DataFrame, gap_seconds: int = SESSION_GAP
) -> tuple[DataFrame, DataFrame]:
    """Eagerly scan ``events`` once and materialize the aggregates needed for a merge.

    Returns the fragments with :func:`event_type_aggregates`, and the first event of each rare type in each fragment.
    """
    # Each event counts toward its fragment, and rare-type events count again under their type. A common type name is
    # the sentinel for fragment rows: it cannot collide with a rare type and is a cheaper grouping key than null.
    sentinel = F.lit(SITE_TYPES[0])
    group_key = F.col("kind")
    group_keys = F.when(rare_type().isNull(), F.array(sentinel)).otherwise(
        F.array(sentinel, "event_type")
    )
    aggregated = fragments(
        events.withColumn("kind", F.explode(group_keys)),
        gap_seconds,
        [group_key],
        event_type_aggregates(),
    )
    aggregated = materialize(aggregated, "fragments")
    rare_events = aggregated.filter(group_key != sentinel).select(
        "user_id",
        group_key.alias("event_type"),
        F.timestamp_seconds("first_sec").alias("event_time"),
    )
    return aggregated.filter(group_key == sentinel).drop("kind"), rare_events


def merge_sessions(
    stored: DataFrame, new_fragments: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Merge ``stored`` sessions with ``new_fragments``, which must include :func:`event_type_aggregates`.

    ``absorbed`` lists the stored sessions merged into each result; ``changed`` flags sessions with new events.
    """
    stored_fragments = stored.filter(is_session_row()).select(
        "user_id",
        slot_index(gap_seconds, "session_start").alias("slot"),
        epoch_seconds("session_start").alias("first_sec"),
        epoch_seconds("session_end").alias("last_sec"),
        F.col("total_events").alias("events"),
        "type_bits",
        "rare_lanes",
        F.struct(*stored.columns).alias("stored"),
    )
    rare_slot = F.when(F.col("rare_lanes").isNotNull(), F.struct("slot", "rare_lanes"))
    return (
        assign_session_ids(
            stored_fragments.unionByName(new_fragments, allowMissingColumns=True),
            gap_seconds,
        )
        .groupBy("user_id", "session_id")
        .agg(
            *session_span_aggregates(),
            *(F.bit_or(name).alias(name) for name in ("type_bits", "rare_lanes")),
            F.collect_set(rare_slot).alias("rare_slots"),
            F.collect_list("stored").alias("absorbed"),
            F.bool_or(F.col("stored").isNull()).alias("changed"),
        )
    )


def assign_incremental_session_ids(merged: DataFrame, load_no: int) -> DataFrame:
    """Assign session IDs continuing from each user's latest stored session, and add load numbers and ``is_latest``.

    A late event that predates that stored session fails the load, because it would renumber historical sessions.
    """
    user_window = Window.partitionBy("user_id")
    stored_session = F.get("absorbed", 0)
    is_out_of_order = F.col("session_start") < F.max(
        stored_session["session_start"]
    ).over(user_window)
    id_offset = F.coalesce(
        F.max(stored_session["session_id"]).over(user_window) - 1, F.lit(0)
    )
    out_of_order_error = F.raise_error(
        f"load {load_no} has events from before their user's last stored session"
    )
    return merged.withColumns(
        {
            "is_latest": F.col("session_id") == F.max("session_id").over(user_window),
            "session_id": F.when(is_out_of_order, out_of_order_error).otherwise(
                F.col("session_id") + id_offset
            ),
            "first_load": F.coalesce(stored_session["first_load"], F.lit(load_no)),
            "last_load": F.when(F.col("changed"), load_no).otherwise(
                stored_session["last_load"]
            ),
        }
    )


def build_rare_type_rows(
    merged: DataFrame,
    stored: DataFrame,
    events: DataFrame,
    gap_seconds: int = SESSION_GAP,
) -> DataFrame:
    """Build one row per ``merged`` session and rare type, with the stored rows it replaces in ``absorbed``."""
    stored_rare_types = stored.filter(~is_session_row()).select(
        "user_id",
        slot_index(gap_seconds, "session_start").alias("slot"),
        "rare_type",
        F.struct("*").alias("stored"),
    )
    occurrences = stored_rare_types.unionByName(
        get_rare_types_by_slot(events, gap_seconds), allowMissingColumns=True
    )
    return (
        with_rare_types(
            merged.select("user_id", "session_start", "folder", F.inline("rare_slots")),
            occurrences,
        )
        .filter(~is_session_row())
        .groupBy("user_id", "session_start", "folder", "rare_type")
        .agg(F.collect_set("stored").alias("absorbed"))
    )


def _with_rare_type_rows(merged: DataFrame, rare_type_rows: DataFrame) -> DataFrame:
    """Count the distinct event types of each merged session, and append the rare-type rows."""
    session_key = F.struct("user_id", "session_start").alias("session")
    common_type_count = F.coalesce(F.bit_count("type_bits"), F.lit(0))
    return (
        merged.select("*", session_key)
        .join(rare_type_rows.groupBy(session_key).count(), "session", "left")
        .withColumn(
            "unique_event_types", common_type_count + F.coalesce("count", F.lit(0))
        )
        .withColumn("is_bounce", is_bounce())
        .unionByName(rare_type_rows, allowMissingColumns=True)
    )


def build_changeset(
    merged: DataFrame, stored: DataFrame, rare_type_rows: DataFrame
) -> DataFrame:
    """Build the changeset that replaces absorbed rows with the ``merged`` sessions and their ``rare_type_rows``.

    Each merged session must have a ``folder``. The output has the columns of ``stored``, where ``change_type`` is
    ``update`` for an existing session start and ``insert`` for a new one. An absorbed row is emitted with its old
    values, as a ``delete`` if its session start no longer exists or as a ``move`` if its folder changed.
    """

    def with_change_type(change_type: Column, row: Column) -> Column:
        return row.withField("change_type", change_type)

    def has_same_start_and_folder(old_row: Column) -> Column:
        return (old_row["session_start"] == F.col("session_start")) & (
            old_row["folder"] == F.col("folder")
        )

    is_update = F.array_contains("absorbed.session_start", F.col("session_start"))
    upsert = with_change_type(
        F.when(is_update, "update").otherwise("insert"), F.struct(*stored.columns)
    )
    removals = F.transform(
        F.filter("absorbed", lambda old_row: ~has_same_start_and_folder(old_row)),
        lambda old_row: with_change_type(
            F.when(
                old_row["session_start"] == F.col("session_start"), "move"
            ).otherwise("delete"),
            old_row,
        ),
    )
    changes = F.when(
        is_session_row() | ~F.exists("absorbed", has_same_start_and_folder),
        F.array_append(removals, upsert),
    ).otherwise(removals)
    rows = _with_rare_type_rows(merged, rare_type_rows).withColumn(
        "change_type", F.lit(None).cast("string")
    )
    return rows.select(F.inline(changes))
