"""Repair a session table that was loaded one day at a time, without reading its source events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import epoch_seconds
from clicktide.operators.sessions import (
    SESSION_GAP,
    assign_session_ids,
    slot_index,
    session_span_aggregates,
    with_session_key,
)
from clicktide.operators.skew import join_salted
from clicktide.sinks.archive import write_partitions
from clicktide.storage import materialize

REPAIRED_SESSION_SCHEMA = (
    "user_id string, session_id bigint, session_start timestamp, session_end timestamp, session_duration_sec bigint, "
    "session_date date, session_key string, pieces bigint, total_events bigint"
)


def merge_adjacent_sessions(
    stored_sessions: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap_seconds`` apart, and reassign their IDs and keys.

    ``pieces`` counts the merged rows, and ``slots`` lists the time slots they start in. ``total_events`` sums their
    event counts. It is null if a count is missing or two rows share a second, where events may be double-counted.
    """
    start_sec = epoch_seconds("session_start")
    end_sec = epoch_seconds("session_end")
    event_count = F.col("total_events")
    sum_aggs = [F.sum(name).alias(name) for name in ("events", "pieces")]

    def flag_overlaps(df: DataFrame, *partition_cols: str) -> DataFrame:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy("first_sec")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumn(
            "unsure",
            F.col("unsure")
            | (F.col("first_sec") <= F.max("last_sec").over(preceding_rows)),
        )

    # Pre-aggregate by start second and then by slot, so the time range bounds the number of rows sorted per user.
    slot = slot_index(gap_seconds, "session_start").alias("slot")
    by_second = stored_sessions.groupBy(
        "user_id", slot, start_sec.alias("first_sec")
    ).agg(
        F.max(end_sec).alias("last_sec"),
        F.sum(event_count).alias("events"),
        F.count("*").alias("pieces"),
        ((F.count("*") > 1) | F.bool_or(event_count.isNull())).alias("unsure"),
    )
    bound_aggs = F.min("first_sec").alias("first_sec"), F.max("last_sec").alias(
        "last_sec"
    )
    is_count_uncertain = F.coalesce(F.bool_or("unsure"), F.lit(False)).alias("unsure")
    by_slot = (
        flag_overlaps(by_second, "user_id", "slot")
        .groupBy("user_id", "slot")
        .agg(*bound_aggs, *sum_aggs, is_count_uncertain)
    )
    sessions = (
        flag_overlaps(assign_session_ids(by_slot, gap_seconds), "user_id")
        .groupBy("user_id", "session_id")
        .agg(
            *session_span_aggregates(),
            sum_aggs[1],
            is_count_uncertain,
            F.collect_list(F.struct("slot", "pieces")).alias("slots")
        )
        .withColumn("total_events", F.when(~F.col("unsure"), event_count))
    )
    return with_session_key(sessions.drop("unsure"))


def repair_sessions(
    stored_sessions: DataFrame,
    target_path: str,
    key_map_path: str,
    quarantine_path: str,
    gap_seconds: int = SESSION_GAP,
) -> None:
    """Write three new directories: merged sessions by date, each valid row's old and new key, and the invalid rows.

    A row is invalid if its start or end is null or it ends before it starts. Timestamps are compared in whole seconds.
    """
    is_valid = F.coalesce(
        epoch_seconds("session_start") <= epoch_seconds("session_end"), F.lit(False)
    )
    valid_sessions = stored_sessions.filter(is_valid)
    merged_sessions = materialize(
        merge_adjacent_sessions(valid_sessions, gap_seconds), "rejoined"
    )
    write_partitions(merged_sessions.drop("slots"), target_path, "session_date")

    join_key = F.struct("user_id", "slot").alias("place")
    new_keys = merged_sessions.select(
        "user_id", "session_key", F.inline("slots")
    ).select(join_key, "session_key", "pieces")
    slotted_sessions = valid_sessions.withColumn(
        "slot", slot_index(gap_seconds, "session_start")
    )
    old_keys = slotted_sessions.select(
        join_key, F.col("session_key").alias("old_session_key")
    )
    join_salted(old_keys, new_keys, "place", "pieces").drop("place").write.parquet(
        key_map_path
    )
    stored_sessions.filter(~is_valid).hint("rebalance").write.parquet(quarantine_path)
