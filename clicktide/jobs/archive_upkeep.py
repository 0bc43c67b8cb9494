"""Inspect, compact and repair event archives.

Rewrites always go to a new path and never modify the source, so a failure cannot cause data loss.
Switching readers to the new path and removing the old archive are manual steps.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide import storage
from clicktide.operators.messages import (
    POSITION_COLUMNS,
    decode,
    exclude_archived_events,
)
from clicktide.runtime import create_small_dataframe
from clicktide.sinks.archive import append_events
from clicktide.sources.archive import has_commit_log, read_archive
from clicktide.sources.tables import DECODED_EVENT_SCHEMA

ROWS_PER_FILE = 1_000_000


def summarize_partitions(
    archived_events: DataFrame, partition_column: str = "event_date"
) -> DataFrame:
    """Return the row count, distinct message count and event time range of each archive partition."""
    return archived_events.groupBy(partition_column).agg(
        F.count("*").alias("recovered_rows"),
        F.count_distinct(*POSITION_COLUMNS).alias("distinct_messages"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def count_files(
    archived_events: DataFrame, partition_column: str = "event_date"
) -> DataFrame:
    """Return the row count, value sum and data file count of each archive partition.

    The input must be read directly from files so that ``_metadata`` is available.
    """
    return archived_events.groupBy(partition_column).agg(
        F.count("*").alias("row_count"),
        F.sum("value").alias("total_value"),
        F.count_distinct("_metadata.file_path").alias("files"),
    )


def _require_new_target(archived_events: DataFrame, target_path: str) -> None:
    if storage.exists(archived_events.sparkSession, target_path):
        raise FileExistsError(
            f"{target_path} exists; an archive is only ever rewritten to a new place"
        )


def compact(
    archived_events: DataFrame,
    target_path: str,
    partition_column: str = "event_date",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact an archive into fewer files under ``target_path``, preserving its partitioning.

    The input must be read directly from files so that ``_metadata`` is available. Each partition gets
    ``ceil(row_count / rows_per_file)`` files, each written by a separate task. Rows are assigned by source file
    path and row index, which also distributes exact duplicates and is deterministic across retries.
    """
    _require_new_target(archived_events, target_path)
    partition_key = F.coalesce(F.col(partition_column).cast("string"), F.lit(""))
    row_counts = dict(archived_events.groupBy(partition_key).count().collect())
    file_allocations, total_files = [], 0
    for partition_value, row_count in row_counts.items():
        file_count = math.ceil(row_count / rows_per_file)
        file_allocations.append((partition_value, total_files, file_count))
        total_files += file_count

    spark = archived_events.sparkSession
    file_plan = create_small_dataframe(
        spark, file_allocations, "_folder string, _first_file int, _files int"
    )
    distribution_key = F.hash("_metadata.file_path") + F.col("_metadata.row_index")
    file_index = F.col("_first_file") + F.pmod("_place", "_files").cast("int")
    (
        archived_events.withColumns(
            {"_folder": partition_key, "_place": distribution_key}
        )
        .join(
            F.broadcast(file_plan), "_folder"
        )  # Safe to broadcast: one row per directory Spark has already listed
        .repartitionById(max(total_files, 1), file_index)
        .select(*archived_events.columns)
        .write.partitionBy(partition_column)
        .option("maxRecordsPerFile", 0)
        .parquet(target_path)
    )
    written_count = (
        spark.read.schema(archived_events.schema).parquet(target_path).count()
    )
    if written_count != sum(row_counts.values()):
        raise RuntimeError(
            f"{target_path} holds {written_count} rows instead of {sum(row_counts.values())}"
        )


def deduplicate(
    archived_events: DataFrame, target_path: str, grain: str = "day"
) -> None:
    """Write deduplicated events to ``target_path``, recording each one's occurrence count in ``copies``."""
    _require_new_target(archived_events, target_path)
    event_columns = archived_events.drop("copies").columns
    append_events(
        archived_events.groupBy(*event_columns).agg(F.count("*").alias("copies")),
        target_path,
        grain,
    )


def backfill_archive(
    messages: DataFrame, archive_path: str, grain: str = "day"
) -> DataFrame:
    """Decode and append messages missing from an archive, and return the added events. The backfill is idempotent.

    This fills offset gaps found by an audit, provided the topic still retains those messages, and brings a compacted
    or repaired archive up to date. Duplicate messages, which a mirrored topic may deliver, are added only once.
    """
    spark = messages.sparkSession
    if has_commit_log(spark, archive_path):
        raise ValueError(
            f"a stream writes {archive_path}, so readers would not see added files; compact it first"
        )
    archived_events = read_archive(spark, archive_path, DECODED_EVENT_SCHEMA)
    missing_messages = exclude_archived_events(
        messages, archived_events
    ).dropDuplicates(POSITION_COLUMNS)
    missing_events = storage.materialize(decode(missing_messages), "missing")
    append_events(missing_events, archive_path, grain)
    return missing_events


def summarize_backfill(
    archived_events: DataFrame, backfilled_events: DataFrame
) -> DataFrame:
    """Count archived rows, restored rows and offsets still missing per topic partition after a backfill."""
    offset_span = F.max("msg_offset") - F.min("msg_offset") + 1
    archive_counts = archived_events.groupBy("msg_partition").agg(
        F.count("*").alias("archived_rows"),
        (offset_span - F.count_distinct("msg_offset")).alias("lost_offsets"),
    )
    restored_counts = backfilled_events.groupBy("msg_partition").agg(
        F.count("*").alias("restored_rows")
    )
    report = archive_counts.join(restored_counts, "msg_partition", "left").fillna(
        {"restored_rows": 0}
    )
    return report.select(
        "msg_partition", "archived_rows", "restored_rows", "lost_offsets"
    )
