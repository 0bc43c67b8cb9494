"""Helpers for reading the output of a query's batch job or stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.activity import WINDOW_KEY, WINDOW_MEASURES
from clicktide.sinks.changelog import Changelog, KeyedFileTable
from clicktide.sinks.relational import RelationalTable
from clicktide.storage import materialize, create_work_dir
from clicktide.streaming.runner import (
    AVAILABLE_NOW,
    start_foreach_batch,
    start_upsert_stream,
)


def snapshot_serving_totals(
    table: RelationalTable, started_as: DataFrame | None = None
) -> DataFrame:
    """Materialize a serving table's totals so they remain readable after the table is dropped.

    If the table's initial rows are passed as ``started_as``, rows that retain an initial id report it as ``stored_id``.
    """
    if started_as is None:
        return materialize(table.read().select(*WINDOW_KEY, *WINDOW_MEASURES), "served")
    snapshot = materialize(
        table.read().select(*WINDOW_KEY, *WINDOW_MEASURES, "id"), "served"
    )
    initial_ids = started_as.select("id", F.col("id").alias("stored_id"))
    return snapshot.join(initial_ids, "id", "left").drop("id")


def run_to_final_state(
    totals: DataFrame, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregation over all available input and return the latest row for each key."""
    work_dir = create_work_dir(totals.sparkSession, "live-table")
    table = KeyedFileTable(totals.sparkSession, f"{work_dir}/table", schema, keys)
    start_upsert_stream(
        totals, table, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read()


def collect_stream_batches(stream: DataFrame, schema: str) -> DataFrame:
    """Run a stream over all available input and return every emitted row with its ``batch_no``."""
    work_dir = create_work_dir(stream.sparkSession, "changelog")
    changelog = Changelog(stream.sparkSession, f"{work_dir}/log", schema)
    start_foreach_batch(
        stream, changelog.append, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return changelog.read().withColumnRenamed("entry_no", "batch_no")
