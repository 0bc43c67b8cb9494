"""Start and monitor streaming queries.

In every function that starts a query, ``every`` is the trigger interval. ``AVAILABLE_NOW`` instead processes
all available data and then stops, which suits backfills and scheduled runs.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide import storage
from clicktide.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from clicktide.sinks.archive import PARTITION_COLUMNS, with_partition_column
from clicktide.sinks.sized_archive import SizedArchive, is_sized_archive
from clicktide.streaming.progress import latest_batch

log = logging.getLogger(__name__)

DEFAULT_TRIGGER_INTERVAL = "10 seconds"
AVAILABLE_NOW = None
_POLL_SECONDS = 0.2
_SINGLE_BATCH_INTERVAL = "100000 days"

BatchHandler = Callable[[DataFrame, int], object]

# RocksDB keeps state on executor disks and checkpoints only the changelog, so state can exceed executor memory.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike other aggregations, session windows are only partially aggregated before the shuffle if this is set.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted filesystem, Spark's default checkpoint file manager spawns shell commands for every file rename.
_MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class UpsertSink(Protocol):
    """A table with one row per key, such as a ``RelationalTable`` or ``KeyedFileTable``."""

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with existing keys."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query. It keeps its own copy of the config; session settings override the defaults."""
    defaults = {
        **_STATE_DEFAULTS,
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
    }
    if storage.is_mounted(spark, checkpoint):
        defaults |= _MOUNTED_DEFAULTS
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    trigger = (
        {"availableNow": True} if every is AVAILABLE_NOW else {"processingTime": every}
    )
    with session_settings(spark, missing_settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    folder_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to Parquet. The commit log stored with the files gives readers exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*folder_columns)
    )
    return _start(df.sparkSession, writer, checkpoint, every)


def start_archive(
    events: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    grain: str = "day",
    file_rows: int | None = None,
) -> StreamingQuery:
    """Append all events, including late and invalid ones, to a time-partitioned archive.

    By default each task writes its own files. If ``file_rows`` is set, each partition's new rows are combined into
    files of up to roughly that many rows. An archive must keep the write mode it was created with.
    """
    spark = events.sparkSession
    df = with_partition_column(events, grain)
    if file_rows is not None:
        archive = SizedArchive(spark, path, PARTITION_COLUMNS[grain], file_rows)
        return start_foreach_batch(df, archive.append, checkpoint, every)
    if is_sized_archive(spark, path):
        raise ValueError(
            f"{path} has files of a chosen size, which a commit log would hide"
        )
    return start_append_stream(df, path, checkpoint, every, [PARTITION_COLUMNS[grain]])


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch ID.

    After a failure the last batch is replayed with the same ID. For an aggregation, the handler must consume
    all rows, since the state is only committed once they have been read.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    return _start(stream.sparkSession, writer, checkpoint, every)


def start_upsert_stream(
    totals: DataFrame,
    sink: UpsertSink,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``sink``. New totals overwrite old ones, so replays are idempotent."""
    return start_foreach_batch(
        totals, lambda batch_df, _: sink.upsert(batch_df), checkpoint, every
    )


def run_one_batch(start_query: Callable[[str], StreamingQuery]) -> None:
    """Run the query started by ``start_query(every)`` for one micro-batch, or until it finds no data available."""
    query = start_query(_SINGLE_BATCH_INTERVAL)
    try:
        while not (query.awaitTermination(_POLL_SECONDS) or query.lastProgress):
            continue
    finally:
        query.stop()


def run_concurrent_streams(**query_factories: Callable[[], StreamingQuery]) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the rest and raise.

    While they run, each query's latest micro-batch is logged under the keyword name of its factory.
    """
    with ExitStack() as cleanup:
        active_queries, last_logged = {}, {}
        for name, start_query in query_factories.items():
            active_queries[name] = start_query()
            cleanup.callback(active_queries[name].stop)
        while active_queries:
            for name, query in list(active_queries.items()):
                if query.awaitTermination(_POLL_SECONDS):
                    del active_queries[name]
                batch = latest_batch(query) if log.isEnabledFor(logging.INFO) else None
                if batch and batch != last_logged.get(name):
                    log.info("%s: %s", name, batch)
                    last_logged[name] = batch
