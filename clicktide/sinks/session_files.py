"""A Parquet session table, partitioned so that a merge reads only the partitions its events can affect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.operators.session_merge import TYPE_STATE_SCHEMA, is_session_row
from clicktide.sinks.changelog import KeyedFileTable

# Reading a partition opens its snapshot and at most this many later changelog entries.
COMPACTION_INTERVAL = 8


class SessionFileTable:
    """A table of sessions with the given ``schema``. The underlying ``rows`` table also stores merge state."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.columns = StructType.fromDDL(schema).names
        self.compact_every = compact_every
        storage_schema = (
            f"{schema}, {TYPE_STATE_SCHEMA}, folder string, change_type string"
        )
        keys = ["folder", "user_id", "session_start", "rare_type"]
        self.rows = KeyedFileTable(
            spark, path, storage_schema, keys, order=["folder", "session_end"]
        )

    def version(self) -> int:
        """Return the version of the latest committed load or micro-batch, or ``NO_ENTRY`` if there is none."""
        return self.rows.version()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current sessions. See :meth:`KeyedFileTable.read` for the constraints on ``predicate``."""
        return self.rows.read(
            is_session_row() if predicate is None else is_session_row() & predicate
        ).select(self.columns)

    def written_by(self, version: int) -> DataFrame:
        """Return the sessions changed in ``version``, with ``change_type`` ``insert``, ``update`` or ``delete``."""
        changes = self.rows.written_by(version).filter(
            is_session_row() & (F.col("change_type") != "move")
        )
        return changes.select(*self.columns, "change_type")

    def apply(self, changes: DataFrame, version: int) -> None:
        """Atomically commit the changes from a merge, first compacting changed partitions if compaction is due."""
        self.rows.compact_changed_folders(self.compact_every)
        is_deleted = F.col("change_type").isin("delete", "move")
        self.rows.upsert(
            changes.hint("rebalance", "folder"), version, delete_if=is_deleted
        )

    def compact(self) -> None:
        """Rewrite the whole table, after which all its older files may be expired."""
        self.rows.compact()
