"""Parquet sinks for mutable results that are too large for a relational database.

Each write goes to its own directory and is visible only once its commit marker exists. No file is renamed, rewritten
or deleted, so writes are atomic even on object stores, and their cost is proportional to the rows they add.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide import storage

NO_ENTRY = -1
# Commit markers are sharded into directories of this many entries, so listings stay small for long-running streams.
ENTRIES_PER_DIRECTORY = 500


@dataclass(frozen=True)
class Changelog:
    """An append-only, single-writer log of row batches with increasing entry numbers, such as micro-batch IDs.

    With ``by_folder``, each entry is partitioned by the string column ``folder``, so readers can prune partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    by_folder: bool = False

    def _shelves(self) -> list[int]:
        return sorted(map(int, storage.list_names(self.spark, f"{self.path}/commits")))

    def _entries(self, shards: Iterable[int]) -> dict[int, str]:
        """Map entry number to directory name for each committed entry in the given shards."""
        names = (
            name
            for shard in shards
            for name in storage.list_names(self.spark, f"{self.path}/commits/{shard}")
        )
        return {int(name.partition("-")[0]): name for name in names}

    def numbers(self, after: int = NO_ENTRY) -> list[int]:
        """Return the committed entry numbers greater than ``after``, in ascending order."""
        shards = (
            shard
            for shard in self._shelves()
            if shard >= after // ENTRIES_PER_DIRECTORY
        )
        return sorted(
            entry_no for entry_no in self._entries(shards) if entry_no > after
        )

    def last_number(self) -> int:
        """Return the latest committed entry number, or ``NO_ENTRY`` if the log is empty."""
        for shard in reversed(self._shelves()):
            if entries := self._entries([shard]):
                return max(entries)
        return NO_ENTRY

    def append(
        self, df: DataFrame, entry_no: int, inherited: Mapping[str, str] | None = None
    ) -> bool:
        """Write ``df`` as entry ``entry_no`` and return whether this was the first commit with that number.

        Duplicate writes, such as a replayed batch, are still computed but not committed. ``inherited`` holds
        partitions of earlier entries, as returned by :meth:`folders`, to include in this entry by reference.
        """
        if entry_no < 0:
            raise ValueError("entries are numbered from 0")
        name = f"{entry_no:010d}-{uuid.uuid4().hex}"
        shard = entry_no // ENTRIES_PER_DIRECTORY
        entry_df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "entry_no", F.lit(entry_no).cast("long")
        )
        entry_dir = f"{self.path}/entries/{name}"
        if self.by_folder:
            entry_df.withColumn("of", F.col("folder")).write.partitionBy("of").parquet(
                entry_dir
            )
            added = {
                part.removeprefix("of="): f"{name}/{part}"
                for part in storage.list_names(self.spark, entry_dir)
            }
            storage.write_text(
                self.spark,
                f"{entry_dir}/_folders.json",
                json.dumps({**(inherited or {}), **added}),
            )
        else:
            entry_df.write.parquet(entry_dir)
        is_first_commit = entry_no not in self._entries([shard])
        if is_first_commit:
            storage.touch(self.spark, f"{self.path}/commits/{shard}/{name}")
        return is_first_commit

    def _names(self, entry_numbers: Sequence[int]) -> list[str]:
        entries = self._entries(
            {entry_no // ENTRIES_PER_DIRECTORY for entry_no in entry_numbers}
        )
        return [entries[entry_no] for entry_no in entry_numbers if entry_no in entries]

    def folders(self, entry_numbers: Sequence[int]) -> list[tuple[str, str]]:
        """Return a (``folder`` value, relative path) pair for each partition of the given entries."""
        manifests = (
            f"{self.path}/entries/{name}/_folders.json"
            for name in self._names(entry_numbers)
        )
        return [
            item
            for manifest in manifests
            for item in json.loads(storage.read_text(self.spark, manifest)).items()
        ]

    def read(
        self,
        entry_numbers: Sequence[int] | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read committed rows with their ``entry_no``, optionally limited to ``entry_numbers`` and ``folders``."""
        selected = self.numbers() if entry_numbers is None else entry_numbers
        if self.by_folder:
            paths = [
                path
                for partition, path in self.folders(selected)
                if folders is None or partition in folders
            ]
        else:
            paths = self._names(selected)
        reader = self.spark.read.schema(f"{self.schema}, entry_no bigint")
        return reader.parquet(*(f"{self.path}/entries/{path}" for path in paths))


class KeyedFileTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus the changes committed since.

    Snapshots are sorted by ``order`` and then by key, which lets a filter on those columns skip most files. If one
    of the keys is named ``folder``, the table is partitioned by it and can be read and compacted per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.keys, self.order = tuple(keys), tuple(order)
        self.changes = Changelog(
            spark, f"{path}/changes", f"{schema}, is_deleted boolean", "folder" in keys
        )
        self.snapshots = Changelog(spark, f"{path}/snapshots", schema, "folder" in keys)

    def version(self) -> int:
        """Return the version of the latest committed upsert, or ``NO_ENTRY`` if there is none."""
        return max(self.changes.last_number(), self.snapshots.last_number())

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys. Rows that match ``delete_if`` are deleted.

        ``version`` must be greater than the current table version, and defaults to the next version.
        """
        current = self.version()
        if version is not None and version <= current:
            raise ValueError(
                f"the table is at version {current}, so it cannot become version {version}"
            )
        changes_df = df.withColumn(
            "is_deleted", F.lit(False) if delete_if is None else delete_if
        )
        if not self.changes.append(
            changes_df, current + 1 if version is None else version
        ):
            raise RuntimeError(
                "another writer changed the table during this upsert, which was therefore not applied"
            )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted, updated or deleted in ``version``."""
        return self.changes.read([version]).drop("entry_no", "is_deleted")

    def read(
        self, predicate: Column | None = None, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in ``folders``.

        ``predicate`` is applied before deduplicating by key, so it can skip most files. Once true for a key, it
        must stay true in later versions, as a lower bound on an increasing measure does.
        """
        return self._resolve(self.version(), predicate, folders)

    def compact(self) -> None:
        """Snapshot the current rows so that readers need no older files. Safe to run concurrently with a writer.

        Older snapshots and changes are left for the operator to expire.
        """
        version = self.version()
        if version > self.snapshots.last_number():
            self.snapshots.append(
                self._resolve(version).sort(*self.order, *self.keys), version
            )

    def compact_changed_folders(self, min_changes: int) -> None:
        """Compact only the changed partitions, once there are ``min_changes`` upserts since the last snapshot."""
        version = self.version()
        base, deltas = self._writes(version)
        if len(deltas) >= min_changes:
            changed = {part for part, _ in self.changes.folders(deltas)}
            unchanged = {
                part: path
                for part, path in self.snapshots.folders(base)
                if part not in changed
            }
            df = self._resolve(version, folders=changed)
            self.snapshots.append(df.sort(*self.order, *self.keys), version, unchanged)

    def _writes(self, version: int) -> tuple[list[int], list[int]]:
        """Return the entry numbers of the base snapshot, if any, and of the changes that make up ``version``."""
        latest = self.snapshots.last_number()
        candidates = (
            [latest] if NO_ENTRY < latest <= version else self.snapshots.numbers()
        )
        base = [n for n in candidates if n <= version][-1:]
        return base, [
            n
            for n in self.changes.numbers(after=max(base, default=NO_ENTRY))
            if n <= version
        ]

    def _resolve(
        self,
        version: int,
        predicate: Column | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        base, deltas = self._writes(version)
        df = self.changes.read(deltas, folders)
        if base:
            df = df.unionByName(
                self.snapshots.read(base, folders).withColumn(
                    "is_deleted", F.lit(False)
                )
            )
        if predicate is not None:
            df = df.filter(predicate)
        if len(base + deltas) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("entry_no"))
            )
            df = (
                df.withColumn("_age", recency_rank)
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
        return df.filter(~F.col("is_deleted")).drop("entry_no", "is_deleted")
