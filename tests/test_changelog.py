import shutil
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktide import storage
from clicktide.sinks.changelog import ENTRIES_PER_DIRECTORY, Changelog, KeyedFileTable
from tests.support import assert_rows

SCHEMA = "name string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_changelog_starts_empty_and_ignores_duplicate_entry_numbers(
    spark, rows, tmp_path
):
    log = Changelog(spark, str(tmp_path), SCHEMA)
    assert_rows(log.read(), [])
    log.append(rows(("a", 1)), 0)
    assert [log.append(rows(("b", amount)), 1) for amount in (2, 3)] == [True, False]
    assert_rows(log.read(), [("a", 1, 0), ("b", 2, 1)])
    assert_rows(log.read([0, 7]), [("a", 1, 0)])


def test_upsert_keeps_latest_row_per_key_and_allows_reinsert_after_delete(
    spark, rows, tmp_path
):
    table = KeyedFileTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(rows(("a", 1), ("b", 2), (None, 3)))
    table.upsert(rows(("a", 0), ("c", 7), (None, 4)), delete_if=F.col("amount") == 0)
    assert_rows(table.read(), [("b", 2), ("c", 7), (None, 4)])
    table.upsert(rows(("a", None)))
    assert_rows(table.read(), [("a", None), ("b", 2), ("c", 7), (None, 4)])


def test_failed_upsert_leaves_table_unchanged(spark, rows, tmp_path):
    table = KeyedFileTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(rows(("a", 1)))
    failing_expr = F.when(F.col("name") == "b", F.raise_error("lost")).otherwise(
        F.col("amount")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(rows(("a", 5), ("b", 5)).withColumn("amount", failing_expr))
    assert table.version() == 0
    assert_rows(table.read(), [("a", 1)])


def test_incremental_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    schema = f"folder string, {SCHEMA}"
    table = KeyedFileTable(spark, str(tmp_path), schema, ["folder", "name"])
    table.upsert(
        spark.createDataFrame(
            [("old", "a", 1), ("new", "a", 2), ("new", None, 3), ("gone", "a", 4)],
            schema,
        )
    )
    table.compact()
    old_files = table.read(folders=["old"]).inputFiles()
    table.upsert(
        spark.createDataFrame([("new", "a", 5), ("gone", "a", 0)], schema),
        delete_if=F.col("amount") == 0,
    )
    table.compact_changed_folders(min_changes=1)
    shutil.rmtree(tmp_path / "changes")
    assert_rows(table.read(), [("old", "a", 1), ("new", "a", 5), ("new", None, 3)])
    assert_rows(table.read(folders=["old", "gone", "unknown"]), [("old", "a", 1)])
    assert table.read(folders=["old"]).inputFiles() == old_files


def test_versions_are_strictly_increasing(spark, rows, tmp_path):
    table = KeyedFileTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(rows(("a", 1)), version=5)
    with pytest.raises(ValueError, match="is at version 5"):
        table.upsert(rows(("a", 2)), version=5)
    table.upsert(rows(("a", 3)))
    assert table.version() == 6


def test_upsert_raises_on_concurrent_write_conflict(spark, rows, tmp_path, monkeypatch):
    slow_writer, fast_writer = (
        KeyedFileTable(spark, str(tmp_path), SCHEMA, ["name"]) for _ in range(2)
    )
    stale_version = slow_writer.version()
    monkeypatch.setattr(slow_writer, "version", lambda: stale_version)
    fast_writer.upsert(rows(("a", 1)))
    with pytest.raises(RuntimeError, match="another writer"):
        slow_writer.upsert(rows(("b", 2)))
    assert_rows(fast_writer.read(), [("a", 1)])


def test_skips_listing_commit_markers_older_than_snapshot(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedFileTable(spark, str(tmp_path), SCHEMA, ["name"])
    for dir_index in (0, 2, 10):
        table.upsert(
            rows((f"shelf {dir_index}", 1)),
            version=(dir_index + 1) * ENTRIES_PER_DIRECTORY - 1,
        )
    table.compact()
    list_names = Mock(wraps=storage.list_names)
    monkeypatch.setattr(storage, "list_names", list_names)
    table.upsert(rows(("shelf 0", 2)))
    assert_rows(table.read(), [("shelf 0", 2), ("shelf 2", 1), ("shelf 10", 1)])
    assert {call.args[1].rpartition("/")[2] for call in list_names.call_args_list} == {
        "commits",
        "10",
        "11",
    }


def test_changes_older_than_snapshot_can_be_expired(spark, rows, tmp_path):
    table = KeyedFileTable(spark, str(tmp_path), SCHEMA, ["name"], order=["amount"])
    table.compact()
    table.upsert(rows(("a", 1), ("b", 2), (None, 3), ("d", 4)))
    table.upsert(rows(("a", 0), ("b", 5)), delete_if=F.col("amount") == 0)
    table.compact()
    shutil.rmtree(tmp_path / "changes")
    assert_rows(table.read(), [("b", 5), (None, 3), ("d", 4)])
    table.upsert(rows((None, 6), ("d", 0)), delete_if=F.col("amount") == 0)
    assert table.version() == 2
    assert_rows(table.read(), [("b", 5), (None, 6)])
