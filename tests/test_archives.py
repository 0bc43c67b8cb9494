from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from clicktide.jobs.archive_upkeep import (
    backfill_archive,
    compact,
    count_files,
    deduplicate,
    summarize_backfill,
    summarize_partitions,
)
from clicktide.operators.messages import decode
from clicktide.sinks.archive import PARTITION_COLUMNS, append_events
from clicktide.sources.archive import (
    DAILY_EVENT_SCHEMA,
    read_archive,
    read_partition,
    recover_archive,
)
from clicktide.sources.topics import FileTopic
from clicktide.streaming.runner import AVAILABLE_NOW, start_archive
from tests.support import (
    assert_rows,
    assert_results_equal,
    at,
    get_file_mtimes,
    make_messages,
    payload,
)

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def events(spark):
    return decode(make_messages(spark, [payload(3723), payload(90_000), None]))


@pytest.fixture
def crashed_archive(spark, tmp_path):
    """Build a streaming archive whose second micro-batch was written twice, the first time without a commit."""
    topic = FileTopic(spark, f"{tmp_path}/topic")

    def run_stream():
        events = decode(topic.subscribe(f"{tmp_path}/checkpoints", "earliest"))
        start_archive(
            events, f"{tmp_path}/archive", f"{tmp_path}/checkpoints/a", AVAILABLE_NOW
        ).awaitTermination()

    for offset in (0, 1):
        topic.deliver(make_messages(spark, [payload(offset)], first_offset=offset))
        run_stream()
    for log_dir in ("checkpoints/a/commits", "archive/_spark_metadata"):
        for filename in ("1", ".1.crc"):
            (tmp_path / log_dir / filename).unlink()
    run_stream()
    return tmp_path / "archive"


@pytest.mark.parametrize(
    "grain, label",
    [
        ("day", MONDAY),
        ("hour", "2026-03-02 01"),
        ("minute", "2026-03-02 01-02"),
        ("second", "2026-03-02 01-02-03"),
    ],
)
def test_reads_single_partition_with_partition_column_at_any_grain(
    spark, events, tmp_path, grain, label
):
    append_events(events, str(tmp_path), grain)
    partition_df = read_partition(spark, str(tmp_path), label, PARTITION_COLUMNS[grain])
    assert_rows(
        partition_df.select("msg_offset", PARTITION_COLUMNS[grain]), [(0, label)]
    )
    assert len(partition_df.inputFiles()) == 1
    assert read_archive(spark, str(tmp_path)).count() == 3


def test_missing_partition_returns_empty_dataframe(spark, events, tmp_path):
    empty_df = spark.createDataFrame([], DAILY_EVENT_SCHEMA)
    assert_results_equal(read_partition(spark, str(tmp_path), MONDAY), empty_df)
    append_events(events.filter("event_time IS NULL"), str(tmp_path))
    assert_results_equal(read_partition(spark, str(tmp_path), MONDAY), empty_df)
    append_events(events, str(tmp_path))
    assert_results_equal(
        read_partition(spark, str(tmp_path), date(2026, 1, 1)), empty_df
    )


def test_readers_ignore_uncommitted_batch_files(spark, crashed_archive):
    for archive_df in (
        read_archive(spark, str(crashed_archive)),
        read_partition(spark, str(crashed_archive), MONDAY),
    ):
        assert_rows(archive_df.select("msg_offset"), [(0,), (1,)])


def test_recovers_and_deduplicates_archive_with_corrupt_commit_log(
    spark, crashed_archive, tmp_path
):
    (crashed_archive / "_spark_metadata" / "0").unlink()
    mtimes_before = get_file_mtimes(crashed_archive)
    with pytest.raises(Py4JJavaError, match="_spark_metadata/0"):
        read_archive(spark, str(crashed_archive))
    recovered_df = recover_archive(spark, str(crashed_archive))
    assert_rows(summarize_partitions(recovered_df), [(MONDAY, 3, 2, at(0), at(1))])
    deduplicate(recovered_df, f"{tmp_path}/repaired")
    assert_rows(
        read_archive(spark, f"{tmp_path}/repaired").select("msg_offset", "copies"),
        [(0, 1), (1, 2)],
    )
    deduplicate(read_archive(spark, f"{tmp_path}/repaired"), f"{tmp_path}/again")
    assert_rows(
        read_archive(spark, f"{tmp_path}/again").select("msg_offset", "copies"),
        [(0, 1), (1, 1)],
    )
    assert get_file_mtimes(crashed_archive) == mtimes_before


def test_compaction_preserves_rows_and_splits_duplicates_evenly_across_files(
    spark, events, tmp_path
):
    duplicated_df = events.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.expr("if(msg_offset = 0, 300, 2)")))
    )
    for _ in range(4):
        append_events(duplicated_df.drop("copy"), f"{tmp_path}/old")
    source_df = read_archive(spark, f"{tmp_path}/old")
    compact(source_df, f"{tmp_path}/new", rows_per_file=400)
    compacted_df = read_archive(spark, f"{tmp_path}/new")
    assert_results_equal(compacted_df, source_df)
    assert_rows(
        count_files(compacted_df),
        [(MONDAY, 1200, 1200, 3), (TUESDAY, 8, 8, 1), (None, 8, None, 1)],
    )
    assert_rows(
        compacted_df.groupBy("_metadata.file_path").count().select("count"),
        [(8,)] * 2 + [(400,)] * 3,
    )


def test_failed_compaction_leaves_archive_unchanged(spark, events, tmp_path):
    append_events(events, f"{tmp_path}/old")
    mtimes_before = get_file_mtimes(tmp_path / "old")
    source_df = read_archive(spark, f"{tmp_path}/old")
    (tmp_path / "a-file").touch()
    with pytest.raises(Py4JJavaError):
        compact(source_df, f"{tmp_path}/a-file/new")
    with pytest.raises(FileExistsError):
        compact(source_df, f"{tmp_path}/old")
    assert get_file_mtimes(tmp_path / "old") == mtimes_before


def test_backfill_fills_gaps_idempotently_without_modifying_existing_files(
    spark, tmp_path
):
    messages = make_messages(
        spark, [payload(0), payload(0), None, payload(90_000), payload(5)]
    )
    append_events(decode(messages).filter("msg_offset IN (0, 3)"), str(tmp_path))
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.endswith(".parquet")
    }
    assert_rows(
        backfill_archive(messages, str(tmp_path)).select("msg_offset"),
        [(1,), (2,), (4,)],
    )
    assert backfill_archive(messages, str(tmp_path)).isEmpty()
    assert_results_equal(
        read_archive(spark, str(tmp_path)).drop("event_date"), decode(messages)
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_backfill_from_mirror_deduplicates_and_reports_missing_offsets(spark, tmp_path):
    messages = make_messages(spark, [payload(0)] * 6)
    append_events(decode(messages).filter("msg_offset IN (0, 5)"), str(tmp_path))
    mirror_df = messages.filter("msg_offset != 3").union(
        messages.filter("msg_offset < 3")
    )
    backfilled_df = backfill_archive(mirror_df, str(tmp_path))
    assert_rows(backfilled_df.select("msg_offset"), [(1,), (2,), (4,)])
    assert_rows(
        summarize_backfill(read_archive(spark, str(tmp_path)), backfilled_df),
        [(0, 5, 3, 1)],
    )


def test_backfill_rejects_archive_with_streaming_commit_log(spark, crashed_archive):
    with pytest.raises(ValueError, match="a stream writes"):
        backfill_archive(
            make_messages(spark, [None], first_offset=2), str(crashed_archive)
        )
