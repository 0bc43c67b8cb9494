from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from clicktide.functions.times import utc_date
from clicktide.jobs.session_upkeep import (
    read_closed_sessions,
    start_closed_session_stream,
    start_session_stream,
    timed_session_table,
)
from clicktide.operators.messages import decode, decode_valid_events
from clicktide.plans.streams import (
    stream_archive_file_control,
    stream_consumer_lag,
    stream_progress,
    stream_rate_limit,
)
from clicktide.plans.streams_sql import STREAM_WATERMARK
from clicktide.sinks.changelog import Changelog, KeyedFileTable
from clicktide.sources.archive import read_archive
from clicktide.sources.tables import MESSAGE_SCHEMA, read_table
from clicktide.sources.topics import FileTopic
from clicktide.streaming import aggregates
from clicktide.streaming.runner import (
    AVAILABLE_NOW,
    start_foreach_batch,
    start_upsert_stream,
)
from tests.support import (
    ORIGIN,
    assert_rows,
    assert_results_equal,
    at,
    make_messages,
    payload,
    collect_sorted_rows,
    run_sql,
    tables_at,
)

DAY = 86_400


class TopicHarness:
    """File-backed test topic that supports incremental publishing and holds one consumer's checkpoints."""

    def __init__(self, spark, folder):
        self.spark, self.sent = spark, 0
        self.topic = FileTopic(spark, f"{folder}/topic")
        self.checkpoints = folder / "checkpoints"
        self.checkpoint = f"{self.checkpoints}/totals"

    def send(self, *payloads):
        self.topic.deliver(
            make_messages(self.spark, payloads, first_offset=self.sent).coalesce(1)
        )
        self.sent += len(payloads)

    def messages(self, start_from="earliest"):
        return self.topic.subscribe(str(self.checkpoints), start_from)

    def events(self):
        return decode_valid_events(self.messages())

    def forget_commits_from(self, batch_no):
        """Roll back the checkpoint to simulate a crash after this batch was written but before it was committed."""
        for log_dir, first_deleted_batch in (
            ("commits", batch_no),
            ("offsets", batch_no + 1),
        ):
            for entry in (self.checkpoints / "totals" / log_dir).iterdir():
                if (
                    int(entry.name.strip(".").removesuffix(".crc"))
                    >= first_deleted_batch
                ):
                    entry.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return TopicHarness(spark, tmp_path)


def collect_micro_batches(stream, checkpoint) -> list[list[tuple]]:
    batches = []
    start_foreach_batch(
        stream,
        lambda df, _: batches.append(collect_sorted_rows(df)),
        str(checkpoint),
        AVAILABLE_NOW,
    ).awaitTermination()
    return batches


def test_first_batch_does_not_drop_pre_epoch_events_as_late(feed):
    epoch = -ORIGIN.timestamp()
    feed.send(payload(epoch - 1), payload(epoch - 90), payload(epoch))
    totals = aggregates.aggregate_sliding_totals(feed.events(), "2 minutes").select(
        "window_start", "event_count"
    )
    counts = {-180: 1, -120: 2, -60: 2, 0: 1}
    assert collect_micro_batches(totals, feed.checkpoint)[0] == [
        (at(epoch + start), count) for start, count in counts.items()
    ]


@pytest.mark.parametrize(
    "start_from, first_run", [("latest", []), ("earliest", [[(0,), (1,)]])]
)
def test_starting_offset_applies_only_to_first_run(feed, start_from, first_run):
    feed.send(None, None)
    assert collect_micro_batches(
        feed.messages(start_from).select("msg_offset"), feed.checkpoint
    ) in (first_run, [first_run])
    feed.send(None)
    assert collect_micro_batches(
        feed.messages("latest").select("msg_offset"), feed.checkpoint
    ) == [[(2,)]]
    with pytest.raises(ValueError, match="unknown starting position"):
        feed.messages("middle")


def test_deduplicates_events_across_restarts_and_replays(spark, feed, tmp_path):
    changelog = Changelog(spark, f"{tmp_path}/log", aggregates.EVENT_SCHEMA)

    def run_stream():
        events = aggregates.deduplicate_events(feed.events())
        start_foreach_batch(
            events, changelog.append, feed.checkpoint, AVAILABLE_NOW
        ).awaitTermination()

    reserialized_duplicate = b'{"event_type":"play","event_time":"2026-03-02T01:00:00+01:00","user_id":1,"try":2}'
    feed.send(payload(0, value=None), payload(0, value=None), payload(DAY))
    run_stream()
    feed.send(reserialized_duplicate, payload(0, value=0), payload(DAY))
    run_stream()
    feed.forget_commits_from(1)
    run_stream()
    assert_rows(
        changelog.read().select("event_time", "value"),
        [(at(0), None), (at(0), 0), (at(DAY), 1)],
    )


def test_user_totals_persist_across_restarts_and_handle_out_of_order_events(
    spark, feed, tmp_path
):
    table = KeyedFileTable(
        spark, f"{tmp_path}/users", aggregates.USER_TOTALS_SCHEMA, ["user_id"]
    )
    first_batch = [
        payload(50, kind="seek"),
        payload(50, kind="pause"),
        payload(1, user=2, value=None),
    ]
    for payloads in (first_batch, [payload(10, kind="stop", value=5)]):
        feed.send(*payloads)
        totals = aggregates.aggregate_user_totals(feed.events())
        start_upsert_stream(
            totals, table, feed.checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert_rows(
        table.read(),
        [(1, 3, 7, at(10), at(50), "pause"), (2, 1, None, at(1), at(1), "play")],
    )


def test_open_sessions_continue_across_restarts_and_replays(spark, feed, tmp_path):
    table = timed_session_table(spark, f"{tmp_path}/sessions")

    def run_stream():
        start_session_stream(
            feed.events(), table, feed.checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return table.read().select(
            "session_start", "session_end", "total_events", "is_bounce"
        )

    feed.send(payload(0), payload(3600))
    assert_rows(run_stream(), [(at(0), at(0), 1, 1), (at(3600), at(3600), 1, 1)])
    feed.send(payload(1800, kind="pause"), payload(5401))
    run_stream()
    feed.forget_commits_from(1)
    assert_rows(run_stream(), [(at(0), at(3600), 3, 0), (at(5401), at(5401), 1, 1)])
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        start_session_stream(
            feed.events(), table, f"{tmp_path}/other-checkpoint", AVAILABLE_NOW
        ).awaitTermination()


def test_closed_sessions_are_archived_exactly_once(spark, feed, tmp_path):
    def run_stream():
        query = start_closed_session_stream(
            feed.events(), f"{tmp_path}/sessions", feed.checkpoint, AVAILABLE_NOW
        )
        query.awaitTermination()
        return read_closed_sessions(spark, f"{tmp_path}/sessions").drop("session_date")

    feed.send(payload(0), payload(0, kind="rare"), payload(1829, user=2, kind="rare"))
    assert_rows(run_stream(), [])
    feed.send(
        payload(1800, kind="rare"), payload(3601, kind="other"), payload(3659, user=3)
    )
    closed_sessions = [
        (1, at(0), at(1800), 3, 2, 1800, 0),
        (2, at(1829), at(1829), 1, 1, 0, 1),
    ]
    assert_rows(run_stream(), closed_sessions)
    feed.forget_commits_from(3)
    assert_rows(run_stream(), closed_sessions)


def test_archives_pre_epoch_session(spark, feed, tmp_path):
    pre_epoch = -ORIGIN.timestamp() - 400 * DAY
    feed.send(payload(pre_epoch), payload(0))
    start_closed_session_stream(
        feed.events(), f"{tmp_path}/sessions", feed.checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert_rows(
        read_closed_sessions(spark, f"{tmp_path}/sessions").select("session_start"),
        [(at(pre_epoch),)],
    )


def assert_rate_limited_in_order(delivered: list[tuple], max_batch_size: int) -> None:
    batch_sizes = Counter(batch_no for *_, batch_no in delivered)
    assert (
        sorted(batch_sizes) == list(range(len(batch_sizes)))
        and max(batch_sizes.values()) <= max_batch_size
    )
    assert sorted(delivered) == sorted(
        delivered, key=lambda row: (row[0], row[2], row[1])
    )


@pytest.mark.parametrize(
    "lone_messages", [1, 30], ids=["few partitions", "more partitions than the cap"]
)
def test_rate_limit_handles_offset_gaps_and_skewed_partitions(
    spark, tmp_path, lone_messages
):
    positions = [(0, n * n * 5000) for n in range(40)] + [(2, -n) for n in range(11)]
    positions += [(7 + n, 3) for n in range(lone_messages)]
    topic = FileTopic(spark, f"{tmp_path}/topic", max_messages=12)
    stream = topic.subscribe(f"{tmp_path}/checkpoints").select(
        "msg_partition", "msg_offset"
    )
    publisher = FileTopic(spark, topic.path)
    publisher.deliver(
        spark.createDataFrame(
            [(*position, at(0), None) for position in positions], MESSAGE_SCHEMA
        )
    )
    batches = collect_micro_batches(stream, tmp_path / "checkpoint")
    assert sorted(row for batch in batches for row in batch) == sorted(positions)
    assert_rate_limited_in_order(
        [(*row, batch_no) for batch_no, batch in enumerate(batches) for row in batch],
        12,
    )
    assert len(batches) <= 7
    with pytest.raises(ValueError, match="at least one message"):
        FileTopic(spark, f"{tmp_path}/other", max_messages=0)


@pytest.mark.parametrize("cap", [11, 12])
def test_rate_limit_does_not_cause_late_events(spark, tmp_path, cap):
    topic = FileTopic(spark, f"{tmp_path}/topic", max_messages=cap)
    topic.deliver(
        spark.createDataFrame(
            [(n % 6, n // 6, at(0), payload(n * 60)) for n in range(48)], MESSAGE_SCHEMA
        )
    )
    totals = aggregates.aggregate_window_totals(
        decode_valid_events(topic.subscribe(f"{tmp_path}/checkpoints", "earliest"))
    )
    assert (
        sum(
            collect_micro_batches(
                totals.select("event_count"), tmp_path / "checkpoint"
            ),
            [],
        )
        == [(1,)] * 48
    )


def test_partition_lag_decreases_proportionally_across_restart(spark):
    messages = read_table(spark, tables_at("sf0.001"), "topic_messages")
    backlogs = dict(messages.groupBy("msg_partition").count().collect())
    total_backlog = sum(backlogs.values())
    lag_rows = collect_sorted_rows(stream_consumer_lag(spark, tables_at("sf0.001")))
    assert [row[:3] for row in lag_rows] == [
        (partition, count, count) for partition, count in sorted(backlogs.items())
    ]
    for _, count, _, lag in lag_rows:
        expected = [
            max(0, 1 - consumed / total_backlog) * count
            for consumed in range(500, total_backlog + 500, 500)
        ]
        assert lag == pytest.approx(expected, abs=1) and lag[-1] == 0


def test_archive_writes_one_file_per_partition_per_broker_date(spark):
    events = decode(
        read_table(spark, tables_at("sf0.001"), "topic_messages"), "broker_time"
    )
    counts = collect_sorted_rows(
        events.groupBy(utc_date("broker_time"), utc_date("event_time")).count()
    )
    assert_rows(
        stream_archive_file_control(spark, tables_at("sf0.001")),
        [(*row, 1, row[-1]) for row in counts],
    )


@pytest.mark.parametrize("scale, cap", [("sf0.001", 500), ("sf0.01", 1500)])
def test_sample_backlog_is_consumed_within_rate_limit(spark, scale, cap):
    delivered = stream_rate_limit(spark, tables_at(scale))
    positions = read_table(spark, tables_at(scale), "topic_messages").select(
        "msg_partition", "msg_offset"
    )
    assert_results_equal(delivered.drop("batch_no"), positions)
    assert_rate_limited_in_order(collect_sorted_rows(delivered), cap)
    assert delivered.agg(F.max("batch_no")).first()[0] < 10


def test_progress_metrics_account_for_all_messages_and_state_keys(spark):
    batches = (
        stream_progress(spark, tables_at("sf0.001"))
        .toArrow()
        .sort_by("batch_no")
        .to_pylist()
    )
    message_count = read_table(spark, tables_at("sf0.001"), "topic_messages").count()
    key_count = run_sql(STREAM_WATERMARK, tables_at("sf0.001")).num_rows
    assert [batch["batch_no"] for batch in batches] == list(range(len(batches)))
    assert sum(batch["input_rows"] for batch in batches) == message_count
    assert (
        sum(batch["released_keys"] for batch in batches) + batches[-1]["state_keys"]
        >= key_count
    )
    assert max(batch["state_keys"] for batch in batches) < key_count / 2
