import json
import random
from collections import Counter

import pytest
from clicktide.operators import topic_health
from clicktide.operators.messages import decode
from clicktide.plans.messages import publish_events
from clicktide.plans.messages_sql import PUBLISHED_FIELDS
from clicktide.sources.archive import read_archive
from tests.support import (
    assert_rows,
    assert_results_equal,
    at,
    make_messages,
    payload,
    collect_sorted_rows,
    run_sql,
    tables_at,
)


def assert_dense_offsets(messages, num_partitions: int) -> None:
    positions = collect_sorted_rows(messages.select(["msg_partition", "msg_offset"]))
    sizes = Counter(partition for partition, _ in positions)
    assert positions == [
        (partition, offset)
        for partition in range(num_partitions)
        for offset in range(sizes[partition])
    ]


def test_publishes_all_sample_outbox_events(spark):
    data_dir = tables_at("sf0.01")
    messages = publish_events(spark, data_dir).toArrow()
    expected = run_sql(PUBLISHED_FIELDS, data_dir)
    fields = messages.select(expected.column_names)
    assert_results_equal(fields, expected)
    assert_dense_offsets(messages, 6)
    assert [
        json.loads(text) for text in messages["payload"].to_pylist()
    ] == fields.to_pylist()


@pytest.mark.parametrize("block", [1, 4, 16, 1000])
def test_offset_anomalies_match_brute_force_for_any_block_size(spark, block):
    rng, rows, expected = random.Random(7), [], []
    for partition in range(3):
        offset = 2**40 + partition
        statuses = ["repeated" if partition else "fine"]
        while len(statuses) < 40 or statuses[-1] == "missing":
            statuses.append(
                rng.choice(sorted({"fine", "missing", "repeated"} - {statuses[-1]}))
            )
        for status in statuses:
            offset_range = range(offset, offset + rng.choice([1, 1, 2, 3, 40]))
            copy_counts = {"fine": [1], "missing": [0], "repeated": [2, 3]}[status]
            range_rows = [
                (partition, msg_offset)
                for msg_offset in offset_range
                for _ in range(rng.choice(copy_counts))
            ]
            if status != "fine":
                expected.append(
                    (
                        partition,
                        offset_range[0],
                        offset_range[-1],
                        status,
                        len(range_rows),
                    )
                )
            rows = rows + range_rows
            offset = offset_range.stop
    archive_df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint")
    assert_rows(topic_health.find_offset_anomalies(archive_df, block), expected)


def test_watermark_comparison_matches_brute_force(spark):
    rng = random.Random(8)
    arrivals = [rng.randrange(40) * 29.5 for _ in range(300)]
    rows = [
        (arrival, int(arrival) - rng.choice([-100, 0, 5, 70, 400]))
        for arrival in arrivals
    ]
    max_event_times = [
        max((t for other_arrival, t in rows if other_arrival < arrival), default=-9999)
        for arrival, _ in rows
    ]
    expected = []
    for window, delay in [(60, 0), (60, 130), (300, 0), (300, 130)]:
        late_count = sum(
            (t // window + 1) * window + delay <= max_time
            for (_, t), max_time in zip(rows, max_event_times)
        )
        expected.append((window, delay, late_count, late_count / len(rows)))
    events = spark.createDataFrame(
        [(at(a), at(t)) for a, t in rows], "broker_time timestamp, event_time timestamp"
    )
    assert_rows(topic_health.compare_watermarks(events, (60, 300), (0, 130)), expected)


def test_field_profile_counts_top_level_keys_once_per_valid_payload(spark):
    # Synthetic payloads; the last three are intentionally malformed.
    first_day_df = make_messages(
        spark, [b'{"value": null, "value": 1, "app": {"user_id": 1}}', b"{}"]
    )
    second_day_df = make_messages(
        spark, [b'{"Value": 1, "app": 2}', b'{"cut": 1', b'{"more": 1} x', None], day=1
    )
    expected = [("value", 1, at(0), at(0), True), ("app", 2, at(0), at(86_400), False)]
    assert_rows(
        topic_health.profile_payload_fields(first_day_df.union(second_day_df)),
        [*expected, ("Value", 1, at(86_400), at(86_400), False)],
    )


def test_duplicates_after_first_occurrence_count_as_retries(spark):
    payloads = (
        [payload(0, value=2**31 - 1)] * 3
        + [payload(0, value=None)] * 2
        + [payload(1), payload(86_400)]
    )
    expected = [
        (at(0).date(), 6, 3, 3, 2**32 - 2, 0.5),
        (at(86_400).date(), 1, 0, 1, 0, 0.0),
    ]
    assert_rows(
        topic_health.count_daily_retries(decode(make_messages(spark, payloads))),
        expected,
    )
