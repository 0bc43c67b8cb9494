import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktide.jobs.dashboards import refresh_session_dashboard
from clicktide.jobs.session_repair import repair_sessions
from clicktide.jobs.session_upkeep import (
    load_sessions,
    merge_events,
    numbered_session_table,
    upsert_changed_sessions,
    timed_session_table,
    read_candidate_sessions,
)
from clicktide.runtime import session_settings
from clicktide.sources.archive import read_archive
from clicktide.sources.tables import SESSION_SCHEMA
from tests import brute_force
from tests.support import ORIGIN, assert_rows, at, get_file_mtimes, make_events

LONG_USER = "u" * 51
FIRST_RUN = [
    ("a", "view", "2026-03-02 10:00:00"),
    (None, "view", "2026-03-03 10:00:00"),
    (LONG_USER, "view", "2026-03-03 10:00:00"),
    ("a", "view", "2026-02-30 10:00:00"),
    ("a", "view", None),
]
SECOND_RUN = [
    ("a", "view", "2026-03-02 10:00:00"),
    ("a", "click", "2026-03-02 10:01:00"),
    ("b", "view", "2026-03-02 11:00:00"),
]


def test_dashboard_refresh_keeps_one_row_per_date(spark, tmp_path):
    refresh_session_dashboard(
        make_events(spark, [("a", "x", 0), ("a", "x", 90_000)]), str(tmp_path)
    )
    refreshed_df = refresh_session_dashboard(
        make_events(spark, [("a", "x", 0), ("b", "x", 0)]), str(tmp_path)
    )
    assert_rows(
        refreshed_df.select("session_date", "sessions"),
        [(date(2026, 3, 2), 2), (date(2026, 3, 3), 1)],
    )


def test_sessions_split_across_incremental_loads_match_full_recompute(spark, tmp_path):
    rows = brute_force.random_events(seed=5)
    loads = [[], [], []]
    for user, history in brute_force.group_events_by_user(rows).items():
        for index, event in enumerate(history):
            loads[3 * index // len(history)].append((user, *event))
    table = numbered_session_table(spark, str(tmp_path))
    for load_no, load in enumerate(loads, 1):
        assert load_sessions(make_events(spark, load), table, load_no)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not load_sessions(make_events(spark, loads[1]), table, 2)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert not table.read().filter("first_load < last_load").isEmpty()
    assert table.rows.read(folders=["latest"]).filter(
        "rare_type IS NULL"
    ).count() == len(brute_force.USERS)
    expected = [(s.user, s.number, *s.measures) for s in brute_force.sessions(rows)]
    assert_rows(table.read().drop("first_load", "last_load"), expected)


def test_load_reads_each_event_once(spark, tmp_path):
    table = numbered_session_table(spark, str(tmp_path))
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_reads(_):
        read_count.add(1)
        return True

    loads = [
        [("a", "view", 0), ("a", "rare", 1), ("b", "view", 2)],
        [("a", "rare", 3), ("a", "rarer", 4)],
    ]
    for load_no, rows in enumerate(loads, start=1):
        load_sessions(
            make_events(spark, rows).filter(
                count_reads.asNondeterministic()("user_id")
            ),
            table,
            load_no,
        )
    assert read_count.value == 5
    assert_rows(
        table.read().select("user_id", "total_events", "unique_event_types"),
        [("a", 4, 3), ("b", 1, 1)],
    )


def test_null_users_null_types_and_duplicates_are_preserved_across_empty_load(
    spark, tmp_path
):
    first_load = [
        (None, "rare", 0),
        (None, "rare", 0),
        (None, None, 1),
        ("", None, 5),
        ("idle", "", 5),
    ]
    third_load = [
        (None, "rare", 1801),
        (None, "", 1801),
        (None, "view", 1801),
        ("", None, 9000),
        ("", None, 9000),
    ]
    table = numbered_session_table(spark, str(tmp_path))
    for load_no, rows in enumerate((first_load, [], third_load), start=1):
        assert load_sessions(make_events(spark, rows), table, load_no)
    assert_rows(
        table.read().select(
            "user_id",
            "session_id",
            "total_events",
            "unique_event_types",
            "first_load",
            "last_load",
        ),
        [
            (None, 1, 6, 3, 1, 3),
            ("", 1, 1, 0, 1, 1),
            ("", 2, 2, 0, 3, 3),
            ("idle", 1, 1, 1, 1, 1),
        ],
    )


def test_load_with_events_before_last_session_fails_without_writing(spark, tmp_path):
    table = numbered_session_table(spark, str(tmp_path))
    load_sessions(make_events(spark, [("a", "x", 0), ("a", "x", 9000)]), table, 1)
    with pytest.raises(
        PySparkException, match="from before their user's last stored session"
    ):
        load_sessions(
            make_events(spark, [("a", "x", 4000), ("b", "x", 9500)]), table, 2
        )
    assert_rows(table.read().select("user_id", "session_id"), [("a", 1), ("a", 2)])


@pytest.mark.parametrize("load_no", [0, 2])
def test_rejects_out_of_sequence_load(spark, tmp_path, load_no):
    with pytest.raises(ValueError, match="waiting for load 1"):
        load_sessions(
            make_events(spark, []),
            numbered_session_table(spark, str(tmp_path)),
            load_no,
        )


def test_late_events_extend_rekey_and_merge_sessions(spark, tmp_path):
    table = timed_session_table(spark, str(tmp_path), "string")
    old_rows = [
        ("grows", "x", 100),
        ("moves", "x", 100),
        ("joins", "x", 100),
        ("joins", "x", 3700),
        ("idle", "x", 0),
    ]
    new_rows = [
        ("grows", "y", 1900),
        ("moves", "x", 50),
        ("joins", "x", 1900),
        ("fresh", "x", 70),
    ]
    merge_events(make_events(spark, old_rows), table, 0)
    merge_events(make_events(spark, new_rows), table, 1)
    assert_rows(
        table.written_by(1).select(
            "user_id", "change_type", "session_start", "session_end", "total_events"
        ),
        [
            ("grows", "update", at(100), at(1900), 2),
            ("moves", "insert", at(50), at(100), 2),
            ("moves", "delete", at(100), at(100), 1),
            ("joins", "update", at(100), at(3700), 3),
            ("joins", "delete", at(3700), at(3700), 1),
            ("fresh", "insert", at(70), at(70), 1),
        ],
    )


@pytest.mark.parametrize(
    "disorder", [0, 3_000_000], ids=["in time order", "in any order"]
)
def test_incremental_merges_match_full_recompute(spark, tmp_path, disorder):
    rng = random.Random(6)
    rows = sorted(
        brute_force.random_events(seed=6),
        key=lambda row: row[2] + rng.uniform(0, disorder),
    )
    table = timed_session_table(spark, str(tmp_path), "string")
    for start in (0, 500, 500, 1000):
        merge_events(
            make_events(spark, rows[start : start + 500]), table, version=start
        )
        if start == 500:
            table.compact()
    expected = [(s.user, *s.measures) for s in brute_force.sessions(rows)]
    assert_rows(table.read(), expected)


def test_merge_input_file_count_stays_bounded(spark, tmp_path):
    table, rows, file_counts = (
        timed_session_table(spark, str(tmp_path), "string"),
        [],
        [],
    )
    batch_seconds = 3 * 3600
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        for batch_no in range(50):
            # The kiosk's session never times out, so it extends past its date partition with all its rare event types.
            seconds = range(
                batch_no * batch_seconds, (batch_no + 1) * batch_seconds, 1800
            )
            batch = [
                ("kiosk", f"page-{second % 7000}", second) for second in seconds
            ] + [("a", "view", seconds[0])]
            batch += [("kiosk", "late", 100_000)] * (batch_no == 20)
            batch += [("a", "view", -int(ORIGIN.timestamp()))] * (batch_no == 40)
            events = make_events(spark, batch).coalesce(1)
            file_counts.append(len(read_candidate_sessions(table, events).inputFiles()))
            merge_events(events, table, batch_no)
            rows += batch
    assert (
        0
        < max(file_counts[34:])
        <= max(file_counts[:34])
        <= 2 * table.compact_every + 3
    )
    assert_rows(
        table.read(), [(s.user, *s.measures) for s in brute_force.sessions(rows)]
    )
    assert "array" not in table.rows.read().schema.simpleString()


def test_repair_merges_fragments_maps_keys_and_quarantines_invalid_rows(
    spark, tmp_path
):
    fragments = {
        "cut 1": ("a", 86_000, 86_399.5, 2),
        "cut 2": ("a", 88_199, 88_200, 3),
        "next": ("a", 90_001, 90_001, 1),
        "wide": (None, 0, 9000, 5),
        "inside": (None, 4000, 4001, 1),
        "touch 1": ("b", 0, 5, 1),
        "touch 2": ("b", 5, 9, 1),
        "uncounted": ("c", 0.7, 0.2, None),
        "reversed": ("a", 10, 5, 1),
    }
    rows = [
        (key, user, 9, at(start), at(end), count, *[None] * 4)
        for key, (user, start, end, count) in fragments.items()
    ]
    output_paths = [f"{tmp_path}/{name}" for name in ("sessions", "keys", "quarantine")]
    repair_sessions(
        spark.createDataFrame([*rows, ("empty", *[None] * 9)], SESSION_SCHEMA),
        *output_paths,
    )

    sessions, key_mapping, quarantine = map(spark.read.parquet, output_paths)
    expected = {
        "a-1-2026-03-02": (["cut 1", "cut 2"], 2200, 5),
        "a-2-2026-03-03": (["next"], 0, 1),
        "1-2026-03-02": (["wide", "inside"], 9000, None),
        "b-1-2026-03-02": (["touch 1", "touch 2"], 9, None),
        "c-1-2026-03-02": (["uncounted"], 0, None),
    }
    metrics_df = sessions.select(
        "session_key", "pieces", "session_duration_sec", "total_events"
    )
    assert_rows(
        metrics_df,
        [
            (key, len(old_keys), *metrics)
            for key, (old_keys, *metrics) in expected.items()
        ],
    )
    assert_rows(
        key_mapping,
        [
            (old_key, key)
            for key, (old_keys, *_) in expected.items()
            for old_key in old_keys
        ],
    )
    assert_rows(quarantine.select("session_key"), [("reversed",), ("empty",)])
