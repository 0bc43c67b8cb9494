from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from clicktide.operators import session_reports
from clicktide.operators.sequences import (
    label_events,
    link_typed_events,
    with_session_count,
)
from clicktide.operators.sessions import (
    normalize_events,
    build_sessions,
    build_session_spans,
    with_session_key,
)
from clicktide.sources.rows import from_tuples
from tests import brute_force
from tests.support import ORIGIN, assert_rows, assert_results_equal, at, make_events

ROWS = brute_force.random_events(seed=1)
SESSIONS = list(brute_force.sessions(ROWS))


@pytest.fixture(scope="module")
def events(spark):
    return make_events(spark, ROWS)


def test_sessionizes_raw_events(spark):
    raw_rows = [
        ("ida", "search", "2026-03-04 08:10:00"),
        ("ida", "view", "2026-03-04 08:12:30"),
        ("ida", "view", "2026-03-04 23:50:00"),
        ("ida", "view", "2026-03-05 00:10:00"),
        (None, None, "2026-03-04 09:00:00"),
        ("max", "view", "yesterday"),
    ]
    sessions = with_session_key(
        build_sessions(
            normalize_events(
                from_tuples(spark, raw_rows, ["user_id", "event_type", "event_time"])
            )
        )
    )
    assert_rows(
        sessions.select(
            "session_key",
            "total_events",
            "unique_event_types",
            "session_duration_sec",
            "is_bounce",
        ),
        [
            ("ida-1-2026-03-04", 2, 2, 150, 0),
            ("ida-2-2026-03-04", 2, 1, 1200, 1),
            ("1-2026-03-04", 1, 0, 0, 0),
        ],
    )


def test_session_splits_only_when_gap_in_whole_seconds_exceeds_timeout(spark):
    rows = [("a", "x", 0.1), ("a", "y", 1800.9), ("a", "x", 3601.0)]
    sessions = build_sessions(make_events(spark, rows)).select(
        "session_id", "session_start", "session_end"
    )
    assert_rows(sessions, [(1, at(0), at(1800)), (2, at(3601), at(3601))])


def test_bounce_rules_differ_on_duplicates_and_null_types(spark):
    events = make_events(
        spark, [("twice", "x", 0), ("twice", "x", 0), ("untyped", None, 0)]
    )
    for rule, bounced_user in (("single_type", "twice"), ("single_event", "untyped")):
        assert_rows(
            build_sessions(events, bounce_rule=rule)
            .filter("is_bounce = 1")
            .select("user_id"),
            [(bounced_user,)],
        )
    with pytest.raises(ValueError, match="unknown bounce rule"):
        build_sessions(events, bounce_rule="short")


@pytest.mark.parametrize(
    "time",
    [
        "'2026-03-08 02:30:00'",
        "TIMESTAMP_NTZ'2026-03-08 02:30:00'",
        "TIMESTAMP'2026-03-08 02:30:00Z'",
        "1772937000",
    ],
)
def test_normalizes_custom_column_names_and_time_types(spark, time):
    df = spark.sql(f"SELECT 7 AS who, 'view' AS what, {time} AS moment")
    assert_rows(
        normalize_events(df, "who", "what", "moment"),
        [(7, "view", at(6 * 86400 + 9000))],
    )


def test_rejects_invalid_time_type_and_gap(spark, events):
    with pytest.raises(TypeError, match="not an event time"):
        normalize_events(events.withColumn("event_time", F.lit(1.5)))
    with pytest.raises(ValueError, match="at least one second"):
        build_sessions(events, gap_seconds=0)


@pytest.mark.parametrize("gap", [1, 300, 1800, 50_000])
def test_sessions_match_brute_force(events, gap):
    expected = [
        (s.user, s.number, *s.measures) for s in brute_force.sessions(ROWS, gap)
    ]
    assert_rows(build_sessions(events, gap), expected)


def test_sessions_match_spark_session_window(events):
    windows = events.groupBy(
        "user_id", F.session_window("event_time", "1800 seconds")
    ).agg(
        F.min("event_time").alias("session_start"), F.count("*").alias("total_events")
    )
    columns = ["user_id", "session_start", "total_events"]
    assert_results_equal(
        build_session_spans(events.repartition(5)).select(columns),
        windows.select(columns),
    )


@pytest.mark.parametrize("gap", [7, 1800])
def test_labels_match_brute_force(events, gap):
    origin = int(ORIGIN.timestamp())
    last_time_by_user = {}
    expected = []
    for session in brute_force.sessions(ROWS, gap):
        for index, (event_type, second) in enumerate(session.events):
            time = origin + second
            prev_time = last_time_by_user.get(session.user)
            gap_minutes = None if prev_time is None else (time - prev_time) / 60
            expected.append(
                (
                    session.user,
                    event_type,
                    time,
                    prev_time,
                    gap_minutes,
                    int(index == 0),
                    session.number,
                )
            )
            last_time_by_user[session.user] = time
    assert_rows(label_events(events, gap), expected)


def test_event_links_match_brute_force_with_skewed_slots(spark):
    duplicates = [
        (user, event_type, second)
        for user, event_type, second in ROWS[:8]
        for _ in range(200)
    ]
    linked = link_typed_events(make_events(spark, ROWS + duplicates))
    expected = []
    types_by_user = defaultdict(list)
    for session in brute_force.sessions(ROWS + duplicates):
        history = types_by_user[session.user]
        for index, event_type in enumerate(session.types):
            expected.append(
                (
                    session.user,
                    session.number,
                    len(history),
                    event_type,
                    history[-1] if history else None,
                    index > 0,
                )
            )
            history.append(event_type)
    assert (
        not linked.ordinary.isEmpty()
        and not linked.flooded.filter("copies > 200").isEmpty()
    )
    columns = [
        "user_id",
        "session_id",
        "events_before",
        "event_type",
        "prev_type",
        "continues",
    ]
    assert_rows(linked.one_by_one().select(columns), expected)


def test_adds_user_session_count_to_each_event(events):
    counts = Counter(session.user for session in SESSIONS)
    assert_rows(
        with_session_count(events),
        [(user, event_type, at(t), counts[user]) for user, event_type, t in ROWS],
    )


def test_daily_summary_matches_brute_force(events):
    sessions_by_date = defaultdict(list)
    for session in SESSIONS:
        sessions_by_date[at(session.start).date()].append(session)
    expected = [
        (
            day,
            len(sessions),
            len({s.user for s in sessions}),
            sum(s.number == 1 for s in sessions),
            sum(len(s.events) for s in sessions),
            float(mean(s.is_bounce for s in sessions)),
            float(mean(s.end - s.start for s in sessions)),
            float(median(s.end - s.start for s in sessions)),
        )
        for day, sessions in sessions_by_date.items()
    ]
    assert_rows(session_reports.daily_summary(build_sessions(events)), expected)


def test_hourly_concurrency_matches_per_second_counts(events):
    active_by_hour = defaultdict(lambda: defaultdict(set))
    for session in SESSIONS:
        for second in range(session.start, session.end + 1):
            active_by_hour[second // 3600][second].add((session.user, session.number))
    expected = []
    for hour, active_by_second in active_by_hour.items():
        peak = min(
            active_by_second,
            key=lambda second: (-len(active_by_second[second]), second),
        )
        expected.append(
            (
                at(hour * 3600),
                len(set().union(*active_by_second.values())),
                len(active_by_second[peak]),
                at(peak),
            )
        )
    assert_rows(
        session_reports.compute_hourly_concurrency(build_session_spans(events)),
        expected,
    )


def test_timeout_comparison_matches_separate_runs(events):
    expected = []
    for minutes in (5, 7, 30):
        sessions = list(brute_force.sessions(ROWS, minutes * 60))
        durations = [s.end - s.start for s in sessions]
        means = len(ROWS) / len(sessions), sum(durations) / len(sessions)
        expected.append(
            (
                minutes,
                len(sessions),
                sum(s.is_bounce for s in sessions),
                *means,
                max(durations),
            )
        )
    assert_rows(session_reports.compare_session_timeouts(events, (30, 5, 7)), expected)


def test_timeout_comparison_distinguishes_common_rare_and_null_types(spark):
    event_types = ["view", "click", "View", "", None]
    sessions = [
        (a, b, gap) for a in event_types for b in event_types for gap in (1, 300)
    ]
    rows = [
        (user or None, *event)
        for user, (a, b, gap) in enumerate(sessions)
        for event in ((a, 0), (b, gap))
    ]
    bounces = sum(len({a, b} - {None}) == 1 for a, b, _ in sessions)
    assert_rows(
        session_reports.compare_session_timeouts(make_events(spark, rows, "int"), [5]),
        [(5, 50, bounces, 2.0, 150.5, 300)],
    )


def test_session_is_attributed_to_start_date(spark):
    sessions = build_sessions(
        make_events(spark, [("a", "x", 86_000), ("a", "x", 87_000)])
    )
    day = date(2026, 3, 2)
    assert_rows(
        session_reports.compute_bounce_rates(sessions),
        [(day, "single_type", 1, 1, 1.0), (day, "single_event", 1, 0, 0.0)],
    )
