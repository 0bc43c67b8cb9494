"""Test that approximate queries stay within their error bounds on edge cases and on the sample tables."""

from collections import defaultdict
from itertools import groupby

from clicktide.operators.messages import decode_valid_events
from clicktide.operators.session_reports import estimate_duration_percentiles
from clicktide.operators.sessions import build_session_spans
from clicktide.operators.topic_health import estimate_lateness_percentiles
from clicktide.plans import (
    audience,
    audience_sql,
    messages,
    messages_sql,
    sessions,
    sessions_sql,
    streams,
)
from clicktide.plans.streams_sql import EXACT_HOURLY_USERS
from clicktide.streaming.aggregates import HOURLY_USERS_SCHEMA, aggregate_hourly_users
from tests import brute_force
from tests.support import (
    at,
    make_events,
    make_messages,
    payload,
    collect_sorted_rows,
    run_sql,
    tables_at,
)


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_percentiles(estimates, observations, percentiles):
    values_by_group = defaultdict(list)
    for group, value in observations:
        values_by_group[group].append(value)
    assert {row[0] for row in estimates} == set(values_by_group)
    for group, rows in groupby(estimates, key=lambda row: row[0]):
        _, ranks, counts, group_estimates = zip(*rows)
        size = len(values_by_group[group])
        assert (
            ranks == percentiles
            and set(counts) == {size}
            and list(group_estimates) == sorted(group_estimates)
        )
        for percentile, estimate in zip(ranks, group_estimates):
            assert estimate in values_by_group[group]
            assert (
                100 * sum(value < estimate for value in values_by_group[group])
                <= (percentile + 1) * size
            )
            assert (
                100 * sum(value <= estimate for value in values_by_group[group])
                >= (percentile - 1) * size
            )


def test_duration_percentiles_with_ties_duplicates_and_null_users(spark):
    rows = brute_force.random_events(seed=5)
    durations = [
        (at(session.start).date(), session.end - session.start)
        for session in brute_force.sessions(rows)
    ]
    assert_percentiles(
        collect_sorted_rows(
            estimate_duration_percentiles(build_session_spans(make_events(spark, rows)))
        ),
        durations,
        (50, 90, 99),
    )


def test_lateness_percentiles_with_early_very_late_and_duplicate_messages(spark):
    delays = [-180] * 60 + list(range(38)) + [2**31 + 5] * 2
    messages_df = make_messages(
        spark, [None, payload(-7, user=None), *(payload(-delay) for delay in delays)]
    )
    estimates = collect_sorted_rows(
        estimate_lateness_percentiles(decode_valid_events(messages_df, "broker_time"))
    )
    assert_percentiles(
        estimates, [(at(0).date(), delay) for delay in delays], (50, 90, 95, 99)
    )


def test_session_duration_percentiles(spark):
    for data_dir in map(tables_at, ("sf0.001", "sf0.1")):
        durations = run_sql(sessions_sql.SESSION_EXPORT, data_dir).select(
            ["session_date", "session_duration_sec"]
        )
        estimates = collect_sorted_rows(
            sessions.approx_session_quantiles(spark, data_dir)
        )
        assert_percentiles(estimates, collect_sorted_rows(durations), (50, 90, 99))


def test_lateness_percentiles(spark):
    for data_dir in map(tables_at, ("sf0.001", "sf0.1")):
        lateness = collect_sorted_rows(run_sql(messages_sql.MESSAGE_LATENESS, data_dir))
        estimates = collect_sorted_rows(
            messages.approx_lateness_quantiles(spark, data_dir)
        )
        assert_percentiles(estimates, lateness, (50, 90, 95, 99))


def test_active_users_from_stored_sketches(spark):
    data_dir = tables_at("sf0.1")
    exact_rows = collect_sorted_rows(
        run_sql(audience_sql.ACTIVE_USERS_ROLLING, data_dir)
    )
    estimates = collect_sorted_rows(audience.approx_active_users(spark, data_dir))
    for (day, event_count, daily_users, weekly_users), expected in zip(
        estimates, exact_rows, strict=True
    ):
        assert day == expected[0] and event_count >= expected[1]
        assert_near(daily_users, expected[1])
        assert_near(weekly_users, expected[2])


def test_streaming_hourly_users(spark):
    data_dir = tables_at("sf0.1")
    exact_rows = collect_sorted_rows(run_sql(EXACT_HOURLY_USERS, data_dir))
    for estimate, expected in zip(
        collect_sorted_rows(streams.stream_approx_users(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert_near(estimate[3], expected[3])
