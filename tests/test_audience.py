from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations
from math import inf
from statistics import fmean

import pytest

from clicktide.operators import anomalies, audience, conversion, paths, retention, skew
from clicktide.operators.funnel_discovery import discover_funnels
from clicktide.operators.sequences import link_typed_events
from clicktide.operators.sessions import build_session_spans
from clicktide.plans.audience import conversion_likelihood
from clicktide.plans.audience_sql import EVENT_TRANSITIONS
from tests import brute_force
from tests.support import (
    assert_rows,
    assert_results_equal,
    at,
    make_events,
    collect_sorted_rows,
    run_sql,
    tables_at,
)

ROWS = brute_force.random_events(seed=2)
SESSIONS = list(brute_force.sessions(ROWS))
DAY = 86_400


@pytest.fixture(scope="module")
def events(spark):
    return make_events(spark, ROWS)


def test_user_activity_aggregates_across_sessions(spark):
    events = make_events(
        spark, [("a", "x", 0), ("a", "y", 300), ("a", "x", 2700), (None, "x", 5)]
    )
    expected = [
        ("a", 2, at(0), at(2700), 3, 2, 2700, 0),
        (None, 1, at(5), at(5), 1, 1, 0, 1),
    ]
    assert_rows(audience.summarize_user_activity(events), expected)


def test_top_users_break_ties_by_id_and_report_share_of_all_events(spark):
    rows = [("z", "x", 59), ("z", "x", 60), ("z", "x", 61), ("z", "x", 9000)]
    rows += [("b", "x", 0), ("B", "x", 0), (None, "x", 0), ("c", "x", 0)]
    expected = [
        (1, "z", 4, 0.5, 2, 2),
        (2, None, 1, 0.125, 1, 1),
        (3, "B", 1, 0.125, 1, 1),
    ]
    assert_rows(audience.get_top_users(make_events(spark, rows), count=3), expected)


def test_active_users_match_brute_force(events):
    visits = {(user, at(second).date()) for user, _, second in ROWS}
    expected = []
    for day in {day for _, day in visits}:
        dau = len({user for user, visit_date in visits if visit_date == day})
        wau = len(
            {
                user
                for user, visit_date in visits
                if day - timedelta(days=6) <= visit_date <= day
            }
        )
        expected.append((day, dau, wau, dau / wau))
    assert_rows(audience.active_users(events), expected)


def test_sketch_estimates_count_empty_user_id_and_use_rolling_week(spark):
    rows = [("", "x", 0), ("a", "x", 1), ("a", "x", 6 * DAY), ("b", "x", 7 * DAY)]
    estimates = audience.estimate_active_users(
        audience.build_daily_user_sketches(make_events(spark, rows))
    )
    assert_rows(
        estimates,
        [
            (date(2026, 3, 2), 2, 2, 2),
            (date(2026, 3, 8), 1, 1, 2),
            (date(2026, 3, 9), 1, 1, 2),
        ],
    )


def test_retention_weeks_start_on_monday(spark):
    rows = [
        ("a", "x", -1),
        ("a", "x", 0),
        ("b", "x", -7 * DAY),
        ("b", "x", 14 * DAY),
        ("c", "x", 7 * DAY - 1),
    ]
    cohort_1 = date(2026, 2, 23)
    cohort_2 = date(2026, 3, 2)
    assert_rows(
        retention.compute_weekly_retention(make_events(spark, rows)),
        [
            (cohort_1, 0, 2, 2, 1.0),
            (cohort_1, 1, 1, 2, 0.5),
            (cohort_1, 3, 1, 2, 0.5),
            (cohort_2, 0, 1, 1, 1.0),
        ],
    )


def test_lifecycle_tracks_users_across_inactive_week(spark):
    active_weeks = {"steady": [0, 0, 1, 3, 4], "once": [0], "": [1, 4], "late": [3]}
    rows = [
        (user, None, week * 7 * DAY)
        for user, weeks in active_weeks.items()
        for week in weeks
    ]
    counts = {
        0: (2, 2, 0, 0, 0),
        1: (2, 1, 1, 0, 1),
        2: (0, 0, 0, 0, 2),
        3: (2, 1, 0, 1, 0),
        4: (2, 0, 1, 1, 1),
    }
    expected = [
        (at(week * 7 * DAY).date(), *user_counts)
        for week, user_counts in counts.items()
    ]
    assert_rows(retention.compute_weekly_lifecycle(make_events(spark, rows)), expected)
    for (prev_active, *_), (active, new, _, reactivated, churned) in pairwise(
        counts.values()
    ):
        assert active - prev_active == new + reactivated - churned


def test_return_curve_right_censors_ongoing_absences(spark):
    visits = {"quick": [0, DAY - 1], "slow": [0, 0, 3 * DAY], "recent": [2 * DAY]}
    events = make_events(
        spark,
        [
            (user, "view", second)
            for user, seconds in visits.items()
            for second in seconds
        ],
    )
    expected = [(0, 5, 1, 0.2), (1, 3, 0, 0.2), (2, 2, 0, 0.2), (3, 1, 1, 1.0)]
    assert_rows(retention.compute_return_curve(build_session_spans(events)), expected)


def get_funnel_depth(session: brute_force.Session) -> int:
    step_time = session.start
    for depth, step in enumerate(conversion.PURCHASE_FUNNEL):
        match_times = [
            second
            for event_type, second in session.events
            if event_type == step and second >= step_time
        ]
        if not match_times:
            return depth
        step_time = min(match_times)
    return len(conversion.PURCHASE_FUNNEL)


@pytest.mark.parametrize("gap", [1800, 50_000])
def test_funnel_depths_match_brute_force(events, gap):
    expected = [
        (s.user, s.number, get_funnel_depth(s)) for s in brute_force.sessions(ROWS, gap)
    ]
    assert len({depth for *_, depth in expected}) >= 4
    assert_rows(conversion.compute_funnel_depths(events, gap_seconds=gap), expected)


def test_funnel_treats_tied_timestamps_as_ordered_and_includes_unreached_steps(spark):
    rows = [
        ("tied", "a", 5),
        ("tied", "z", 5),
        ("reversed", "a", 1),
        ("reversed", "z", 2),
    ]
    expected = [
        (1, "z", 2, None),
        (2, "a", 1, 0.5),
        (3, "m", 0, 0.0),
        (4, "n", 0, None),
    ]
    assert_rows(
        conversion.funnel(make_events(spark, rows), ["z", "a", "m", "n"]), expected
    )


def test_first_purchases_match_brute_force(events):
    expected = []
    for user, history in brute_force.group_events_by_user(ROWS).items():
        first_seen, purchase_time = history[0][1], next(
            second for event_type, second in history if event_type == "purchase"
        )
        session_number = next(
            s.number for s in SESSIONS if s.user == user and "purchase" in s.types
        )
        n_prior_events = sum(second < purchase_time for _, second in history)
        expected.append(
            (
                user,
                at(first_seen),
                at(purchase_time),
                purchase_time - first_seen,
                session_number,
                n_prior_events,
            )
        )
    assert_rows(conversion.summarize_first_purchases(events), expected)


def test_transitions_match_brute_force(events):
    transitions = Counter(
        pair for s in SESSIONS if s.types for pair in pairwise([None, *s.types, None])
    )
    assert_rows(
        paths.count_transitions(events),
        [(*pair, count) for pair, count in transitions.items()],
    )


@pytest.mark.parametrize("busy_user", ["crawler", None])
def test_event_linking_is_consistent_for_skewed_and_regular_keys(
    spark, monkeypatch, busy_user
):
    rows = ROWS + [
        (busy_user, ("view", None, "click")[step % 3], 7 * step)
        for step in range(30_000)
    ]
    rows += [
        ("bridged", "x", 0),
        ("bridged", None, 1800),
        ("bridged", "y", 3600),
        ("untyped", None, 0),
    ]
    events = make_events(spark, rows)
    transitions = Counter(
        pair
        for s in brute_force.sessions(rows)
        if s.types
        for pair in pairwise([None, *s.types, None])
    )
    linked = link_typed_events(events)
    assert_rows(
        paths.count_linked_transitions(linked.as_ticks()),
        [(*pair, count) for pair, count in transitions.items()],
    )
    # When the hot keys exceed the limit, every user is treated as a hot key.
    monkeypatch.setattr(skew, "MAX_LARGE_KEYS", 0)
    assert_results_equal(linked.one_by_one(), link_typed_events(events).one_by_one())


@pytest.mark.parametrize("rows", [[], [(None, None, 0)]], ids=["no events", "no types"])
def test_no_transitions_without_typed_events(spark, rows):
    assert paths.count_transitions(make_events(spark, rows)).isEmpty()


def test_null_type_events_extend_session(spark):
    rows = [("a", "x", 0), ("a", None, 1800), ("a", None, 3600), ("a", "y", 5400)]
    assert_rows(
        paths.count_transitions(make_events(spark, rows)),
        [(None, "x", 1), ("x", "y", 1), ("y", None, 1)],
    )


@pytest.mark.parametrize(
    "core_types", [100, 2, 0], ids=["all in the core", "some", "none"]
)
def test_goal_probabilities_for_markov_chain_with_cycles_and_dead_end(
    spark, core_types
):
    transitions = [
        (None, "view", 9),
        ("view", "view", 900),
        ("view", "cart", 5),
        ("view", "error", 95),
    ]
    transitions += [
        ("cart", "purchase", 9),
        ("cart", "view", 1),
        ("error", None, 4),
        ("purchase", "view", 3),
    ]
    transitions_df = spark.createDataFrame(
        transitions, "from_type string, to_type string, transitions bigint"
    )
    cart_prob = 0.9 / (1 - 0.1 * 0.05)
    expected = [
        ("view", 1000, 0.05 * cart_prob),
        ("cart", 10, cart_prob),
        ("error", 4, 0.0),
        ("purchase", 3, 1.0),
    ]
    assert_rows(
        paths.compute_goal_probabilities(transitions_df, max_core_types=core_types),
        expected,
    )


def test_goal_probabilities_converge_with_bot_loop_and_many_rare_types(spark):
    transitions = [
        ("ping", "pong", 10**6),
        ("pong", "ping", 10**6 - 400),
        ("pong", None, 100),
        ("purchase", None, 300),
    ]
    transitions += [
        row
        for n in range(300)
        for row in (("pong", f"rare-{n}", 1), (f"rare-{n}", "purchase", 1))
    ]
    transitions_df = spark.createDataFrame(
        transitions, "from_type string, to_type string, transitions bigint"
    )
    expected = [("ping", 10**6, 0.75), ("pong", 10**6, 0.75), ("purchase", 300, 1.0)]
    assert_rows(
        paths.compute_goal_probabilities(transitions_df, max_core_types=2),
        expected + [(f"rare-{n}", 1, 1.0) for n in range(300)],
    )


def test_sample_conversion_likelihoods_satisfy_markov_equations(spark):
    data_dir = tables_at("sf0.01")
    transitions = [
        row
        for row in collect_sorted_rows(run_sql(EVENT_TRANSITIONS, data_dir))
        if row[0] is not None
    ]
    result = collect_sorted_rows(conversion_likelihood(spark, data_dir))
    likelihoods = {event_type: likelihood for event_type, _, likelihood in result} | {
        None: 0.0
    }
    assert {event_type for event_type, *_ in result} == {
        source for source, *_ in transitions
    }
    for event_type, count, likelihood in result:
        weighted_sum = sum(
            prob * likelihoods[target]
            for source, target, _, prob in transitions
            if source == event_type
        )
        assert likelihood == pytest.approx(
            1 if event_type == "purchase" else weighted_sum, abs=1e-12
        )
        assert count == sum(
            n_transitions
            for source, _, n_transitions, _ in transitions
            if source == event_type
        )


def test_abandoned_carts_match_brute_force(events):
    daily_counts = defaultdict(Counter)
    for session in (s for s in SESSIONS if "add_to_cart" in s.types):
        delays = [
            t - session.end
            for user, event_type, t in ROWS
            if (user, event_type) == (session.user, "purchase")
        ]
        abandoned = [
            event_type
            for event_type in session.types
            if event_type in ("add_to_cart", "purchase")
        ][-1] == "add_to_cart"
        daily_counts[at(session.start).date()].update(
            carts=1, left=abandoned, won=abandoned and any(0 < d <= DAY for d in delays)
        )
    assert (
        0
        < sum(counts["won"] for counts in daily_counts.values())
        < sum(counts["left"] for counts in daily_counts.values())
    )
    expected = [
        (
            day,
            n["carts"],
            n["left"],
            n["won"],
            n["left"] / n["carts"],
            n["won"] / n["left"] if n["left"] else None,
        )
        for day, n in daily_counts.items()
    ]
    assert_rows(conversion.compute_cart_abandonment(events), expected)


def test_add_to_cart_after_last_purchase_counts_as_abandoned(spark):
    cart_seconds = {"bought": 5, "same second": 10, "filled again": 11}
    rows = [(user, "add_to_cart", second) for user, second in cart_seconds.items()]
    rows += [(user, "purchase", 10) for user in cart_seconds]
    assert_rows(
        conversion.compute_cart_abandonment(make_events(spark, rows)).select(
            "cart_sessions", "abandoned"
        ),
        [(3, 1)],
    )


def test_discovered_funnels_match_brute_force(events):
    def completes_funnel(session, steps) -> bool:
        step_time = session.start
        for step in steps:
            step_time = min(
                (
                    t
                    for event_type, t in session.events
                    if event_type == step and t >= step_time
                ),
                default=inf,
            )
        return step_time < inf

    event_types = {event_type for session in SESSIONS for event_type in session.types}
    counts = {
        steps: sum(completes_funnel(s, steps) for s in SESSIONS)
        for n in (1, 2, 3)
        for steps in permutations(event_types, n)
    }
    expected = [
        (
            *(*steps, None, None)[:3],
            count,
            count / len(SESSIONS),
            count / counts[steps[:-1]] if steps[1:] else None,
        )
        for steps, count in counts.items()
        if 20 * count >= len(SESSIONS)
    ]
    assert 0 < len(expected) < len(counts)
    assert_rows(discover_funnels(events, min_share=0.05, max_steps=3), expected)


def test_funnel_counts_session_once_when_steps_repeat(spark):
    rows = [
        (None, event_type, second)
        for second in range(0, 9000, 1500)
        for event_type in ("x", "")
    ] * 2
    rows += [
        ("", "", 0),
        ("", None, 1800),
        ("", "x", 3600),
        ("", "x", 5400),
        ("untyped", None, 0),
    ]
    rows += [("", "x", 9000)]
    expected = [
        ("x", None, 3, 0.75, None),
        ("", None, 2, 0.5, None),
        ("x", "", 1, 0.25, 1 / 3),
        ("", "x", 2, 0.5, 1.0),
    ]
    assert_rows(
        discover_funnels(make_events(spark, rows), max_steps=3).drop("step_3"), expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None, 0)]], ids=["no events", "no types"])
def test_no_funnels_without_typed_events(spark, rows):
    assert discover_funnels(make_events(spark, rows)).isEmpty()


def test_outcomes_by_entry_match_brute_force(events):
    outcomes = defaultdict(list)
    for s in SESSIONS:
        outcomes[next(iter(s.types), None)].append(
            (s.end - s.start, s.is_bounce, "purchase" in s.types)
        )
    expected = [
        (entry_type, len(rows), *map(fmean, zip(*rows)))
        for entry_type, rows in outcomes.items()
    ]
    assert_rows(conversion.summarize_outcomes_by_entry(events), expected)


def test_anomaly_detection_flags_outage_and_spike_but_not_single_heavy_user(spark):
    user_counts = {(day, hour): 30 for day in range(5) for hour in (9, 10, 11)} | {
        (4, 9): 0,
        (4, 10): 90,
    }
    rows = [
        (f"u{n}", "view", day * DAY + hour * 3600)
        for (day, hour), count in user_counts.items()
        for n in range(count)
    ]
    rows += [("crawler", "view", 4 * DAY + 11 * 3600)] * 500 + [
        ("stray", "view", -20_000 * DAY)
    ]
    hourly_df = anomalies.detect_traffic_anomalies(make_events(spark, rows))
    assert_rows(
        hourly_df.filter("finding IS NOT NULL").select(
            "hour_start", "users", "usual_users", "finding"
        ),
        [
            (at(4 * DAY + 9 * 3600), 0, 30.0, "dip"),
            (at(4 * DAY + 10 * 3600), 90, 30.0, "spike"),
        ],
    )
    # The outlier event is followed by a week of zero traffic. The first three days of both periods have no baseline.
    assert_rows(
        hourly_df.groupBy(hourly_df["score"].isNull()).count(),
        [(True, 6 * 24), (False, 5 * 24 + 24 + 12)],
    )


def test_flags_dips_for_zero_traffic_day_but_not_partial_last_day(spark):
    hours = [hour for hour in range(9 * 24 + 12) if hour // 24 != 6]
    events = make_events(
        spark, [(f"u{n}", "view", hour * 3600) for hour in hours for n in range(9)]
    )
    anomalies_df = (
        anomalies.detect_traffic_anomalies(events)
        .filter("finding IS NOT NULL")
        .select("hour_start", "finding")
    )
    assert_rows(
        anomalies_df, [(at(6 * DAY + hour * 3600), "dip") for hour in range(24)]
    )
