import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import WEEK
from clicktide.models.automation import flag_automated_users, exclude_automated_users
from clicktide.models.evaluation import evaluate_predictions
from clicktide.models.history import build_history_features
from clicktide.models.logistic import fit_logistic_regression
from clicktide.models.next_event import predict_next_events
from clicktide.models.purchases import predict_purchases
from clicktide.models.returns import predict_returns
from clicktide.models.segments import fit_segments, segment_users
from clicktide.plans import behaviour, behaviour_sql
from clicktide.plans.behaviour import CUTOFF
from clicktide.plans.inputs import read_visitor_events
from clicktide.plans.sessions_sql import DAILY_SESSION_DASHBOARD
from tests import brute_force
from tests.support import (
    ORIGIN,
    assert_rows,
    assert_results_equal,
    at,
    make_events,
    collect_sorted_rows,
    run_sql,
    tables_at,
)

ROWS = [row for row in brute_force.random_events(seed=3) if row[0] is not None]
KIOSK_USER_ID = "vis-kiosk-7c41"


@pytest.fixture(scope="module")
def data_dir():
    return tables_at("sf0.01")


def area_under_curve(labels, scores) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_columns_match_sql(result, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert_results_equal(result.select(expected.column_names), expected)


def assert_beats_baseline(result, label_col: str, baseline_col: str) -> None:
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    assert area_under_curve(pdf[label_col], pdf.probability) > area_under_curve(
        pdf[label_col], pdf[baseline_col]
    )
    assert ((pdf.probability - pdf[label_col]) ** 2).mean() < pdf[label_col].var(ddof=0)


def test_history_features_match_brute_force(spark):
    history_by_user, expected = defaultdict(list), []
    for session in brute_force.sessions(ROWS):
        history = history_by_user[session.user]
        expected.append(
            (
                session.user,
                session.number,
                at(session.start),
                session.start - history[-1].end if history else None,
                sum(len(s.events) for s in history),
                sum(s.is_bounce for s in history),
                sum(s.types.count("purchase") for s in history),
                sum(session.start - s.start <= 604_800 for s in history),
                (
                    sum(s.end - s.start for s in history) / len(history)
                    if history
                    else None
                ),
            )
        )
        history.append(session)
    assert_rows(build_history_features(make_events(spark, ROWS)), expected)


def test_logistic_regression_recovers_known_probabilities(spark):
    rows = [(0, 7, int(index < 100)) for index in range(1000)] + [
        (1, 7, int(index < 700)) for index in range(1000)
    ]
    train_df = spark.createDataFrame(rows, "signal int, constant int, outcome int")
    probability = fit_logistic_regression(
        train_df, [F.col("signal"), F.col("constant")], "outcome"
    )
    actual = dict(train_df.select("signal", probability).distinct().collect())
    assert actual == pytest.approx({0: 0.1, 1: 0.7}, abs=0.005)


@pytest.mark.parametrize(
    "outcomes, chance", [([], 0.5), ([0, 0], 0.25), ([1, 1, 1], 0.8)]
)
def test_logistic_regression_with_empty_or_single_class_input(spark, outcomes, chance):
    train_df = spark.createDataFrame(
        [(1, outcome) for outcome in outcomes], "signal int, outcome int"
    )
    assert_rows(
        spark.range(1).select(
            fit_logistic_regression(train_df, [F.col("signal")], "outcome")
        ),
        [(chance,)],
    )


def make_regular_and_casual_user_events() -> list[tuple]:
    """Generate four weeks of events for regular buyers and casual visitors, plus the edge-case events in ROWS."""
    rng, rows = random.Random(6), list(ROWS)
    for i in range(300):
        num_visits, purchase_rate = (12, 0.7) if i % 3 == 0 else (2, 0.05)
        for _ in range(num_visits):
            start = rng.randrange(4 * WEEK)
            purchased = rng.random() < purchase_rate
            rows += [
                (f"u{i}", "view", start),
                (f"u{i}", "purchase" if purchased else None, start + 60),
            ]
    return rows


def assert_informative(pdf, label_col: str) -> None:
    assert area_under_curve(pdf[label_col], pdf.probability) > 0.7
    assert ((pdf.probability - pdf[label_col]) ** 2).mean() < pdf[label_col].var(ddof=0)


def test_return_model_matches_brute_force_labels_and_predicts_holdout_week(spark):
    rows, cutoff = make_regular_and_casual_user_events(), 3 * WEEK
    rows += [
        ("edge", None, cutoff - 1),
        ("edge", None, cutoff),
        ("gone", "", -(10**9)),
        ("gone", "", cutoff + WEEK),
    ]
    past_sessions = Counter(
        session.user for session in brute_force.sessions(rows) if session.start < cutoff
    )
    returning_users = {
        user for user, _, second in rows if cutoff <= second < cutoff + WEEK
    }
    result = predict_returns(make_events(spark, rows), at(cutoff)).toArrow()
    assert_rows(
        result.drop("probability"),
        [
            (user, count, int(user in returning_users))
            for user, count in past_sessions.items()
        ],
    )
    assert_informative(result.to_pandas(), "returned")


def test_purchase_model_matches_brute_force_labels_and_predicts_holdout_sessions(spark):
    rows = make_regular_and_casual_user_events()
    cutoff = 3 * WEEK
    history_by_user, expected = defaultdict(list), []
    for session in brute_force.sessions(rows):
        history = history_by_user[session.user]
        purchased = int("purchase" in session.types)
        if session.start >= cutoff:
            expected.append(
                (
                    session.user,
                    at(session.start),
                    sum(history) / max(len(history), 1),
                    purchased,
                )
            )
        history.append(purchased)
    result = predict_purchases(make_events(spark, rows), at(cutoff)).toArrow()
    assert_rows(result.drop("probability"), expected)
    assert_informative(result.to_pandas(), "purchased")


def test_return_prediction_beats_session_count_baseline_without_leakage(
    spark, data_dir
):
    result = behaviour.predict_user_return(spark, data_dir).toArrow()
    assert_columns_match_sql(result, behaviour_sql.RETURN_OUTCOMES, data_dir)
    assert_beats_baseline(result, "returned", "past_sessions")
    point_in_time_df = predict_returns(
        read_visitor_events(spark, data_dir).where(F.col("event_time") < CUTOFF), CUTOFF
    )
    assert_results_equal(
        point_in_time_df.select("user_id", "probability"),
        result.select(["user_id", "probability"]),
    )


def test_purchase_prediction_beats_prior_share_baseline_without_leakage(
    spark, data_dir
):
    result = behaviour.predict_session_purchase(spark, data_dir)
    assert_columns_match_sql(
        result.toArrow(), behaviour_sql.PURCHASE_OUTCOMES, data_dir
    )
    assert_beats_baseline(result.toArrow(), "purchased", "prior_share")
    as_of = collect_sorted_rows(result.where("purchased = 1").select("session_start"))[
        30
    ][0]
    point_in_time_df = predict_purchases(
        read_visitor_events(spark, data_dir).where(F.col("event_time") <= as_of), CUTOFF
    )
    columns = ["user_id", "session_start", "probability"]
    assert_results_equal(
        point_in_time_df.select(columns),
        result.where(F.col("session_start") <= as_of).select(columns),
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            [(0.0, 0), (0.5, 0), (0.5, 1), (1.0, 1), (None, 1), (0.9, None)],
            (4, 0.5, 0.5, 0.125, 0.25, 0.875),
        ),
        ([(0.25, 1), (0.25, 1)], (2, 1.0, 0.25, 0.5625, 0.0, None)),
        ([], (0, None, None, None, None, None)),
    ],
)
def test_evaluation_counts_ties_as_half_and_requires_both_classes_for_auc(
    spark, rows, expected
):
    assert_rows(
        evaluate_predictions(
            spark.createDataFrame(rows, "probability double, bought int"), "bought"
        ),
        [expected],
    )


def test_auc_is_exact_for_tiny_probabilities(spark):
    predictions = spark.createDataFrame(
        [(n * 1e-9, int(n >= 97)) for n in range(100)], "probability double, bought int"
    )
    assert_rows(evaluate_predictions(predictions, "bought").select("auc"), [(1.0,)])


def test_sample_scorecard_matches_pandas_reference(spark, data_dir):
    metrics_by_label = {
        row.predicted: row
        for row in behaviour.prediction_scorecard(spark, data_dir).collect()
    }
    queries = {
        "returned": behaviour.predict_user_return,
        "purchased": behaviour.predict_session_purchase,
    }
    for label_col, query in queries.items():
        pdf = query(spark, data_dir).toArrow().to_pandas()
        metrics = metrics_by_label[label_col]
        assert metrics.predictions == len(pdf)
        assert metrics.squared_error == pytest.approx(
            ((pdf.probability - pdf[label_col]) ** 2).mean()
        )
        assert metrics.auc == pytest.approx(
            area_under_curve(pdf[label_col], pdf.probability)
        )


def test_event_transitions_match_brute_force(spark):
    cutoff = 1_000_123
    event_counts = Counter()
    expected = []
    for session in brute_force.sessions(ROWS):
        typed_events = [event for event in session.events if event[0] is not None]
        for event_number, ((event_type, second), (next_type, _)) in enumerate(
            pairwise(typed_events), event_counts[session.user] + 1
        ):
            if second >= cutoff:
                expected.append((session.user, event_number, event_type, next_type))
        event_counts[session.user] += len(typed_events)
    assert_rows(
        predict_next_events(make_events(spark, ROWS), at(cutoff)).drop(
            "predicted_type"
        ),
        expected,
    )


def test_next_event_prediction_trains_only_on_events_before_cutoff(spark):
    train_rows = [
        ("a", event_type, second)
        for second, event_type in enumerate(["view", "click", "view", "click", "buy"])
    ]
    holdout_rows = [
        ("b", event_type, second)
        for second, event_type in enumerate(["view", "new"] * 3 + ["view", "end"], 100)
    ]
    predictions = predict_next_events(
        make_events(spark, train_rows + holdout_rows), at(100)
    )
    assert_rows(
        predictions.select("event_type", "predicted_type").distinct(),
        [("view", "click"), ("new", "click")],
    )


def test_next_event_prediction_matches_or_beats_most_frequent_transition_baseline(
    spark, data_dir
):
    result = behaviour.predict_next_event(spark, data_dir).toArrow()
    assert_columns_match_sql(result, behaviour_sql.NEXT_EVENT_OUTCOMES, data_dir)
    train_events = collect_sorted_rows(
        read_visitor_events(spark, data_dir).where(F.col("event_time") < CUTOFF)
    )
    train_rows = [
        (user, event_type, (time - ORIGIN).total_seconds())
        for user, event_type, time in train_events
    ]
    transition_counts = Counter(
        pair
        for session in brute_force.sessions(train_rows)
        for pair in pairwise(session.types)
    )
    most_frequent_next = dict(
        sorted(
            transition_counts,
            key=lambda pair: (-transition_counts[pair], pair[1]),
            reverse=True,
        )
    )
    pdf = result.to_pandas()
    assert (pdf.predicted_type == pdf.next_type).sum() >= (
        pdf.event_type.map(most_frequent_next) == pdf.next_type
    ).sum()


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:4]
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return labels


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segment_inertia_is_close_to_best_reference_k_means_run(spark, scale):
    result = behaviour.user_segments(spark, tables_at(scale)).toArrow()
    assert_columns_match_sql(result, behaviour_sql.USER_HABITS, tables_at(scale))
    users = result.to_pandas()
    points = np.c_[
        np.log(users.sessions),
        np.log(users.events_per_session),
        users.bounce_share,
        users.purchase_share,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_k_means(points, seed))
        for seed in range(20)
    )
    assert set(users.segment) == {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, users.segment.to_numpy())
        <= 1.02 * best_inertia
    )


def test_identical_users_share_segment_with_fewer_distinct_points_than_clusters(spark):
    rows = [("a", "view", 0), ("b", "view", 9), ("c", "view", 0), ("c", "purchase", 1)]
    segments = dict(
        segment_users(make_events(spark, rows)).select("user_id", "segment").collect()
    )
    assert segments["a"] == segments["b"] != segments["c"]


def test_fit_segments_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_segments(
            spark.range(1000), [F.sqrt("id"), F.sin("id")], count=4, max_steps=1
        )


def test_flags_bots_but_not_highly_active_humans(spark):
    rng = random.Random(4)
    rows = [
        (f"person-{n}", "view", rng.randrange(900_000))
        for n in range(300)
        for _ in range(1 + n % 20)
    ]
    rows += [("keen", "view", rng.randrange(5 * 3600)) for _ in range(150)]
    rows += [("monitor", "view", i * 7200 + rng.randrange(3)) for i in range(40)]
    rows += [("scraper", "view", rng.randrange(600)) for _ in range(3000)]
    rows += [(None, "view", rng.randrange(600)) for _ in range(3000)]
    events = make_events(spark, rows)
    flags_df = flag_automated_users(events)
    assert_rows(
        flags_df.where("is_automated").select("user_id", "signals"),
        [
            ("monitor", "tireless,clockwork"),
            ("scraper", "high_volume,bursts,clockwork"),
        ],
    )
    assert_rows(
        flags_df.where("user_id = 'keen'").select("total_events", "signals"),
        [(150, "marathon")],
    )
    assert flags_df.where("is_automated IS NULL").isEmpty()
    assert exclude_automated_users(events, flags_df).count() == len(rows) - 3040


def test_sample_kiosk_user_is_flagged_and_excluded_from_daily_summary(spark, data_dir):
    flagged_df = behaviour.detect_automated_users(spark, data_dir).where("is_automated")
    assert_rows(flagged_df.select("user_id"), [(KIOSK_USER_ID,)])
    human_events_sql = (
        f"(SELECT * FROM site_events WHERE user_id IS DISTINCT FROM '{KIOSK_USER_ID}')"
    )
    expected = run_sql(
        DAILY_SESSION_DASHBOARD.replace("site_events", human_events_sql), data_dir
    )
    assert_results_equal(behaviour.human_session_summary(spark, data_dir), expected)
