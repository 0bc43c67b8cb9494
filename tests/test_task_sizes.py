"""Test that the task count scales with event volume so that rows per task stay bounded."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.functions.columns import explode_literals
from clicktide.jobs import dashboards
from clicktide.models import automation
from clicktide.operators import funnel_discovery, paths, sequences, skew
from clicktide.runtime import session_settings
from clicktide.storage import materialize
from tests.support import assert_rows, make_events, get_physical_plan

USERS = 8000
ROWS_PER_TASK = 400


@pytest.fixture
def events(spark, monkeypatch):
    """Yield one event per user, far exceeding the per-task row limit with only two shuffle partitions."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    # Derive a string key: Spark knows a range is already partitioned by id and would skip the shuffle.
    user_id = F.concat(F.lit("user "), "id")
    columns = {
        "user_id": user_id,
        "event_type": F.lit("view"),
        "event_time": F.timestamp_seconds("id"),
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield spark.range(0, USERS, 1, 2).withColumns(columns).drop("id")


def max_rows_per_task(df):
    """Return the maximum number of rows a single task wrote to a materialized table."""
    return df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def capture_stored_tables(module, monkeypatch):
    """Patch the module's `materialize` and return a dict that collects the first table for each purpose as it runs."""
    tables = {}

    def spy_materialize(df, purpose):
        table = materialize(df, purpose)
        tables.setdefault(purpose, table)
        return table

    monkeypatch.setattr(module, "materialize", spy_materialize)
    return tables


def test_user_profiling_bounds_rows_per_task(spark, events, monkeypatch):
    tables = capture_stored_tables(automation, monkeypatch)
    original_conf = spark.conf.getAll
    assert automation.flag_automated_users(events).count() == USERS
    assert max_rows_per_task(tables["rhythms"]) < 2 * ROWS_PER_TASK
    assert spark.conf.getAll == original_conf


def test_first_funnel_step_bounds_rows_per_task(events, monkeypatch):
    tables = capture_stored_tables(funnel_discovery, monkeypatch)
    assert funnel_discovery.discover_funnels(events, max_steps=1).collect() == [
        ("view", USERS, 1.0, None)
    ]
    assert (
        max(
            max_rows_per_task(tables[name])
            for name in ("slots", "sightings", "reached")
        )
        < 2 * ROWS_PER_TASK
    )


def test_funnels_deduplicate_events_before_join(spark, events, monkeypatch):
    join_input_counts = []

    def spy_join_salted(df, *args):
        join_input_counts.append(df.count())
        return skew.join_salted(df, *args)

    monkeypatch.setattr(funnel_discovery, "join_salted", spy_join_salted)
    duplicates = spark.range(USERS).select(
        F.lit(None), F.lit("view"), F.timestamp_seconds(F.col("id") % 3)
    )
    assert (
        funnel_discovery.discover_funnels(events.union(duplicates), max_steps=1)
        .first()
        .sessions
        == USERS + 1
    )
    assert join_input_counts == [USERS + 3]


def test_funnels_shuffle_before_collect_set_and_extend_without_aggregation(
    events, monkeypatch
):
    plans = defaultdict(list)

    def spy_materialize(df, purpose):
        plans[purpose].append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(funnel_discovery, "materialize", spy_materialize)
    views_and_clicks = materialize(
        events.withColumn("event_type", explode_literals(["view", "click"])), "events"
    )
    assert (
        funnel_discovery.discover_funnels(views_and_clicks, max_steps=3)
        .select("sessions")
        .collect()
        == [(USERS,)] * 4
    )
    plan_nodes = re.findall(
        r"Exchange|partial_collect_set|FileScan", plans["sightings"][0]
    )
    assert {
        parent for parent, node in zip(plan_nodes, plan_nodes[1:]) if node == "FileScan"
    } == {"Exchange"}
    assert len(plans["reached"]) == 2 and not any(
        "Aggregate" in plan for plan in plans["reached"]
    )


def test_transitions_split_only_long_histories_into_time_slots(
    spark, events, monkeypatch
):
    tables = capture_stored_tables(sequences, monkeypatch)
    history_length = ROWS_PER_TASK // 4
    crawler_events = make_events(
        spark, [("crawler", "view", 600 * step) for step in range(history_length)]
    )
    expected = [
        (None, "view", USERS + 1),
        ("view", "view", history_length - 1),
        ("view", None, USERS + 1),
    ]
    assert_rows(paths.count_transitions(events.unionByName(crawler_events)), expected)
    assert_rows(tables["slots"].select("user_id").distinct(), [("crawler",)])


def test_dashboard_sessionization_bounds_rows_per_task(events, monkeypatch, tmp_path):
    task_sizes = []
    original_daily_summary = dashboards.daily_summary

    def spy_daily_summary(sessions):
        task_sizes.append(max_rows_per_task(materialize(sessions, "sessions")))
        return original_daily_summary(sessions)

    monkeypatch.setattr(dashboards, "daily_summary", spy_daily_summary)
    table = dashboards.refresh_session_dashboard(
        events, str(tmp_path / "dashboard"), only_people=True
    )
    assert table.select("sessions").collect() == [(USERS,)]
    assert max(task_sizes) < 2 * ROWS_PER_TASK
