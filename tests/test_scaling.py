"""Test that physical plans keep the structure needed to scale and that hot keys are spread across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from clicktide.operators.sequences import label_events, link_events
from clicktide.operators.sessions import (
    build_sessions,
    build_session_fragments,
    build_session_slots,
    event_type_aggregates,
    build_typed_fragments,
)
from clicktide.operators.skew import join_salted, with_ordered_running_aggregate
from clicktide.operators.topic_health import compare_watermarks
from clicktide.plans import audience, basics, behaviour, messages, sessions
from clicktide.plans.inputs import topic_events
from clicktide.runtime import session_settings
from clicktide.storage import materialize
from tests.support import get_physical_plan, tables_at

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plan(spark):
    return lambda query: get_physical_plan(query(spark, tables_at("sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        sessions.session_export,
        audience.user_activity_rollup,
        behaviour.session_history_features,
    ],
)
def test_per_user_operations_share_one_shuffle_after_fragment_aggregation(spark, query):
    df = query(spark, tables_at("sf0.001"))
    df.collect()
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, \d+\)", final_plan))
        == 1
    )
    assert "SortMergeJoin" not in final_plan


def test_filters_do_not_duplicate_parse_expressions(plan):
    assert plan(topic_events).count("from_json") == 1
    assert plan(sessions.session_duration_range).count("as timestamp_ntz") == 1
    # The second scan reads only events with rare event types.
    assert plan(sessions.session_export).count("as timestamp_ntz") == 2
    assert "Not(In(event_type" in plan(sessions.session_export)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(event_type,click)" in plan(basics.filter_after_project)
    assert "ReadSchema: struct<user_id:bigint,event_type:string>" in plan(
        basics.filter_after_project
    )
    assert "ReadSchema: struct<user_id:string,event_time:string>" in plan(
        sessions.session_duration_range
    )


def flood(spark, num_rows: int, seconds: int):
    """Generate view events for a single user, spread over the given number of seconds."""
    event_time = F.timestamp_seconds(F.col("id") % seconds).alias("event_time")
    return spark.range(num_rows).select(
        F.lit("crawler").alias("user_id"), F.lit("view").alias("event_type"), event_time
    )


def test_per_user_sort_input_is_bounded_regardless_of_event_count(spark):
    events = flood(spark, 1_000_000, seconds=86_400)
    assert build_session_fragments(events, by=["event_type"]).count() == 48
    assert (
        link_events(events)
        .as_ticks()
        .groupBy("user_id", "slot")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 1800
    )
    assert build_sessions(events).select("total_events").collect() == [(1_000_000,)]


def test_high_cardinality_event_types_yield_one_row_per_slot(spark):
    events = flood(spark, 86_400, seconds=86_400).withColumn(
        "event_type", F.col("event_time").cast("string")
    )
    assert build_session_slots(events, 1800, [F.max("event_type")]).count() == 48


def test_high_cardinality_event_types_in_one_slot_are_counted_across_tasks(spark):
    events = flood(spark, 300_000, seconds=60).withColumn(
        "event_type", F.monotonically_increasing_id().cast("string")
    )
    events = materialize(events, "flood")
    slots = build_session_fragments(events, measures=event_type_aggregates())
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        partition_counts = (
            build_typed_fragments(slots, events, 1800)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        slots.count() == 1
        and max(row_count for _, row_count in partition_counts) < 75_000
    )
    assert build_sessions(events).select(
        "total_events", "unique_event_types"
    ).collect() == [(300_000, 300_000)]


def test_running_aggregate_spreads_sub_minute_burst_across_tasks(spark):
    time_columns = {
        "broker_time": F.timestamp_micros("id"),
        "event_time": F.timestamp_seconds(F.col("id") % 2 * 3600),
    }
    burst_df = spark.range(200_000).withColumns(time_columns)
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        running_max_df = with_ordered_running_aggregate(
            burst_df, "front", F.max, "event_time", order=["broker_time"]
        )
        partition_counts = (
            running_max_df.groupBy(F.spark_partition_id())
            .agg(F.count("front"))
            .collect()
        )
    assert max(row_count for _, row_count in partition_counts) < 40_000
    assert compare_watermarks(burst_df, [60], [30]).select(
        "late_messages"
    ).collect() == [(99_999,)]


def test_label_events_spreads_duplicates_of_one_event_across_tasks(spark):
    labelled_df = label_events(flood(spark, 1_000_000, seconds=1))
    partition_counts = (
        labelled_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("new_session"))
        .collect()
    )
    _, row_counts, new_session_counts = zip(*partition_counts)
    assert (sum(row_counts), sum(new_session_counts)) == (1_000_000, 1)
    assert max(row_counts) < 250_000


def test_label_events_shuffles_unskewed_events_once(spark):
    events = flood(spark, 10_000, seconds=100).withColumn(
        "user_id", F.unix_seconds("event_time")
    )
    assert get_physical_plan(label_events(events)).count("Exchange") == 1


def test_salted_join_spreads_hot_key_and_preserves_all_rows(spark):
    skewed_df = spark.range(0, 300_000, 1, 32).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 5000).alias("key"), "id"
    )
    key_stats_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("weight"), F.min("id").alias("first_id")
    )
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = join_salted(skewed_df, key_stats_df, "key", "weight")
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("first_id"), F.count_if(F.isnull("key")))
            .collect()
        )
    _, matched_counts, hot_key_counts = zip(*partition_counts)
    assert joined_df.columns == ["key", "id", "first_id"]
    assert (sum(matched_counts), sum(hot_key_counts)) == (300_000, 100_000)
    assert max(hot_key_counts) < 30_000


def test_session_gap_sweep_does_not_sort_raw_events(plan):
    nodes = re.findall(r"Exchange|Sort \[|FileScan", plan(sessions.session_gap_sweep))
    assert {parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"} == {
        "Exchange"
    }
