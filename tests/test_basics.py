import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktide.operators.basics import ask_sql, count_and_preview, map_column
from clicktide.operators.layout import with_row_index, profile_partition_distribution
from clicktide.operators.skew import with_running_aggregate
from clicktide.plans import basics, basics_sql
from clicktide.sources.rows import from_tuples, integer_range
from clicktide.sources.tables import SITE_EVENT_SCHEMA, read_table
from tests.support import (
    assert_rows,
    assert_results_equal,
    at,
    collect_sorted_rows,
    run_sql,
    tables_at,
)


def test_from_tuples_infers_schema(spark):
    rows = [(1, None), (None, "search")]
    df = from_tuples(spark, rows, ["user_id", "event_type"])
    assert df.dtypes == [("user_id", "bigint"), ("event_type", "string")]
    assert_rows(df, rows)


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2,)]])
def test_from_tuples_rejects_empty_or_ragged_input(spark, rows):
    with pytest.raises(ValueError):
        from_tuples(spark, rows, ["user_id", "event_type"])


def test_map_column_accepts_pandas_udf(spark):
    @F.pandas_udf("string")
    def to_binary(numbers: pd.Series) -> pd.Series:
        return numbers.map(bin)

    assert_rows(
        map_column(integer_range(spark, 2, 3), "n", to_binary, "text"),
        [(2, "0b10"), (3, "0b11")],
    )


def test_sql_binds_views_and_parameters_and_drops_temp_views(spark):
    views = {"numbers": integer_range(spark, 1, 4)}
    result = ask_sql(
        "SELECT sum(n), '{}' FROM numbers WHERE n > :least", views, least=2
    )
    with pytest.raises(AnalysisException):
        ask_sql("SELECT nothing FROM numbers", views)
    assert not spark.catalog.tableExists("numbers")
    assert_rows(result, [(7, "{}")])


def test_preview_of_small_input_returns_all_rows_and_unpersists(spark):
    df = integer_range(spark, 1, 2)
    assert_rows(count_and_preview(df, "count"), [(1, 2), (2, 2)])
    assert not df.is_cached


def test_sample_preview_returns_five_source_clicks(spark):
    clicks = collect_sorted_rows(run_sql(basics_sql.FILTER_EQUALS, tables_at("sf0.01")))
    preview = collect_sorted_rows(
        basics.filtered_count_preview(spark, tables_at("sf0.01"))
    )
    assert [row[3] for row in preview] == [len(clicks)] * 5
    assert Counter(row[:3] for row in preview) <= Counter(clicks)


@pytest.mark.parametrize(
    "aggregate, by, include_current",
    [(F.sum, ["key"], True), (F.max, ["key"], False), (F.min, [], False)],
)
def test_sliced_running_aggregates_match_window_functions(
    spark, aggregate, by, include_current
):
    rng = random.Random(11)
    values = [None, *range(-50, 50, 7)]
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-60, 60), rng.choice(values))
        for _ in range(200)
    ]
    df = spark.createDataFrame(rows, "key string, position bigint, value bigint")
    window_spec = (
        Window.partitionBy(*by)
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, include_current - 1)
    )
    result = with_running_aggregate(
        df,
        "so_far",
        aggregate,
        "value",
        position="position",
        slice_width=5,
        by=by,
        include_current=include_current,
    )
    assert_results_equal(
        result, df.withColumn("so_far", aggregate("value").over(window_spec))
    )


def test_row_index_is_contiguous_across_uneven_partitions(spark):
    indexed_df = with_row_index(
        spark.range(0, 1000, 1, 10).where("id < 130 OR id >= 950"), "number"
    )
    assert_rows(indexed_df.select("number"), [(index,) for index in range(180)])


def test_partition_profile_includes_empty_partitions(spark):
    profile = profile_partition_distribution(
        spark.createDataFrame([(None,)], "user_id string"), writers=2
    )
    assert_rows(
        profile.select("row_count", "users", "total_rows"), [(0, 0, 1), (1, 1, 1)] * 2
    )


def test_projection_and_aggregation_keep_rows_with_invalid_timestamps(spark, tmp_path):
    rows = [
        ("a", "view", "2026-03-02 00:00:01"),
        ("a", "view", "yesterday"),
        ("b", "view", None),
    ]
    spark.createDataFrame(rows, SITE_EVENT_SCHEMA).write.parquet(
        f"{tmp_path}/site_events.parquet"
    )
    expected = [
        ("a", "view", at(1), at(1).date()),
        ("a", "view", None, None),
        ("b", "view", None, None),
    ]
    assert_rows(basics.project_derived(spark, str(tmp_path)), expected)
    assert_rows(
        basics.agg_min_max(spark, str(tmp_path)),
        [("a", at(1), at(1)), ("b", None, None)],
    )
