"""Basic queries on the event tables: projections, filters, aggregations and window functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.columns import prevent_filter_pushdown
from clicktide.functions.payloads import parse_payload
from clicktide.functions.times import (
    DAY,
    MINUTE,
    epoch_seconds,
    parse_site_time,
    utc_date,
)
from clicktide.operators.activity import activity_aggregates
from clicktide.operators.basics import ask_sql, count_and_preview, map_column
from clicktide.operators.messages import POSITION_COLUMNS
from clicktide.operators.sequences import label_events
from clicktide.operators.sessions import SESSION_GAP, normalize_events
from clicktide.operators.skew import with_running_aggregate
from clicktide.runtime import kept, get_shuffle_partitions
from clicktide.sources.rows import integer_range
from clicktide.sources.tables import read_table
from clicktide.storage import materialize

CLICK = "click"


def _read_parsed_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_events").withColumn(
        "event_time", parse_site_time("event_time")
    )


def _read_clicks(
    spark: SparkSession, data_dir: str, table: str = "site_events"
) -> DataFrame:
    return read_table(spark, data_dir, table).filter(F.col("event_type") == CLICK)


def source_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the number of site events."""
    return integer_range(spark, 1, read_table(spark, data_dir, "site_events").count())


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each integer from ``source_sequence`` using a mapping function."""
    return map_column(
        source_sequence(spark, data_dir), "n", lambda number: number * 2, "doubled"
    )


def map_row_field(
    spark: SparkSession, data_dir: str, field: str = "event_type"
) -> DataFrame:
    """Select a single field from each site event."""
    return read_table(spark, data_dir, "site_events").select(field)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select message partition, offset and timestamp using Kafka's column names, without reading payloads."""
    column_mapping = {
        "msg_partition": "partition",
        "msg_offset": "offset",
        "broker_time": "timestamp",
    }
    return (
        read_table(spark, data_dir, "topic_messages")
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def project_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site event's ``event_time`` as a timestamp (null if invalid) and add ``event_date``."""
    return _read_parsed_site_events(spark, data_dir).withColumn(
        "event_date", utc_date("event_time")
    )


def project_sql_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window duration and mean value of each serving table row using SQL expressions."""
    return read_table(spark, data_dir, "activity_store").selectExpr(
        "id",
        "unix_seconds(window_end) - unix_seconds(window_start) AS window_seconds",
        "try_divide(total_value, event_count) AS mean_value",
    )


def project_struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``user_id`` and ``event_type`` from the parsed payload struct into top-level columns."""
    messages = read_table(spark, data_dir, "topic_messages")
    parsed = messages.withColumn(
        "fields", prevent_filter_pushdown(parse_payload("payload"))
    )
    return parsed.select(*POSITION_COLUMNS, "fields.user_id", "fields.event_type")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site events whose type is exactly ``click``."""
    return _read_clicks(spark, data_dir)


def filter_after_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ID of each click in the typed events table, reading only the two required columns."""
    return _read_clicks(spark, data_dir, "events").select("user_id")


def predicate_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site events with a null ``user_id``."""
    return read_table(spark, data_dir, "site_events").filter(F.col("user_id").isNull())


def predicate_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sessions whose duration is strictly greater than the session gap."""
    sessions = read_table(spark, data_dir, "session_store").select(
        "session_key", "session_duration_sec"
    )
    return sessions.filter(F.col("session_duration_sec") > SESSION_GAP)


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored session's engagement by the first matching rule. Null metrics never match."""
    engagement = (
        F.when(F.col("is_bounce") == 1, "bounced")
        .when(F.col("session_duration_sec") > 10 * MINUTE, "engaged")
        .when(F.col("session_duration_sec") >= 0, "brief")
        .otherwise("unknown")
    )
    return read_table(spark, data_dir, "session_store").select(
        "session_key", engagement.alias("engagement")
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the event archive."""
    return read_table(spark, data_dir, "event_archive").agg(
        F.count("*").alias("total_records")
    )


def count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count click events."""
    return _read_clicks(spark, data_dir).agg(F.count("*").alias("click_count"))


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site events by event type."""
    return read_table(spark, data_dir, "site_events").groupBy("event_type").count()


def count_by_group_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived rows by event type using SQL on a named view."""
    statement = (
        "SELECT event_type, count(*) AS cnt FROM archived_events GROUP BY event_type"
    )
    return ask_sql(
        statement, {"archived_events": read_table(spark, data_dir, "event_archive")}
    )


def agg_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's first and last event time, or null if they have no valid timestamps."""
    time_bounds = F.min("event_time").alias("first_event"), F.max("event_time").alias(
        "last_event"
    )
    return (
        _read_parsed_site_events(spark, data_dir).groupBy("user_id").agg(*time_bounds)
    )


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct event types per visitor."""
    distinct_type_count = F.count_distinct("event_type").alias("unique_event_types")
    return (
        read_table(spark, data_dir, "site_events")
        .groupBy("user_id")
        .agg(distinct_type_count)
    )


def agg_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum values and count archived rows by user and event type. Null values are counted but not summed."""
    return (
        read_table(spark, data_dir, "event_archive")
        .groupBy("user_id", "event_type")
        .agg(*activity_aggregates())
    )


def window_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed event's time and the user's previous event time, in epoch seconds.

    Both are null for events without a timestamp.
    """
    events = read_table(spark, data_dir, "events")
    labelled_events = label_events(normalize_events(events, time="ts")).select(
        "user_id", "event_type", "event_time", "prev_event_time"
    )
    null_time_events = events.filter(F.col("ts").isNull()).select(
        "user_id", "event_type"
    )
    return labelled_events.unionByName(null_time_events, allowMissingColumns=True)


def window_gap_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes since the user's previous event for each archived row with a timestamp."""
    labelled_events = label_events(
        normalize_events(read_table(spark, data_dir, "event_archive"))
    )
    return labelled_events.select(
        "user_id", "event_type", "event_time", "time_diff_min"
    )


def window_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running event count per user over the serving table. Rows in the same window share a total."""
    totals = read_table(spark, data_dir, "activity_store").select(
        "id", "user_id", "window_start", "event_count"
    )
    window_start_seconds = epoch_seconds("window_start")
    return with_running_aggregate(
        totals,
        "events_so_far",
        F.sum,
        "event_count",
        position=window_start_seconds,
        slice_width=DAY,
        by=["user_id"],
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five topic messages by broker time."""
    sort_columns = ["broker_time", *POSITION_COLUMNS]
    return (
        read_table(spark, data_dir, "topic_messages")
        .select(sort_columns)
        .orderBy(sort_columns)
        .limit(5)
    )


def filtered_count_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary clicks and the total click count in a single scan of the site events."""
    return count_and_preview(_read_clicks(spark, data_dir), "click_count")


def layout_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's click count and share of total clicks from one cached DataFrame."""
    with kept(_read_clicks(spark, data_dir).select("user_id")) as clicks:
        share = F.count("*") / clicks.count()
        clicks_per_user = clicks.groupBy("user_id").agg(
            F.count("*").alias("clicks"), share.alias("share")
        )
        return materialize(clicks_per_user, "clicks")


def layout_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition site events into evenly sized files, one per task, and return the written rows."""
    return materialize(
        read_table(spark, data_dir, "site_events").repartition(
            get_shuffle_partitions(spark)
        ),
        "even",
    )
