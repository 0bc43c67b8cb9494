"""Topic load, lateness and completeness metrics for tuning and validating consumers."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import prevent_filter_pushdown, flag, sum_or_zero
from clicktide.functions.payloads import PAYLOAD_FIELDS, payload_keys
from clicktide.functions.times import (
    HOUR,
    epoch_seconds,
    floor_time,
    period_index,
    utc_date,
)
from clicktide.operators.messages import POSITION_COLUMNS, payload_bytes
from clicktide.operators.quantiles import estimate_percentiles
from clicktide.operators.skew import (
    balanced_slice_width,
    with_ordered_running_aggregate,
)


def compute_hourly_partition_load(messages: DataFrame) -> DataFrame:
    """Compute message count, bytes, offset range, peak 10-second count and traffic share per partition and hour."""
    hour_window = Window.partitionBy("hour_start")
    return (
        messages.groupBy(
            "msg_partition", floor_time("broker_time", 10).alias("span_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .groupBy("msg_partition", floor_time("span_start", HOUR).alias("hour_start"))
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max("messages").alias("peak_10s"),
        )
        .withColumn("share", F.col("messages") / F.sum("messages").over(hour_window))
    )


def estimate_lateness_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the delay in seconds from ``event_time`` to ``broker_time``, per arrival date."""
    lateness = events.select(
        utc_date("broker_time").alias("arrival_date"),
        (epoch_seconds("broker_time") - epoch_seconds("event_time")).alias(
            "lateness_sec"
        ),
    )
    return estimate_percentiles(
        lateness, "arrival_date", "lateness_sec", percentiles, count_as="messages"
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Report each payload field's frequency, first and last seen times, and whether the schema declares it.

    Decoding silently ignores unknown fields, so use this to detect schema drift such as new or renamed fields.
    """
    return (
        messages.select(
            "broker_time",
            prevent_filter_pushdown(payload_keys("payload")).alias("fields"),
        )
        .select("broker_time", F.explode("fields").alias("field"))
        .groupBy("field")
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field").isin(*PAYLOAD_FIELDS))
    )


def count_daily_retries(events: DataFrame) -> DataFrame:
    """Count duplicate events for each event date and sum the excess value they contribute."""
    retries = F.col("count") - 1
    return (
        events.groupBy("user_id", "event_type", "event_time", "value")
        .count()
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.sum("count").alias("messages"),
            F.sum(retries).alias("retries"),
            F.max("count").alias("most_copies"),
            sum_or_zero(retries * F.col("value")).alias("excess_value"),
        )
        .withColumn("retry_share", F.col("retries") / F.col("messages"))
    )


def compare_watermarks(
    events: DataFrame,
    window_seconds: Sequence[int] = (60, 300),
    delay_seconds: Sequence[int] = (10, 30, 60, 600, 3600),
) -> DataFrame:
    """Count the late events that a stream could drop for each window size and watermark delay.

    An event is late if its window ended at least the delay before ``front``, the maximum event time among strictly
    earlier arrivals. Real micro-batches advance the watermark less often, so the count is an upper bound.
    """
    arrivals = events.groupBy(
        "broker_time", epoch_seconds("event_time").alias("second")
    ).count()
    # The running max may include events with the same broker time, but only older ones, so the result is unaffected.
    with_max_time = with_ordered_running_aggregate(
        arrivals, "front", F.max, "second", order=["broker_time", "second"]
    )

    def build_late_metrics(window: int, delay: int) -> Column:
        window_end = (period_index("second", window) + 1) * window
        late_count = sum_or_zero(
            F.when(window_end + delay <= F.col("front"), F.col("count"))
        )
        return F.struct(
            F.lit(window).alias("window_seconds"),
            F.lit(delay).alias("delay_seconds"),
            late_count.alias("late_messages"),
            F.try_divide(late_count, F.sum("count")).alias("late_share"),
        )

    late_metrics = F.array(
        *(
            build_late_metrics(*setting)
            for setting in product(window_seconds, delay_seconds)
        )
    )
    return with_max_time.agg(late_metrics.alias("outcomes")).select(
        F.inline("outcomes")
    )


def consumer_lag(archived: DataFrame, batch: str) -> DataFrame:
    """Compute each partition's row count, distinct offset count and ``lag`` (rows remaining after each ``batch``)."""
    batch_counts = archived.groupBy(
        "msg_partition", F.col(batch).alias("batch")
    ).count()
    all_batches = F.sort_array(F.collect_set("batch").over(Window.partitionBy()))

    def compute_lag(batch_id: Column) -> Column:
        later_batches = F.filter("counts", lambda entry: entry["batch"] > batch_id)
        return F.aggregate(
            later_batches,
            F.lit(0).cast("long"),
            lambda acc, entry: acc + entry["count"],
        )

    lags = (
        batch_counts.withColumn("batches", all_batches)
        .groupBy("msg_partition", "batches")
        .agg(F.collect_list(F.struct("batch", "count")).alias("counts"))
        .select("msg_partition", F.transform("batches", compute_lag).alias("lag"))
    )
    count_aggs = F.count("*").alias("archived_rows"), F.count_distinct(
        "msg_offset"
    ).alias("distinct_offsets")
    return (
        archived.groupBy("msg_partition").agg(*count_aggs).join(lags, "msg_partition")
    )


def _merge_offset_ranges(ranges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge contiguous offset ranges with the same ``repeated`` flag; ``next_offset`` is the next range's start."""
    offset_window = Window.partitionBy(*partition_cols).orderBy("first_offset")
    is_contiguous = F.lag("last_offset").over(offset_window) + 1 == F.col(
        "first_offset"
    )
    same_flag = F.lag("repeated").over(offset_window) == F.col("repeated")
    return (
        ranges.withColumn(
            "run_no", F.sum(1 - flag(is_contiguous & same_flag)).over(offset_window)
        )
        .groupBy(*partition_cols, "run_no", "repeated")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("stored_rows").alias("stored_rows"),
        )
        .withColumn("next_offset", F.lead("first_offset").over(offset_window))
    )


def _build_offset_findings(
    ranges: DataFrame, report_run: Column, report_hole: Column
) -> DataFrame:
    repeated = F.struct(
        "first_offset", "last_offset", F.lit("repeated").alias("finding"), "stored_rows"
    )
    missing = F.struct(
        (F.col("last_offset") + 1).alias("first_offset"),
        (F.col("next_offset") - 1).alias("last_offset"),
        F.lit("missing").alias("finding"),
        F.lit(0).cast("long").alias("stored_rows"),
    )
    has_gap = F.col("next_offset") - 1 > F.col("last_offset")
    findings = F.array(
        F.when(report_run & F.col("repeated"), repeated),
        F.when(report_hole & has_gap, missing),
    )
    return ranges.select("msg_partition", F.inline(F.array_compact(findings)))


def find_offset_anomalies(
    archived: DataFrame, offsets_per_block: int | None = None
) -> DataFrame:
    """Find the maximal contiguous offset ranges that are ``missing`` from an archive or ``repeated`` in it.

    Blocks of offsets are checked in parallel. Only the first and last range of each block can be affected by
    adjacent blocks, so only those two are compared across the whole partition. The default block size is about the
    square root of the row count, which keeps both steps to about a million rows per task at a trillion events.
    """
    block_size = offsets_per_block or balanced_slice_width(archived.count())

    def get_block_id(offset_col: str) -> Column:
        return period_index(offset_col, block_size)

    offsets = (
        archived.groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("stored_rows"))
        .withColumns(
            {
                "block": get_block_id("msg_offset"),
                "first_offset": F.col("msg_offset"),
                "last_offset": F.col("msg_offset"),
                "repeated": F.col("stored_rows") > 1,
            }
        )
    )
    block_ranges = _merge_offset_ranges(offsets, ["msg_partition", "block"])
    is_boundary = (F.col("run_no") == 1) | F.col("next_offset").isNull()
    boundary_ranges = _merge_offset_ranges(
        block_ranges.filter(is_boundary), ["msg_partition"]
    )
    interior_findings = _build_offset_findings(
        block_ranges, report_run=~is_boundary, report_hole=F.lit(True)
    )
    boundary_findings = _build_offset_findings(
        boundary_ranges,
        F.lit(True),
        report_hole=get_block_id("next_offset") != get_block_id("last_offset"),
    )
    return interior_findings.unionByName(boundary_findings)
