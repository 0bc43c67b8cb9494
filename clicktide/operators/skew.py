"""Joins, running aggregates and row expansion that stay parallel on skewed data.

A shuffle is modeled as ten equal-sized buckets per task (``LANES_PER_TASK``). A key is *hot* if its rows exceed one
bucket, so there are always fewer hot keys than buckets, regardless of table size.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import ColumnOrName, as_column, sum_or_zero
from clicktide.functions.times import period_index
from clicktide.operators.layout import with_row_index
from clicktide.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from clicktide.storage import materialize

LANES_PER_TASK = 10
COPIES_PER_CHUNK = 10_000
ROWS_PER_TASK = 250_000
MAX_LARGE_KEYS = 10_000


def repartition_by_row_count(
    rows: DataFrame, row_count: int, *key: ColumnOrName
) -> DataFrame:
    """Repartition ``rows`` by ``key`` into the session's shuffle partition count, or more if ``row_count`` needs it.

    Spark would size partitions by compressed bytes, which poorly predicts the memory used by sorts and aggregations.
    """
    return rows.repartition(
        max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(row_count / ROWS_PER_TASK),
        ),
        *key,
    )


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager:
    """Count ``rows`` and return a context manager that scales shuffle partitions to that row count.

    This is the equivalent of :func:`repartition_by_row_count` for the implicit shuffles in aggregations and joins.
    AQE coalesces partitions only up to one byte per allowed row. Broadcast joins require a hint, since Spark also
    selects those by compressed bytes. This is a no-op if the rows fit in one task per core.
    """
    spark = rows.sparkSession
    required = math.ceil(rows.count() / ROWS_PER_TASK)
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return nullcontext()
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(required, configured)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            ROWS_PER_TASK // 5
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ROWS_PER_TASK),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(spark, settings)


def _buckets_needed(keys: DataFrame, weight: str) -> Column:
    total_rows = keys.agg(sum_or_zero(weight)).first()[0]
    rows_per_bucket = (
        total_rows // (LANES_PER_TASK * get_shuffle_partitions(keys.sparkSession)) + 1
    )
    return F.ceil(F.col(weight) / rows_per_bucket)


def is_hot_key(keys: DataFrame, key: Sequence[str], weight: str) -> Column:
    """Return a predicate on the ``key`` columns that matches the hot keys in ``keys``.

    The ``weight`` column holds each key's row count. Keys are compared by hash, so rare false positives are possible.
    """
    key_hash = F.xxhash64(*key)
    hot_keys = keys.filter(_buckets_needed(keys, weight) > 1).select(key_hash).collect()
    return key_hash.isin([row[0] for row in hot_keys])


def is_large_key(keys: DataFrame, key: Sequence[str], weight: str) -> Column:
    """Like :func:`is_hot_key`, but also match keys that exceed one bucket under :func:`repartition_by_row_count`.

    If more than ``MAX_LARGE_KEYS`` keys qualify, the predicate matches every key.
    """
    key_hash = F.xxhash64(*key)
    exceeds_bucket = (_buckets_needed(keys, weight) > 1) | (
        F.col(weight) > ROWS_PER_TASK // LANES_PER_TASK
    )
    large_keys = keys.filter(exceeds_bucket).select(key_hash).take(MAX_LARGE_KEYS + 1)
    return (
        F.lit(True)
        if len(large_keys) > MAX_LARGE_KEYS
        else key_hash.isin([row[0] for row in large_keys])
    )


def join_salted(rows: DataFrame, lookup: DataFrame, key: str, weight: str) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which has one row per ``key``, salting hot keys. The join is null-safe.

    The ``weight`` column of ``lookup`` holds each key's row count and is excluded from the result. A hot key's rows
    are salted across as many buckets as they need, and its lookup row is replicated to each. The salt is derived
    from the source partition ID, so a retried task assigns the same salts.
    """
    materialized = materialize(lookup.withColumnRenamed(key, "_key"), "facts")
    with_bucket_counts = materialized.withColumn(
        "_lanes", _buckets_needed(materialized, weight)
    ).drop(weight)
    hot_keys = with_bucket_counts.filter(F.col("_lanes") > 1).select("_key", "_lanes")
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    # Safe to broadcast: there are fewer hot keys than buckets.
    salted = rows.join(F.broadcast(hot_keys), same_key, "left").select(
        *rows.columns,
        F.coalesce(F.spark_partition_id() % F.col("_lanes"), F.lit(0)).alias(
            "_dealt_to"
        ),
    )
    replicated_lookup = with_bucket_counts.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    joined = salted.join(
        replicated_lookup, same_key & (F.col("_dealt_to") == F.col("_lane")), "left"
    )
    return joined.drop("_dealt_to", "_key", "_lanes", "_lane")


def balanced_slice_width(num_positions: int) -> int:
    """Return a slice width near the square root of ``num_positions``, balancing slice count and slice size."""
    return math.isqrt(num_positions) + 1


def with_running_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: ColumnOrName,
    *,
    position: ColumnOrName,
    slice_width: int,
    by: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value`` within each group, ordered by ``position``.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``, and ``position`` a non-null integer. Rows at the same
    position get the same result, and are included in it unless ``include_current`` is false.

    Each group is split into slices of ``slice_width`` positions that run in parallel. Each slice gets one carry-in
    row with the aggregate of all preceding slices, so only one subtotal per slice is sorted across a whole group.
    ``rows`` is scanned twice.
    """
    sliced = rows.withColumns(
        {
            "_value": as_column(value),
            "_slice": period_index(position, slice_width),
            "_place": F.pmod(as_column(position), F.lit(slice_width)),
        }
    )
    prior_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        sliced.groupBy(*by, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(prior_window), "_place": F.lit(-1)}
        )
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy("_place")
        .rangeBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        sliced.unionByName(carry_in, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(running_window))
        .filter(F.col("_place") >= 0)
        .drop("_value", "_slice", "_place")
    )


def with_ordered_running_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: ColumnOrName,
    *,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`with_running_aggregate` using ``order`` as the sort key, which must be unique within each group.

    The rows are sorted and indexed first, so slices are sized by row count even if the sort key is skewed.
    """
    indexed = with_row_index(rows.orderBy(*by, *order), "_row_no")
    width = balanced_slice_width(indexed.count())
    return with_running_aggregate(
        indexed,
        output_col,
        agg_func,
        value,
        position="_row_no",
        slice_width=width,
        by=by,
    ).drop("_row_no")


def repeat_rows(rows: DataFrame, copies: str, spread_by: Sequence[str]) -> DataFrame:
    """Replicate each row by the positive count in its ``copies`` column, adding a zero-based ``copy_no``.

    Large counts are split into chunks distributed across partitions. The partition count is fixed, because
    Spark would size partitions by input bytes rather than output rows.
    """
    last_index = F.col(copies) - 1
    # Scale the chunk size with the square root of the count to keep both the chunk list and each chunk small.
    chunk_size = F.greatest(F.ceil(F.sqrt(copies)), F.lit(COPIES_PER_CHUNK))
    chunk_starts = F.sequence(F.lit(0), last_index, chunk_size)
    copy_indices = F.sequence(
        "_chunk", F.least(F.col("_chunk") + chunk_size - 1, last_index)
    )
    return (
        rows.withColumn("_chunk", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(rows.sparkSession), *spread_by, "_chunk")
        .withColumn("copy_no", F.explode(copy_indices))
        .drop("_chunk")
    )
