"""Shuffle a corpus too large for one machine into shards of equal row count, in two passes and entirely in the JVM.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all rows, which is split
into shards. Rows cross the network only once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import prevent_filter_pushdown, sum_or_zero
from clicktide.llm.documents import WRITE_SETTINGS, stored
from clicktide.operators.skew import (
    balanced_slice_width,
    repeat_rows,
    with_running_aggregate,
)
from clicktide.runtime import session_settings, get_shuffle_partitions

BUCKET_BYTES = 16 << 20
# Estimated per-row overhead, excluding the text. This also bounds the number of rows per bucket.
ROW_BYTES = 128
BUCKETS_PER_TASK = 8


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``, the position of each of a ``bucket``'s ``size`` rows after a Fisher-Yates shuffle.

    Step ``i`` of the inside-out algorithm draws a position from 0 to ``i``, moves the row there to position ``i``,
    and puts row ``i`` in the drawn position. SQL arrays are immutable, so the swaps are traced instead: a row stays
    put until a later step draws its position and moves it to that step's index. Sorting the draws by position finds
    those steps, and pointer jumping resolves each chain of moves to its final position.
    """

    def build_visits(step: Column) -> Column:
        draw = F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1)
        fill_visit = F.struct(
            step.alias("place"), step.alias("step"), F.lit(False).alias("drawn")
        )
        return F.array(
            fill_visit,
            F.struct(
                draw.alias("place"), step.alias("step"), F.lit(True).alias("drawn")
            ),
        )

    def with_next_move(visit: Column, index: Column) -> Column:
        next_visit = F.get("visits", index + 1)
        return visit.withField(
            "moved_to",
            F.when(next_visit["place"] == visit["place"], next_visit["step"]),
        )

    def resolve_position(draw: Column) -> Column:
        position = F.coalesce(F.col("resting")[draw["moved_to"]], draw["place"])
        return F.struct(draw["step"].alias("step"), position.alias("place"))

    sorted_visits = F.sort_array(
        F.flatten(F.transform(F.sequence(F.lit(0), F.col("size") - 1), build_visits))
    )
    fills = F.filter("moves", lambda move: ~move["drawn"])
    draws = F.filter("moves", lambda move: move["drawn"])
    final_positions = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2("size"))),
        F.transform(fills, lambda fill: F.coalesce(fill["moved_to"], fill["place"])),
        lambda pointers, _: F.transform(pointers, lambda position: pointers[position]),
    )
    return (
        buckets.withColumn("visits", prevent_filter_pushdown(sorted_visits))
        .withColumn(
            "moves", prevent_filter_pushdown(F.transform("visits", with_next_move))
        )
        .withColumn("resting", prevent_filter_pushdown(final_positions))
        .withColumn(
            "places",
            prevent_filter_pushdown(
                F.sort_array(F.transform(draws, resolve_position))["place"]
            ),
        )
        .drop("visits", "moves", "resting")
    )


def _salt_duplicate_keys(records: DataFrame) -> DataFrame:
    """Add a ``variant`` salt so that rows with a duplicate ``key`` are also spread across buckets."""
    duplicate_counts = (
        records.groupBy(F.col("key").alias("repeated"))
        .count()
        .filter(F.col("count") > 1)
    )
    duplicate_keys = stored(duplicate_counts.select("repeated"), "repeated-keys")
    unsalted = records.withColumn("variant", F.lit(0).cast("long"))
    if duplicate_keys.isEmpty():
        return unsalted
    join_condition = F.col("key").eqNullSafe(F.col("repeated"))
    record_counts = (
        records.groupBy("key", "record")
        .count()
        .join(duplicate_keys, join_condition, "left_semi")
    )
    salted = repeat_rows(
        record_counts.withColumn("variant", F.xxhash64(F.to_json("record"))),
        "count",
        ["variant"],
    )
    salted = stored(
        salted.select(
            "key", "record", F.xxhash64("variant", "copy_no").alias("variant")
        ),
        "copies",
    )
    return unsalted.join(duplicate_keys, join_condition, "left_anti").unionByName(
        salted
    )


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    key: str = "doc_id",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Randomly assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. The order depends only on the rows, ``seed`` and ``bucket_bytes``, not
    on the input's storage layout or the cluster. Duplicate texts are distributed like any other rows.

    Null texts and keys are treated as ordinary values. Rows with a duplicate key each get their own slot, even if
    they are identical. Some shards are empty when there are fewer rows than shards, and empty input returns an empty
    DataFrame. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_count, text_bytes = docs.agg(
        F.count("*"), sum_or_zero(F.octet_length(F.col("text").cast("string")))
    ).first()
    bucket_count = max(
        shards, math.ceil((text_bytes + row_count * ROW_BYTES) / bucket_bytes)
    )
    partition_count = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(bucket_count / BUCKETS_PER_TASK),
    )

    records = _salt_duplicate_keys(
        docs.drop("shard", "slot").select(
            F.col(key).alias("key"), F.struct("*").alias("record")
        )
    )
    bucketed = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "key", "variant"), F.lit(bucket_count))
    )
    bucket_sizes = stored(
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")), "bucket-sizes"
    )
    buckets = with_running_aggregate(
        bucket_sizes,
        "end",
        F.sum,
        "size",
        position="bucket",
        slice_width=balanced_slice_width(bucket_count),
    )
    permutations = fisher_yates(buckets.repartition(partition_count, "bucket"), seed)

    step = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("key", "variant")) - 1
    )
    position = F.col("end") - F.col("size") + F.col("places")[F.col("step")]
    shard = F.call_function("div", F.col("position") * shards, F.lit(max(row_count, 1)))
    shard_start = F.call_function("div", shard * row_count + shards - 1, F.lit(shards))
    return (
        bucketed.repartition(partition_count, "bucket")
        .withColumn("step", step)
        .join(permutations.hint("merge"), "bucket")
        .select("record", position.alias("position"))
        .select(
            "record.*",
            shard.cast("int").alias("shard"),
            (F.col("position") - shard_start).alias("slot"),
        )
    )


def write_shards(
    docs: DataFrame, output_dir: str, shards: int, **shuffle_options
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` as Parquet partitioned by shard, and read it back.

    ``output_dir`` must not already exist. Rows within each file are sorted by slot.
    """
    spark = docs.sparkSession
    shuffled = shuffle_into_shards(docs, shards, **shuffle_options)
    with session_settings(spark, WRITE_SETTINGS):
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir)
    return spark.read.schema(shuffled.schema).parquet(output_dir)
