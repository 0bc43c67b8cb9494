"""Profile the distribution of rows across partitions and assign row indexes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero
from clicktide.storage import materialize

# monotonically_increasing_id() stores the per-partition row number in this many low bits, and the partition ID above.
_ROW_BITS = 33


def profile_partition_distribution(
    df: DataFrame, key: str = "user_id", writers: int = 4
) -> DataFrame:
    """Count rows and distinct keys per writer under round-robin (``even``) and hash (``by_user``) partitioning.

    Assignments are computed without repartitioning, so the profiling job is not affected by the skew it measures.
    """
    round_robin_writer = F.pmod(
        F.monotonically_increasing_id() % (1 << _ROW_BITS) + F.spark_partition_id(),
        F.lit(writers),
    )
    key_counts = (
        df.select(key, round_robin_writer.alias("dealt_to"))
        .groupBy(key)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(F.col("dealt_to") == writer).alias(f"dealt_{writer}")
                for writer in range(writers)
            ),
        )
        .withColumn("hashed_to", F.pmod(F.hash(key), F.lit(writers)))
    )

    def build_writer_stats(layout: str, writer: int, key_row_count: Column) -> Column:
        return F.struct(
            F.lit(layout).alias("layout"),
            F.lit(writer).alias("writer_no"),
            sum_or_zero(key_row_count).alias("row_count"),
            F.count_if(key_row_count > 0).alias("users"),
            sum_or_zero("rows").alias("total_rows"),
        )

    round_robin_stats = [
        build_writer_stats("even", writer, F.col(f"dealt_{writer}"))
        for writer in range(writers)
    ]
    hash_stats = [
        build_writer_stats(
            "by_user", writer, F.when(F.col("hashed_to") == writer, F.col("rows"))
        )
        for writer in range(writers)
    ]
    return key_counts.agg(
        F.array(*round_robin_stats, *hash_stats).alias("loads")
    ).select(F.inline("loads"))


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a consecutive zero-based index in the current row order. Sort the input first if order matters.

    Rows are numbered within each partition and materialized so that a task retry cannot change their IDs. Only the
    per-partition row counts go through a global cumulative sum.
    """
    with_ids = materialize(
        df.withColumn("_id", F.monotonically_increasing_id()), "numbered"
    )
    with_partition_ids = with_ids.withColumn("_task", F.shiftright("_id", _ROW_BITS))
    preceding_row_count = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    offsets = (
        with_partition_ids.groupBy("_task")
        .count()
        .select("_task", preceding_row_count.alias("_start"))
    )
    return (
        with_partition_ids.join(
            F.broadcast(offsets), "_task"
        )  # Safe to broadcast: one row per partition
        .withColumn(index_col, F.col("_start") + F.col("_id") % (1 << _ROW_BITS))
        .drop("_id", "_task", "_start")
    )
