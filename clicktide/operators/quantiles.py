"""Approximate percentiles from quantile sketches merged across partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 10_000


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the exact row count and the approximate percentile value."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(value_col, fractions, ACCURACY)
    return (
        df.groupBy(group_col)
        .agg(F.count("*").alias(count_as), estimates.alias(value_col))
        .withColumn("percentile", F.array(*map(F.lit, percentiles)))
        .select(group_col, count_as, F.inline(F.arrays_zip("percentile", value_col)))
        .select(group_col, "percentile", count_as, value_col)
    )
