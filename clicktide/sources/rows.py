"""Create DataFrames from caller-supplied values, for experiments and small lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def from_tuples(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from in-memory tuples. Types are inferred: ``int`` as bigint and ``str`` as string."""
    if not rows:
        raise ValueError("types cannot be inferred without a row")
    if any(len(row) != len(columns) for row in rows):
        raise ValueError(f"every row needs one value for each of {list(columns)}")
    return spark.createDataFrame(rows, list(columns))


def integer_range(
    spark: SparkSession, start: int, end: int, column: str = "n"
) -> DataFrame:
    """Return the integers from ``start`` to ``end`` inclusive, generated on the executors."""
    return spark.range(start, end + 1).toDF(column)
