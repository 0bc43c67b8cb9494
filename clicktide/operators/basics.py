"""General-purpose DataFrame helpers for operations that take more than one Spark call."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.runtime import kept
from clicktide.storage import materialize


def map_column(
    df: DataFrame,
    input_col: str,
    transform: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``transform`` to ``input_col``. Pass a pandas UDF for arbitrary Python."""
    return df.withColumn(output_col, transform(F.col(input_col)))


def ask_sql(statement: str, views: Mapping[str, DataFrame], **parameters) -> DataFrame:
    """Run a SQL statement against DataFrames registered as temporary views, binding ``:name`` parameters.

    The views are dropped once the statement is resolved. Raises if a view with the same name already exists.
    """
    spark = next(iter(views.values())).sparkSession
    with ExitStack() as cleanup:
        for name, df in views.items():
            df.createTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement, args=parameters)


def with_row_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add the total row count to every row without shuffling the rows."""
    return df.withColumn(count_col, df.agg(F.count("*")).scalar())


def count_and_preview(
    df: DataFrame, count_col: str, preview_rows: int = 5
) -> DataFrame:
    """Return ``preview_rows`` arbitrary rows with the total row count. ``df`` is computed once, then unpersisted."""
    with kept(df):
        row_count = df.count()
        preview = materialize(df.limit(preview_rows), "preview")
    return preview.withColumn(count_col, F.lit(row_count).cast("long"))


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, ranked from 1. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
