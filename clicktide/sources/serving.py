"""Read the serving table of window totals from a JDBC database or Parquet."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.activity import get_latest_windows
from clicktide.sinks.database import Database
from clicktide.sinks.layouts import ACTIVITY_TABLE
from clicktide.sinks.relational import RelationalTable

DEFAULT_ACTIVITY_TABLE = "activity_totals"
_COLUMNS = (
    "id",
    *(field.name for field in ACTIVITY_TABLE.data_fields),
    "created_at",
    "updated_at",
)
_LATEST_FIRST = {"window_start": "DESC", "id": "ASC"}


def _get_relational_table(
    spark: SparkSession, location: str, table: str
) -> RelationalTable | None:
    if not location.startswith("jdbc:"):
        return None
    return RelationalTable(
        Database.from_environment(spark, location), table, ACTIVITY_TABLE
    )


def read_serving_table(
    spark: SparkSession, location: str, table: str = DEFAULT_ACTIVITY_TABLE
) -> DataFrame:
    """Read the serving table. ``location`` is a Parquet path or the JDBC URL of the database containing ``table``."""
    jdbc_table = _get_relational_table(spark, location, table)
    return (jdbc_table.read() if jdbc_table else spark.read.parquet(location)).select(
        *_COLUMNS
    )


def read_latest_windows(
    spark: SparkSession,
    location: str,
    table: str = DEFAULT_ACTIVITY_TABLE,
    limit: int = 10,
) -> DataFrame:
    """Read the serving table's latest ``limit`` rows with row numbers. For JDBC, the limit is pushed down."""
    jdbc_table = _get_relational_table(spark, location, table)
    df = (
        jdbc_table.first_rows(_LATEST_FIRST, limit)
        if jdbc_table
        else spark.read.parquet(location)
    )
    return get_latest_windows(df.select(*_COLUMNS), limit)
