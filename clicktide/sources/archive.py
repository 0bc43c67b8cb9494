"""Read Parquet archives in full, by partition, or by bypassing a corrupt commit log."""

from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from clicktide import storage
from clicktide.sources.tables import DECODED_EVENT_SCHEMA

DAILY_EVENT_SCHEMA = f"{DECODED_EVENT_SCHEMA}, event_date date"


def _reader(spark: SparkSession, schema: str | None) -> DataFrameReader:
    return spark.read.schema(schema) if schema else spark.read


def has_commit_log(spark: SparkSession, path: str) -> bool:
    """Whether a stream writes this archive, so that readers only see the files that the stream has recorded."""
    return storage.exists(spark, f"{path}/_spark_metadata")


def read_archive(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read an entire archive. If a stream wrote it, only the files in its commit log are read.

    If ``schema`` is omitted, it is inferred from the files, which is not possible for an empty archive.
    """
    return _reader(spark, schema).parquet(path)


def read_partition(
    spark: SparkSession, path: str, value: date | str, folder_column: str = "event_date"
) -> DataFrame:
    """Read one partition with the inferred schema and the partition column. A missing partition yields no rows."""
    if not storage.list_names(spark, path):
        return spark.createDataFrame([], DAILY_EVENT_SCHEMA)
    partition_path = f"{path}/{folder_column}={value}"
    if storage.exists(spark, partition_path) and not has_commit_log(spark, path):
        return spark.read.option("basePath", path).parquet(partition_path)
    # A streaming sink's partition may contain files from failed writes, so read through the commit log at the root.
    archive_df = read_archive(spark, path)
    return archive_df.filter(F.col(folder_column) == value).withColumn(
        folder_column, F.lit(value)
    )


def recover_archive(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    folder_column: str = "event_date",
) -> DataFrame:
    """Read every data file, ignoring the commit log. The archive is not modified.

    Files from failed writes are included, so the result may contain duplicate messages.
    """
    if not storage.list_names(spark, path):
        return spark.createDataFrame([], schema or DAILY_EVENT_SCHEMA)
    return (
        _reader(spark, schema)
        .option("basePath", path)
        .parquet(f"{path}/{folder_column}=*")
    )
