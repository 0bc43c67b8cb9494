"""Helpers for Spark session setup, configuration, caching and in-memory DataFrames."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and connectors are configured through ``spark-submit``."""
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize: the configured value, or one per core.

    With dynamic allocation the cluster may have very few cores initially, so the fallback is at least Spark's default.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
    if configured:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
    return cores


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Cached partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples via Arrow, since reading a list would start a Python worker per core."""
    parsed_schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)
