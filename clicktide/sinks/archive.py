"""Write Parquet archives to any Hadoop file system, with one ``column=value`` partition per time period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import DAY, HOUR, MINUTE, format_time_label, utc_date

# Partition column for each supported time grain of an event archive.
PARTITION_COLUMNS = {
    "day": "event_date",
    "hour": "event_hour",
    "minute": "event_minute",
    "second": "event_date_time",
}
PARTITION_SECONDS = {"day": DAY, "hour": HOUR, "minute": MINUTE, "second": 1}
_PARTITION_FORMATS = {
    "hour": "yyyy-MM-dd HH",
    "minute": "yyyy-MM-dd HH-mm",
    "second": "yyyy-MM-dd HH-mm-ss",
}


def with_partition_column(events: DataFrame, grain: str = "day") -> DataFrame:
    """Add the partition column for ``grain``. Events with a null event time go to the null partition."""
    if grain not in PARTITION_COLUMNS:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {list(PARTITION_COLUMNS)}"
        )
    if grain == "day":
        partition_value = utc_date("event_time")
    else:
        partition_value = F.substring(
            format_time_label("event_time"), 1, len(_PARTITION_FORMATS[grain])
        )
    return events.withColumn(PARTITION_COLUMNS[grain], partition_value)


def _partitioned_writer(df: DataFrame, partition_column: str):
    # Rebalancing coalesces a small partition into one file and still splits a large one across many tasks.
    return df.hint("rebalance", partition_column).write.partitionBy(partition_column)


def write_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Write ``df`` to a new archive partitioned by ``partition_column``."""
    _partitioned_writer(df, partition_column).parquet(path)


def append_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Append ``df`` to an archive partitioned by ``partition_column``."""
    _partitioned_writer(df, partition_column).mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions unchanged."""
    writer = _partitioned_writer(df, partition_column).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def append_events(events: DataFrame, path: str, grain: str = "day") -> None:
    """Append events to an archive partitioned by event time. The archive must not be a streaming sink."""
    append_partitions(
        with_partition_column(events, grain), path, PARTITION_COLUMNS[grain]
    )
