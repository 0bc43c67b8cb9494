"""Commands for inspecting and repairing event archives."""

from argparse import Namespace

from pyspark.sql import SparkSession

from clicktide.cli.declaring import Option, command, required_option
from clicktide.cli.shared import (
    ARCHIVE_OPTIONS,
    ARCHIVE_INPUT_OPTIONS,
    OUTPUT_OPTIONS,
    TOPIC_OPTION,
    write_or_show,
    read_archived_events,
)
from clicktide.jobs import archive_upkeep
from clicktide.operators.topic_health import find_offset_anomalies
from clicktide.sinks.archive import PARTITION_COLUMNS
from clicktide.sources.topics import open_topic

TARGET_OPTION = required_option(
    "--target", "root folder of the new archive, which must not exist yet"
)


@command(*ARCHIVE_INPUT_OPTIONS, *OUTPUT_OPTIONS)
def read_archive(spark: SparkSession, args: Namespace) -> None:
    """Show the schema, sample rows and row count of an event archive or one of its partitions."""
    archived_events = read_archived_events(spark, args)
    archived_events.printSchema()
    write_or_show(archived_events, args)
    print(f"{archived_events.count()} rows")


@command(*ARCHIVE_INPUT_OPTIONS, *OUTPUT_OPTIONS)
def audit_archive(spark: SparkSession, args: Namespace) -> None:
    """List missing or duplicated offset ranges in an event archive."""
    write_or_show(find_offset_anomalies(read_archived_events(spark, args)), args)


@command(
    *ARCHIVE_INPUT_OPTIONS,
    TARGET_OPTION,
    Option(
        "--rows-per-file",
        "size of the new files",
        type=int,
        default=archive_upkeep.ROWS_PER_FILE,
    ),
)
def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact an event archive into fewer files at a new path."""
    archive_upkeep.compact(
        read_archived_events(spark, args),
        args.target,
        PARTITION_COLUMNS[args.grain],
        args.rows_per_file,
    )


@command(*ARCHIVE_INPUT_OPTIONS, TARGET_OPTION)
def deduplicate_archive(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of an event archive to a new path."""
    archive_upkeep.deduplicate(
        read_archived_events(spark, args), args.target, args.grain
    )


@command(TOPIC_OPTION, *ARCHIVE_OPTIONS)
def catch_up_archive(spark: SparkSession, args: Namespace) -> None:
    """Backfill a compacted or repaired archive with missing messages from a topic."""
    backfilled_events = archive_upkeep.backfill_archive(
        open_topic(spark, args.topic).read(), args.archive, args.grain
    )
    print(f"{backfilled_events.count()} events added")
