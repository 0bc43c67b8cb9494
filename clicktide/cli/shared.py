"""CLI options shared across commands and the helpers that use them."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clicktide.cli.declaring import OneOf, Option, required_option, flag_option
from clicktide.functions.times import MINUTE
from clicktide.operators.sessions import SESSION_GAP, normalize_events
from clicktide.sinks.archive import PARTITION_COLUMNS
from clicktide.sinks.database import Database
from clicktide.sinks.layouts import TableLayout
from clicktide.sinks.relational import DEFAULT_WRITERS, RelationalTable
from clicktide.sources.archive import read_archive, read_partition, recover_archive
from clicktide.sources.tables import SITE_EVENT_SCHEMA, read_validated_parquet
from clicktide.sources.topics import (
    DEFAULT_MAX_MESSAGES,
    KAFKA_COLUMNS,
    START_POSITIONS,
    open_topic,
)
from clicktide.streaming.aggregates import DEFAULT_LATENESS
from clicktide.streaming.runner import DEFAULT_TRIGGER_INTERVAL, AVAILABLE_NOW

SITE_INPUT_OPTION = required_option("--input", "Parquet site events")
GAP_OPTION = Option(
    "--gap-minutes",
    "longest pause in a session",
    type=int,
    default=SESSION_GAP // MINUTE,
)


def read_site_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read raw site events from the path given by ``SITE_INPUT_OPTION``."""
    return read_validated_parquet(spark, args.input, SITE_EVENT_SCHEMA)


def read_site_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read and normalize site events, dropping rows without a valid timestamp."""
    return normalize_events(read_site_rows(spark, args))


def get_gap_seconds(args: Namespace) -> int:
    """Return the session gap given by ``GAP_OPTION``, in seconds."""
    return args.gap_minutes * MINUTE


TOPIC_OPTION = required_option("--topic", "kafka://servers/name, or a folder")
LATENESS_OPTION = Option(
    "--lateness", "how long to wait for late events", default=DEFAULT_LATENESS
)

SUBSCRIPTION_OPTIONS = (
    TOPIC_OPTION,
    required_option("--checkpoints", "shared folder for the job's progress and state"),
    Option(
        "--start-from",
        "where the first run begins",
        choices=START_POSITIONS,
        default="latest",
    ),
    Option(
        "--max-messages",
        "most messages in a micro-batch; 0 for all",
        type=int,
        default=DEFAULT_MAX_MESSAGES,
    ),
    OneOf(
        Option(
            "--every", "period between micro-batches", default=DEFAULT_TRIGGER_INTERVAL
        ),
        Option(
            "--until-done",
            "stop after the backlog",
            dest="every",
            action="store_const",
            const=AVAILABLE_NOW,
        ),
    ),
)


def subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the message stream configured by ``SUBSCRIPTION_OPTIONS``."""
    return open_topic(spark, args.topic, args.max_messages or None).subscribe(
        args.checkpoints, args.start_from
    )


ARCHIVE_OPTIONS = (
    required_option("--archive", "root folder of the event archive"),
    Option("--grain", "period of one folder", choices=PARTITION_COLUMNS, default="day"),
)
ARCHIVE_INPUT_OPTIONS = (
    *ARCHIVE_OPTIONS,
    OneOf(
        Option("--folder", "read only this folder, such as 2026-03-10"),
        flag_option("--recover", "read every file, whatever the commit log says"),
    ),
)


def read_archived_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the events selected by ``ARCHIVE_INPUT_OPTIONS``, renaming Kafka's partition and offset columns if present."""
    partition_column = PARTITION_COLUMNS[args.grain]
    if args.recover:
        archived_events = recover_archive(
            spark, args.archive, folder_column=partition_column
        )
    elif args.folder:
        archived_events = read_partition(
            spark, args.archive, args.folder, partition_column
        )
    else:
        archived_events = read_archive(spark, args.archive)
    return archived_events.withColumnsRenamed(
        {name: KAFKA_COLUMNS[name] for name in ("partition", "offset")}
    )


def build_table_options(
    default_table: str, instead: Option | None = None
) -> tuple[Option | OneOf, ...]:
    """Build the options for a relational sink, with ``instead`` as an optional alternative to ``--database``."""
    database_option = Option(
        "--database", "JDBC URL of a MySQL or Derby database", required=instead is None
    )
    return (
        (
            database_option
            if instead is None
            else OneOf(database_option, instead, needed=True)
        ),
        Option(
            "--table",
            "the table in the database, created if missing",
            default=default_table,
        ),
        Option(
            "--writers", "most connections at a time", type=int, default=DEFAULT_WRITERS
        ),
    )


def open_table(
    spark: SparkSession, args: Namespace, layout: TableLayout
) -> RelationalTable:
    """Open the table configured by the :func:`build_table_options` options, creating it if missing."""
    database = Database.from_environment(spark, args.database)
    return RelationalTable(
        database, args.table, layout, args.writers
    ).create_if_missing()


OUTPUT_OPTIONS = (
    Option(
        "--output", "write all rows to this new Parquet folder instead of showing some"
    ),
    Option("--rows", "how many rows to show", type=int, default=20),
)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` to Parquet or show its first rows, according to ``OUTPUT_OPTIONS``."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
