"""Commands for publishing and consuming messages and maintaining the serving table of window totals."""

from argparse import Namespace

from pyspark.sql import SparkSession

from clicktide.cli.declaring import Option, command, required_option, flag_option
from clicktide.cli.shared import (
    ARCHIVE_OPTIONS,
    ARCHIVE_INPUT_OPTIONS,
    LATENESS_OPTION,
    OUTPUT_OPTIONS,
    SUBSCRIPTION_OPTIONS,
    TOPIC_OPTION,
    write_or_show,
    open_table,
    read_archived_events,
    subscribe,
    build_table_options,
)
from clicktide.functions.times import MINUTE, shift_back
from clicktide.jobs import ingest as consumer
from clicktide.jobs import messaging
from clicktide.operators import activity
from clicktide.sinks.archive import PARTITION_SECONDS
from clicktide.sinks.database import Database
from clicktide.sinks.layouts import ACTIVITY_TABLE
from clicktide.sinks.relational import RelationalTable
from clicktide.sources.serving import (
    DEFAULT_ACTIVITY_TABLE,
    read_latest_windows,
    read_serving_table,
)
from clicktide.sources.tables import OUTBOX_SCHEMA, read_validated_parquet
from clicktide.sources.topics import open_topic
from clicktide.streaming.runner import UpsertSink

WINDOW = Option("--window-seconds", "length of a window", type=int, default=MINUTE)
SERVING_TABLE_OPTIONS = (
    required_option(
        "--source",
        "JDBC URL of the serving table's database, or a Parquet copy of the table",
    ),
    Option("--table", "the table, if in a database", default=DEFAULT_ACTIVITY_TABLE),
)
TOTALS_OPTIONS = (
    *build_table_options(
        DEFAULT_ACTIVITY_TABLE,
        instead=Option("--totals", "keep the totals in this folder, as Parquet"),
    ),
    WINDOW,
)


def _open_totals_output(spark: SparkSession, args: Namespace) -> UpsertSink:
    return (
        consumer.totals_in_files(spark, args.totals)
        if args.totals
        else open_table(spark, args, ACTIVITY_TABLE)
    )


@command(
    required_option("--input", "Parquet outbox events"),
    TOPIC_OPTION,
    flag_option(
        "--apply-delays",
        "date each event back by its delay_seconds, to try out late events",
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish outbox events to a topic as JSON messages."""
    events = read_validated_parquet(spark, args.input, OUTBOX_SCHEMA)
    if args.apply_delays:
        events = events.withColumn(
            "event_time", shift_back("event_time", "delay_seconds")
        )
    messaging.publish(events, open_topic(spark, args.topic))


@command(
    *SUBSCRIPTION_OPTIONS,
    *ARCHIVE_OPTIONS,
    Option(
        "--file-rows",
        "gather each micro-batch into archive files of up to about this many rows",
        type=int,
    ),
    *TOTALS_OPTIONS,
    LATENESS_OPTION,
    Option("--quarantine", "also keep unusable messages here"),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic, archiving every event and upserting window totals."""
    consumer.ingest(
        subscribe(spark, args),
        args.archive,
        _open_totals_output(spark, args),
        args.checkpoints,
        args.every,
        grain=args.grain,
        file_rows=args.file_rows,
        window_seconds=args.window_seconds,
        lateness=args.lateness,
        quarantine=args.quarantine,
    )


@command(
    TOPIC_OPTION,
    required_option("--accepted", "folder for events"),
    required_option("--quarantine", "folder for failures"),
)
def screen_messages(spark: SparkSession, args: Namespace) -> None:
    """Validate a topic's messages, writing valid events and quarantining the rest with a rejection reason."""
    messaging.screen_messages(
        open_topic(spark, args.topic).read(), args.accepted, args.quarantine
    )


@command(
    *ARCHIVE_INPUT_OPTIONS,
    *TOTALS_OPTIONS,
    flag_option("--only-differences", "compare first and write less"),
)
def backfill_totals(spark: SparkSession, args: Namespace) -> None:
    """Recompute window totals from an event archive and upsert them into the serving table."""
    if args.folder and PARTITION_SECONDS[args.grain] % args.window_seconds:
        raise SystemExit(
            "the folder holds only part of some windows, whose stored totals would be lost"
        )
    job = consumer.correct_totals if args.only_differences else consumer.backfill_totals
    upserted = job(
        read_archived_events(spark, args),
        _open_totals_output(spark, args),
        args.window_seconds,
    )
    print(f"{upserted.count()} totals upserted")


@command(
    *SERVING_TABLE_OPTIONS,
    Option("--rows", "how many rows to show", type=int, default=10),
)
def latest_windows(spark: SparkSession, args: Namespace) -> None:
    """Show the serving table's latest windows."""
    read_latest_windows(spark, args.source, args.table, args.rows).show(
        args.rows, truncate=False
    )


@command(*ARCHIVE_INPUT_OPTIONS, *SERVING_TABLE_OPTIONS, WINDOW, *OUTPUT_OPTIONS)
def audit_totals(spark: SparkSession, args: Namespace) -> None:
    """Compare the serving table with totals recomputed from an event archive, by date."""
    recomputed_totals = activity.recompute_window_totals(
        read_archived_events(spark, args), args.window_seconds
    )
    audit = activity.audit_daily_totals(
        recomputed_totals, read_serving_table(spark, args.source, args.table)
    )
    write_or_show(audit.orderBy("window_date", ascending=False), args)


@command(
    *ARCHIVE_INPUT_OPTIONS,
    required_option("--database", "JDBC URL of a MySQL or Derby database"),
    Option("--table", "the existing serving table", default=DEFAULT_ACTIVITY_TABLE),
    WINDOW,
    *OUTPUT_OPTIONS,
)
def check_table(spark: SparkSession, args: Namespace) -> None:
    """Validate an existing serving table. On failure, list the totals at risk and exit with an error."""
    table = RelationalTable(
        Database.from_environment(spark, args.database), args.table, ACTIVITY_TABLE
    )
    if table.faults():
        errors, at_risk_totals = consumer.preflight(
            read_archived_events(spark, args), table, args.window_seconds
        )
        write_or_show(at_risk_totals, args)
        raise SystemExit("; ".join(errors))
    print(f"{args.table} is fit")
