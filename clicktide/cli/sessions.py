"""Commands for building and maintaining sessions."""

import json
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import SparkSession

from clicktide.cli.declaring import Option, command, required_option, flag_option
from clicktide.cli.shared import (
    GAP_OPTION,
    LATENESS_OPTION,
    OUTPUT_OPTIONS,
    SITE_INPUT_OPTION,
    SUBSCRIPTION_OPTIONS,
    write_or_show,
    get_gap_seconds,
    open_table,
    read_site_events,
    read_site_rows,
    subscribe,
    build_table_options,
)
from clicktide.jobs import dashboards, session_export, session_repair, session_upkeep
from clicktide.operators.messages import decode_valid_events
from clicktide.operators.quality import check_site_events
from clicktide.sinks.layouts import SESSION_TABLE
from clicktide.sources.tables import SESSION_SCHEMA, read_validated_parquet
from clicktide.streaming.runner import run_concurrent_streams

SESSION_ARCHIVE_OPTION = required_option(
    "--archive", "root folder of the session archive"
)
SESSION_FILES_OPTION = required_option("--sessions", "folder of the session table")
SESSION_TABLE_OUTPUT_OPTIONS = (
    *build_table_options("sessions"),
    required_option("--quarantine", "folder for sessions that the table refuses"),
)


@command(
    SITE_INPUT_OPTION,
    Option(
        "--tolerate",
        "largest share of rows that may fail one check",
        type=float,
        default=0.05,
    ),
)
def check_events(spark: SparkSession, args: Namespace) -> None:
    """Count the site events failing each data quality check, and exit with an error if any rate exceeds the threshold."""
    checks = check_site_events(read_site_rows(spark, args)).collect()
    print(json.dumps({check.check_name: check.failing_rows for check in checks}))
    failed_checks = [
        check.check_name
        for check in checks
        if check.failing_rows > args.tolerate * check.total_rows
    ]
    if failed_checks:
        raise SystemExit(f"too many rows fail {', '.join(failed_checks)}")


@command(
    SITE_INPUT_OPTION,
    SESSION_ARCHIVE_OPTION,
    *SESSION_TABLE_OUTPUT_OPTIONS,
    Option(
        "--mode",
        "append new input, or overwrite to rerun",
        choices=session_export.WRITE_MODES,
        default="append",
    ),
    GAP_OPTION,
)
def export_sessions(spark: SparkSession, args: Namespace) -> None:
    """Build sessions from site events and write them to a date-partitioned archive and a relational table."""
    raw_events = read_site_rows(spark, args)
    table = open_table(spark, args, SESSION_TABLE)
    report = session_export.export_sessions(
        raw_events,
        args.archive,
        table,
        args.quarantine,
        args.mode,
        get_gap_seconds(args),
    )
    print(json.dumps(asdict(report)))


@command(
    SITE_INPUT_OPTION,
    SESSION_FILES_OPTION,
    required_option("--load-no", "counts from 1; each is applied once", type=int),
    GAP_OPTION,
)
def load_sessions(spark: SparkSession, args: Namespace) -> None:
    """Apply the next incremental load of site events to a session table, extending open sessions."""
    table = session_upkeep.numbered_session_table(spark, args.sessions)
    events = read_site_events(spark, args)
    applied = session_upkeep.load_sessions(
        events, table, args.load_no, get_gap_seconds(args)
    )
    print(f"load {args.load_no} {'applied' if applied else 'was applied before'}")


@command(
    SESSION_FILES_OPTION,
    Option("--since-load", "the first load to pass on", type=int, default=1),
    *SESSION_TABLE_OUTPUT_OPTIONS,
)
def serve_sessions(spark: SparkSession, args: Namespace) -> None:
    """Upsert sessions created or extended by recent loads into a relational table."""
    source_table = session_upkeep.numbered_session_table(spark, args.sessions)
    serving_table = open_table(spark, args, SESSION_TABLE)
    print(
        f"{session_upkeep.upsert_changed_sessions(source_table, args.since_load, serving_table, args.quarantine)} sessions refused"
    )


@command(*SUBSCRIPTION_OPTIONS, SESSION_FILES_OPTION, GAP_OPTION)
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic and keep a session table up to date, including open sessions and late events."""
    table = session_upkeep.timed_session_table(spark, args.sessions)
    events = decode_valid_events(subscribe(spark, args))
    checkpoint = f"{args.checkpoints}/sessions"
    gap_seconds = get_gap_seconds(args)
    run_concurrent_streams(
        sessions=lambda: session_upkeep.start_session_stream(
            events, table, checkpoint, args.every, gap_seconds
        )
    )


@command(*SUBSCRIPTION_OPTIONS, SESSION_ARCHIVE_OPTION, GAP_OPTION, LATENESS_OPTION)
def archive_sessions(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic and append closed sessions to a date-partitioned archive."""
    events = decode_valid_events(subscribe(spark, args))
    checkpoint = f"{args.checkpoints}/closed-sessions"
    gap_seconds = get_gap_seconds(args)
    run_concurrent_streams(
        sessions=lambda: session_upkeep.start_closed_session_stream(
            events, args.archive, checkpoint, args.every, gap_seconds, args.lateness
        )
    )


@command(SESSION_ARCHIVE_OPTION, *OUTPUT_OPTIONS)
def read_sessions(spark: SparkSession, args: Namespace) -> None:
    """Show or export the sessions written by archive-sessions, with their metrics."""
    write_or_show(session_upkeep.read_closed_sessions(spark, args.archive), args)


@command(
    required_option("--input", "Parquet copy of a session table"),
    required_option("--target", "new folder for the repaired sessions"),
    required_option("--key-map", "new folder for each old key beside its new one"),
    required_option("--quarantine", "new folder for rows without proper bounds"),
    GAP_OPTION,
)
def repair_sessions(spark: SparkSession, args: Namespace) -> None:
    """Merge stored sessions that were split across daily loads, and renumber each user's sessions."""
    stored_sessions = read_validated_parquet(spark, args.input, SESSION_SCHEMA)
    session_repair.repair_sessions(
        stored_sessions,
        args.target,
        args.key_map,
        args.quarantine,
        get_gap_seconds(args),
    )


@command(
    SITE_INPUT_OPTION,
    required_option("--dashboard", "folder of the dashboard table"),
    flag_option(
        "--only-people", "leave the sessions of automated users out of the dashboard"
    ),
    Option("--sketches", "also keep each date's sketch of users in this folder"),
    GAP_OPTION,
)
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute daily session metrics from site events and overwrite the affected date partitions."""
    events = read_site_events(spark, args)
    dashboards.refresh_session_dashboard(
        events, args.dashboard, get_gap_seconds(args), args.only_people
    )
    if args.sketches:
        dashboards.refresh_user_sketches(events, args.sketches)
