"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import clicktide
from clicktide.cli import activity, archives, models, queries, sessions, tables
from clicktide.runtime import build_session

COMMANDS = (
    sessions.check_events,
    sessions.export_sessions,
    sessions.load_sessions,
    sessions.serve_sessions,
    sessions.stream_sessions,
    sessions.archive_sessions,
    sessions.read_sessions,
    sessions.repair_sessions,
    sessions.refresh_dashboard,
    activity.publish,
    activity.ingest,
    activity.screen_messages,
    activity.backfill_totals,
    activity.latest_windows,
    activity.audit_totals,
    activity.check_table,
    archives.read_archive,
    archives.audit_archive,
    archives.compact_archive,
    archives.deduplicate_archive,
    archives.catch_up_archive,
    tables.read_table,
    tables.compact_table,
    models.predict,
    models.score_predictions,
    models.segment_users,
    models.find_automated_users,
    queries.query,
    queries.sql,
)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Parsing stores the selected subcommand's handler in ``run``."""
    parser = ArgumentParser(prog="clicktide", description=clicktide.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(clicktide.__name__).setLevel(logging.INFO)
    args.run(build_session(f"clicktide {args.command}"), args)
