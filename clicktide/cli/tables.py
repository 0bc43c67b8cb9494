"""Commands for file-backed tables, which are stored as a snapshot plus a changelog."""

from argparse import Namespace

from pyspark.sql import SparkSession

from clicktide.cli.declaring import command, required_option
from clicktide.cli.shared import OUTPUT_OPTIONS, write_or_show
from clicktide.jobs.ingest import totals_in_files
from clicktide.jobs.session_upkeep import numbered_session_table, timed_session_table
from clicktide.sinks.changelog import NO_ENTRY, KeyedFileTable
from clicktide.sinks.session_files import SessionFileTable

_TABLES_BY_COMMAND = {
    "load-sessions": numbered_session_table,
    "stream-sessions": timed_session_table,
    "ingest": totals_in_files,
}
FILE_TABLE_OPTIONS = (
    required_option("--folder", "folder of the table"),
    required_option(
        "--written-by", "the command that keeps the table", choices=_TABLES_BY_COMMAND
    ),
)


def _open(spark: SparkSession, args: Namespace) -> KeyedFileTable | SessionFileTable:
    table = _TABLES_BY_COMMAND[args.written_by](spark, args.folder)
    if table.version() == NO_ENTRY:
        raise SystemExit(f"no table has been written to {args.folder}")
    return table


@command(*FILE_TABLE_OPTIONS, *OUTPUT_OPTIONS)
def read_table(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a file-backed table of sessions or totals."""
    write_or_show(_open(spark, args).read(), args)


@command(*FILE_TABLE_OPTIONS)
def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Snapshot a file-backed table so that later reads and writes skip older changelog entries."""
    _open(spark, args).compact()
