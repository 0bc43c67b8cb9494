"""Small date-partitioned dashboard tables. A rerun overwrites only the partitions it produces."""

from pyspark.sql import DataFrame

from clicktide.models.automation import flag_automated_users, exclude_automated_users
from clicktide.operators.audience import build_daily_user_sketches
from clicktide.operators.session_reports import daily_summary
from clicktide.operators.sessions import (
    SESSION_GAP,
    build_sessions,
    filter_identified_events,
)
from clicktide.operators.skew import scaled_shuffle_partitions
from clicktide.sinks.archive import overwrite_partitions


def _refresh_table(rows: DataFrame, path: str, date_column: str) -> DataFrame:
    overwrite_partitions(rows, path, date_column)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def refresh_session_dashboard(
    events: DataFrame,
    path: str,
    gap_seconds: int = SESSION_GAP,
    only_people: bool = False,
) -> DataFrame:
    """Write daily session, user, bounce and duration metrics, and return the full table.

    If ``only_people`` is true, sessions of users flagged as automated are excluded.
    """
    sessions = build_sessions(events, gap_seconds)
    if only_people:
        sessions = exclude_automated_users(
            sessions, flag_automated_users(events, gap_seconds=gap_seconds)
        )
    with scaled_shuffle_partitions(events):
        return _refresh_table(daily_summary(sessions), path, "session_date")


def refresh_user_sketches(events: DataFrame, path: str) -> DataFrame:
    """Write daily sketches of identified users, and return the full table."""
    return _refresh_table(
        build_daily_user_sketches(filter_identified_events(events)),
        path,
        "activity_date",
    )
