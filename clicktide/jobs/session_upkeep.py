"""Incrementally update a session table from chronological loads or from events that arrive in any order.

Both modes read only the new events and the sessions they can affect, so merge cost does not grow with the table.
The table version is the number of the last applied load or micro-batch, which makes replays idempotent.
Each table type uses its own directory name, so it cannot be opened with another type's schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.times import epoch_seconds, utc_date
from clicktide.jobs.session_export import upsert_sessions
from clicktide.operators.session_merge import (
    SESSION_MEASURES_SCHEMA,
    assign_incremental_session_ids,
    preaggregate_events,
    is_session_row,
    merge_sessions,
    build_changeset,
    build_rare_type_rows,
)
from clicktide.operators.sessions import (
    SESSION_GAP,
    fragments,
    session_date,
    event_type_aggregates,
    with_session_key,
)
from clicktide.runtime import kept
from clicktide.sinks.relational import RelationalTable
from clicktide.sinks.session_files import SessionFileTable
from clicktide.sources.archive import read_archive
from clicktide.storage import materialize
from clicktide.streaming.aggregates import (
    CLOSED_SESSION_SCHEMA,
    DEFAULT_LATENESS,
    closed_sessions,
    aggregate_closed_sessions,
)
from clicktide.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    start_append_stream,
    start_foreach_batch,
)

# Sessions are partitioned by start date, with two exceptions: each user's latest session in a numbered table, and
# sessions that cross at least two midnights in a timed table.
LATEST_FOLDER, LONG_FOLDER = "latest", "long"


def numbered_session_table(
    spark: SparkSession, path: str, user_type: str = "string"
) -> SessionFileTable:
    """Return the table for :func:`load_sessions`, which stores each session's ID and its first and last load."""
    schema = f"user_id {user_type}, session_id bigint, {SESSION_MEASURES_SCHEMA}, first_load int, last_load int"
    return SessionFileTable(spark, f"{path}/sessions-by-number", schema)


def timed_session_table(
    spark: SparkSession, path: str, user_type: str = "int"
) -> SessionFileTable:
    """Return the table for :func:`merge_events`, which keys sessions by user and start time."""
    return SessionFileTable(
        spark,
        f"{path}/sessions-by-start",
        f"user_id {user_type}, {SESSION_MEASURES_SCHEMA}",
    )


def _filter_to_event_users(df: DataFrame, events: DataFrame) -> DataFrame:
    users = events.select(F.col("user_id").alias("_user")).distinct()
    return df.join(users, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi")


def _with_partition_folder(
    merged: DataFrame, is_special: Column, special_folder: str
) -> DataFrame:
    return merged.withColumn(
        "folder",
        F.when(is_special, special_folder).otherwise(session_date().cast("string")),
    )


def load_sessions(
    events: DataFrame,
    table: SessionFileTable,
    load_number: int,
    gap_seconds: int = SESSION_GAP,
) -> bool:
    """Apply the next load, extending open sessions and continuing their IDs. Return False if it was already applied.

    Load numbers start at 1. A load that skips a number is rejected, since the skipped load could never be applied later.
    """
    expected_load = max(table.version(), 0) + 1
    if not 1 <= load_number <= expected_load:
        raise ValueError(
            f"load {load_number} is out of turn; the table is waiting for load {expected_load}"
        )
    if load_number == expected_load:
        latest_sessions = table.rows.read(folders=[LATEST_FOLDER])
        new_fragments, rare_events = preaggregate_events(events, gap_seconds)
        numbered_sessions = assign_incremental_session_ids(
            merge_sessions(
                _filter_to_event_users(latest_sessions, new_fragments),
                new_fragments,
                gap_seconds,
            ),
            load_number,
        )
        with kept(
            _with_partition_folder(numbered_sessions, F.col("is_latest"), LATEST_FOLDER)
        ) as merged:
            # Force evaluation so that an invalid load fails once here rather than in every downstream step.
            merged.count()
            rare_type_rows = materialize(
                build_rare_type_rows(merged, latest_sessions, rare_events, gap_seconds),
                "types",
            )
            table.apply(
                build_changeset(merged, latest_sessions, rare_type_rows), load_number
            )
    return load_number == expected_load


def upsert_changed_sessions(
    table: SessionFileTable,
    since_load: int,
    serving_table: RelationalTable,
    quarantine_path: str,
) -> int:
    """Upsert sessions changed in or after ``since_load`` into a relational table and return the rejected row count.

    An extended session keeps its ID and start time, and therefore its key, so the new row replaces the old one.
    """
    changed_sessions = table.read(F.col("last_load") >= since_load).drop(
        "first_load", "last_load"
    )
    with kept(with_session_key(changed_sessions)) as sessions:
        return upsert_sessions(sessions, serving_table, quarantine_path)


def read_candidate_sessions(
    table: SessionFileTable, events: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Read the stored rows that ``events`` could change, pruning partitions by date and filtering by user."""
    event_sec = epoch_seconds("event_time")
    first_date, last_date = (
        utc_date(F.timestamp_seconds(event_sec + offset))
        for offset in (-gap_seconds, gap_seconds)
    )
    start_dates = F.explode(
        F.sequence(F.date_sub("first", 1), "last").cast("array<string>")
    )
    date_ranges = events.groupBy(
        first_date.alias("first"), last_date.alias("last")
    ).agg(F.min(event_sec).alias("earliest"))
    candidate_partitions = date_ranges.select(start_dates, "earliest").collect()
    earliest_sec = min((event_sec for _, event_sec in candidate_partitions), default=0)
    is_recent = ~is_session_row() | (
        F.col("session_end") >= F.timestamp_seconds(F.lit(earliest_sec - gap_seconds))
    )
    return _filter_to_event_users(
        table.rows.read(
            is_recent, {LONG_FOLDER, *(folder for folder, _ in candidate_partitions)}
        ),
        events,
    )


def merge_events(
    events: DataFrame,
    table: SessionFileTable,
    version: int,
    gap_seconds: int = SESSION_GAP,
) -> None:
    """Merge events into the table, however late they are. Do nothing if the table has already reached ``version``.

    Afterwards, ``table.written_by(version)`` lists the changes.
    """
    if version <= table.version():
        return
    is_long = F.datediff(utc_date("session_end"), session_date()) > 1
    with kept(events.select("user_id", "event_type", "event_time")) as new_events:
        stored_sessions = read_candidate_sessions(table, new_events, gap_seconds)
        new_fragments = fragments(
            new_events, gap_seconds, measures=event_type_aggregates()
        )
        changed_sessions = merge_sessions(
            stored_sessions, new_fragments, gap_seconds
        ).filter("changed")
        with kept(
            _with_partition_folder(changed_sessions, is_long, LONG_FOLDER)
        ) as merged:
            table.apply(
                build_changeset(
                    merged,
                    stored_sessions,
                    build_rare_type_rows(
                        merged, stored_sessions, new_events, gap_seconds
                    ),
                ),
                version,
            )


def start_session_stream(
    events: DataFrame,
    table: SessionFileTable,
    checkpoint_path: str,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    gap_seconds: int = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize an event stream into a table that must be used only with this checkpoint.

    The table holds the state, so open sessions can be queried at any time and arbitrarily late events are still
    merged into their sessions. The trade-off is that every micro-batch reads the table's recent files.
    :func:`start_closed_session_stream` is a cheaper alternative.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.version():
            raise RuntimeError(
                "the session table is ahead of the checkpoint, so they do not belong together"
            )
        merge_events(batch_df, table, batch_id, gap_seconds)

    return start_foreach_batch(
        events.select("user_id", "event_type", "event_time"),
        merge_batch,
        checkpoint_path,
        trigger_interval,
    )


def start_closed_session_stream(
    events: DataFrame,
    archive_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    gap_seconds: int = SESSION_GAP,
    lateness: str = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Append each session to a date-partitioned archive once, when it closes. Open sessions stay in Spark's state store."""
    session_spans = aggregate_closed_sessions(events, gap_seconds, lateness).select(
        "*", session_date()
    )
    return start_append_stream(
        session_spans,
        archive_path,
        checkpoint_path,
        trigger_interval,
        folder_columns=["session_date"],
    )


def read_closed_sessions(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the sessions archived by :func:`start_closed_session_stream`, with their metrics and dates."""
    return closed_sessions(
        read_archive(spark, archive_path, CLOSED_SESSION_SCHEMA)
    ).select("*", session_date())
