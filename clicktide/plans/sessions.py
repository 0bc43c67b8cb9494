"""Sessionization and session reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs.dashboards import refresh_session_dashboard
from clicktide.jobs.session_export import keyed_sessions
from clicktide.operators import session_reports
from clicktide.operators.messages import deduplicate_messages
from clicktide.operators.quality import check_site_events, check_stored_sessions
from clicktide.operators.sequences import label_events, with_session_count
from clicktide.operators.sessions import (
    normalize_events,
    build_sessions,
    build_session_spans,
    with_session_key,
)
from clicktide.plans.inputs import site_events
from clicktide.sources.tables import read_table
from clicktide.storage import create_work_dir


def site_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw site events failing each quality check, to show what the session job will drop or quarantine."""
    return check_site_events(read_table(spark, data_dir, "site_events"))


def session_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored sessions that are incomplete, internally inconsistent or split at a load boundary."""
    return check_stored_sessions(read_table(spark, data_dir, "session_store"))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site event with its session number and the gap since the user's previous event."""
    return label_events(site_events(spark, data_dir))


def window_partition_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's total session count to each site event."""
    return with_session_count(site_events(spark, data_dir))


def session_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions the export job would produce from the site events, without writing them."""
    return keyed_sessions(read_table(spark, data_dir, "site_events"))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the typed ``events`` table, which has integer user ids and sub-second timestamps."""
    return with_session_key(
        build_sessions(
            normalize_events(read_table(spark, data_dir, "events"), time="ts")
        )
    )


def archive_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the archived player events and sum the event values per session."""
    events = normalize_events(
        deduplicate_messages(read_table(spark, data_dir, "event_archive")),
        keep=["value"],
    )
    return build_sessions(events, sums={"total_value": "value"})


def session_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bounce rates under two definitions of a bounce: a single event type and a single event."""
    return session_reports.compute_bounce_rates(
        build_sessions(site_events(spark, data_dir))
    )


def session_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum session duration."""
    return session_reports.compute_duration_range(
        build_session_spans(site_events(spark, data_dir))
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of session duration."""
    return session_reports.estimate_duration_percentiles(
        build_session_spans(site_events(spark, data_dir))
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly open session counts and peak concurrency, for capacity planning."""
    return session_reports.compute_hourly_concurrency(
        build_session_spans(site_events(spark, data_dir))
    )


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts, bounces and durations for inactivity timeouts from five minutes to two hours."""
    return session_reports.compare_session_timeouts(site_events(spark, data_dir))


def daily_session_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily session metrics table and read it back."""
    return refresh_session_dashboard(
        site_events(spark, data_dir), create_work_dir(spark, "dashboard")
    )
