"""Input helpers shared by the query modules."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.messages import decode_valid_events
from clicktide.operators.sessions import normalize_events, filter_identified_events
from clicktide.sources.tables import read_table


def utc_midnight(iso_date: str) -> datetime:
    """Return midnight UTC for an ISO date string."""
    return datetime.fromisoformat(iso_date).replace(tzinfo=timezone.utc)


def site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize site events, keeping those with a valid timestamp."""
    return normalize_events(read_table(spark, data_dir, "site_events"))


def read_visitor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read site events with a valid timestamp and a non-null ``user_id``."""
    return filter_identified_events(site_events(spark, data_dir))


def topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid events from the stored topic messages, including their broker timestamps."""
    return decode_valid_events(
        read_table(spark, data_dir, "topic_messages"), "broker_time"
    )
