"""Encode events as topic messages and decode them. Both directions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import prevent_filter_pushdown
from clicktide.functions.payloads import parse_payload, to_payload
from clicktide.functions.times import (
    MINUTE,
    floor_time,
    format_message_time,
    format_time_label,
    parse_message_time,
    shift_back,
)

# Partition and offset uniquely identify a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
POSITION_SCHEMA = "msg_partition int, msg_offset bigint"

# Maximum event type length in the serving table, in characters.
MAX_TYPE_LENGTH = 50


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    fields = F.col("fields")
    return (
        messages.withColumn("fields", prevent_filter_pushdown(parse_payload("payload")))
        .withColumn(
            "event_time",
            prevent_filter_pushdown(parse_message_time(fields["event_time"])),
        )
        .withColumns(
            {name: fields[name] for name in ("user_id", "event_type", "value")}
        )
        .withColumn("event_date_time", format_time_label("event_time"))
    )


def decode(messages: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Decode each message into an event with its partition, offset and ``extra_cols``. Unparseable fields are null."""
    return _with_parsed_fields(messages).select(
        "user_id",
        "event_type",
        "value",
        "event_time",
        *POSITION_COLUMNS,
        "event_date_time",
        *extra_cols
    )


def _has_valid_event_type() -> Column:
    return F.col("event_type").isNotNull() & (F.length("event_type") <= MAX_TYPE_LENGTH)


def usable(events: DataFrame) -> DataFrame:
    """Keep the events valid for aggregation: those with a user, a timestamp and a type that fits the serving table."""
    return events.filter(
        F.col("user_id").isNotNull()
        & F.col("event_time").isNotNull()
        & _has_valid_event_type()
    )


def decode_valid_events(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode messages and keep the valid events."""
    return usable(decode(messages, *extra_cols))


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add the first failed validation check as ``reason``, along with the raw ``payload``.

    Both are null for a valid message.
    """
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(F.col("fields").isNull(), "malformed")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(~_has_valid_event_type(), "bad_type")
    )
    rejected_payload = F.when(reason.isNotNull(), F.col("payload"))
    return decode(
        messages,
        "broker_time",
        rejected_payload.alias("payload"),
        reason.alias("reason"),
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the raw messages rejected by :func:`validate_messages`, with the rejection ``reason``."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "broker_time", "payload", "reason"
    )


def encode(events: DataFrame) -> DataFrame:
    """Serialize each event's user, time (in whole UTC seconds), value and type into a binary ``payload``."""
    event_time = format_message_time("event_time").alias("event_time")
    return events.select(
        to_payload("user_id", event_time, "value", "event_type").alias("payload")
    )


def with_shifted_time(
    events: DataFrame, delay_col: str, window_seconds: int = MINUTE
) -> DataFrame:
    """Add the event time shifted back by ``delay_col``, and flag events that move to a different window."""
    changes_window = floor_time("shifted_time", window_seconds) != floor_time(
        "event_time", window_seconds
    )
    return events.withColumn(
        "shifted_time", shift_back("event_time", delay_col)
    ).withColumn("changes_window", changes_window)


def deduplicate_messages(archived: DataFrame) -> DataFrame:
    """Drop the exact duplicates that failed writes leave in the archived events."""
    return archived.select(
        *POSITION_COLUMNS, "user_id", "event_type", "value", "event_time"
    ).distinct()


def exclude_archived_events(events: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the events whose (partition, offset) is not in the archive."""
    return events.join(
        archived.select(*POSITION_COLUMNS).distinct(),
        list(POSITION_COLUMNS),
        "left_anti",
    ).select(*events.columns)
