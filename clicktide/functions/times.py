"""Parsing, rounding and formatting of UTC timestamps.

All functions use epoch seconds or ``timestamp_ntz``, so results are independent of the session time zone.
Invalid timestamp strings return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Two formats are accepted: "2026-03-02 09:30:00" in site logs and "2026-03-02T09:30:00Z", or the same with
# an offset such as "+05:30", in messages. The patterns validate the format; the cast rejects out-of-range values.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_SITE_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_MESSAGE_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)
_NTZ_TEXT_LENGTH = len("yyyy-MM-ddTHH:mm:ss")


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _parse_ntz_seconds(text: Column) -> Column:
    # Casting is about five times faster than parsing with a format pattern.
    return F.unix_timestamp(text.try_cast("timestamp_ntz"))


def parse_site_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_SITE_TIME_PATTERN), F.timestamp_seconds(_parse_ntz_seconds(text))
    )


def parse_message_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+HH:mm`` or ``-HH:mm``, returning null if invalid."""
    text = as_column(text)
    local_seconds = _parse_ntz_seconds(text.substr(1, _NTZ_TEXT_LENGTH))
    zone = text.substr(_NTZ_TEXT_LENGTH + 1, len("+HH:mm"))
    abs_offset = (
        zone.substr(2, 2).try_cast("int") * HOUR
        + zone.substr(5, 2).try_cast("int") * MINUTE
    )
    offset = (
        F.when(zone == "Z", 0)
        .when(zone.startswith("-"), -abs_offset)
        .otherwise(abs_offset)
    )
    return F.when(
        text.rlike(_MESSAGE_TIME_PATTERN), F.timestamp_seconds(local_seconds - offset)
    )


def ntz_to_utc(timestamp: ColumnOrName) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    return F.timestamp_seconds(
        (as_column(timestamp) - _ntz_epoch()).cast("decimal(18,6)")
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return F.unix_seconds(timestamp)


def period_index(value: ColumnOrName, length: int | Column) -> Column:
    """Return the zero-based period index, ``floor(value / length)``. Exact for any 64-bit integer."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(length)), F.lit(length))


def floor_time(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of ``seconds``."""
    return F.timestamp_seconds(
        period_index(epoch_seconds(timestamp), seconds) * seconds
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        period_index(epoch_seconds(timestamp), DAY).cast("int")
    )


def format_site_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    return F.timestamp_add("SECOND", epoch_seconds(timestamp), _ntz_epoch()).cast(
        "string"
    )


def format_message_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``, as used in published messages."""
    return F.concat(
        F.replace(format_site_time(timestamp), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def format_time_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH-mm-ss`` in UTC, avoiding colons so it is safe in directory names."""
    return F.replace(format_site_time(timestamp), F.lit(":"), F.lit("-"))


def shift_back(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Subtract ``seconds`` from ``timestamp``, preserving fractional seconds. A null delay is treated as zero."""
    micros = F.coalesce(as_column(seconds).cast("long"), F.lit(0)) * 1_000_000
    return F.timestamp_micros(F.unix_micros(timestamp) - micros)
