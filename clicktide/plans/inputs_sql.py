"""Shared inputs as DuckDB common table expressions (CTEs), written for clarity rather than scale.

Times are returned as timezone-naive UTC timestamps, regardless of the connection's time zone. ``t`` is epoch seconds.
"""


def utc(column: str) -> str:
    """Return SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def seconds(column: str) -> str:
    """Return SQL that converts a timestamp to whole epoch seconds, rounded down."""
    return f"CAST(floor(epoch_us({column}) / 1000000) AS BIGINT)"


def instant(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timezone-naive UTC timestamp."""
    return f"make_timestamp(CAST({epoch_seconds} AS BIGINT) * 1000000)"


def build_session_ctes(
    events_table: str, cte_name: str = "sessions", gap_seconds: int = 1800
) -> str:
    """Build the CTEs that sessionize ``events_table``.

    ``<cte_name>_events`` adds a session ID to each event, and ``<cte_name>`` has one row per session.
    """
    return f"""
{cte_name}_events AS (
    SELECT *, CAST(sum(new_session) OVER (PARTITION BY user_id ORDER BY t) AS BIGINT) AS session_id
    FROM (
        SELECT *, CASE WHEN t - previous_t <= {gap_seconds} THEN 0 ELSE 1 END AS new_session
        FROM (
            SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t, event_type NULLS FIRST) AS previous_t
            FROM {events_table}
        )
    )
),
{cte_name} AS (
    SELECT user_id, session_id, {instant("min(t)")} AS session_start, {instant("max(t)")} AS session_end,
           count(*) AS total_events, count(DISTINCT event_type) AS unique_event_types,
           max(t) - min(t) AS session_duration_sec, CAST(count(DISTINCT event_type) = 1 AS INT) AS is_bounce,
           CAST(session_start AS DATE) AS session_date,
           concat_ws('-', user_id, session_id, session_date) AS session_key,
           count(*) FILTER (event_type = 'purchase') AS purchases
    FROM {cte_name}_events
    GROUP BY user_id, session_id
)"""


def build_window_totals_sql(events_table: str, window_seconds: int = 60) -> str:
    """Build a query that aggregates ``events_table`` by tumbling window, user and event type."""
    window_start = f"floor(t / {window_seconds}) * {window_seconds}"
    return f"""
    SELECT {instant(window_start)} AS window_start, {instant(f"{window_start} + {window_seconds}")} AS window_end,
           user_id, event_type, CAST(sum(value) AS BIGINT) AS total_value, count(*) AS event_count
    FROM {events_table}
    GROUP BY ALL"""


_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

SITE_EPOCH_SECONDS = rf"""
    CASE WHEN regexp_full_match(event_time, '\d{{4}}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}') AND event_time NOT LIKE '0000%'
         THEN {seconds("try_strptime(event_time, '%Y-%m-%d %H:%M:%S')")} END"""

SITE_CTES = f"""
site AS (
    SELECT * FROM (SELECT user_id, event_type, {SITE_EPOCH_SECONDS} AS t FROM site_events) WHERE t IS NOT NULL
),
visitors AS (SELECT * FROM site WHERE user_id IS NOT NULL)"""

SITE_SESSIONS_CTES = f"{SITE_CTES}, {build_session_ctes('site')}"
VISITOR_SESSIONS_CTES = f"{SITE_CTES}, {build_session_ctes('visitors')}"

TYPED_EVENTS_CTE = f"typed AS (SELECT user_id, event_type, {seconds('ts')} AS t FROM events WHERE ts IS NOT NULL)"

_VALID_EVENT_PREDICATE = (
    "user_id IS NOT NULL AND t IS NOT NULL AND length(event_type) <= 50"
)

DECODED_CTES = rf"""
texts AS MATERIALIZED (
    SELECT msg_partition, msg_offset, {utc("broker_time")} AS broker_time, payload, try(decode(payload)) AS text
    FROM topic_messages
),
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
    FROM texts
),
fields AS MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(object, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(object, '$.user_id') AS INT) END AS user_id,
           CASE WHEN json_type(object, '$.value') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(object, '$.value') AS INT) END AS value,
           json_extract_string(object, '$.event_type') AS event_type,
           json_extract_string(object, '$.event_time') AS time_text
    FROM objects
),
decoded AS MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY_PATTERN}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                     AND time_text NOT LIKE '0000%'
                THEN {seconds("try_strptime(time_text[:19], '%Y-%m-%dT%H:%M:%S')")}
                     - CASE time_text[20] WHEN '+' THEN 1 ELSE -1 END * coalesce(
                           3600 * TRY_CAST(time_text[21:22] AS INT) + 60 * TRY_CAST(time_text[24:25] AS INT), 0)
           END AS t,
           CAST(broker_time AS DATE) AS batch_date,
           dense_rank() OVER (ORDER BY CAST(broker_time AS DATE)) - 1 AS batch_no
    FROM fields
),
usable AS (SELECT * FROM decoded WHERE {_VALID_EVENT_PREDICATE})"""

ARCHIVED_CTES = f"""
archived AS (
    SELECT DISTINCT msg_partition, msg_offset, user_id, event_type, value, {seconds("event_time")} AS t
    FROM event_archive
),
usable_archived AS (SELECT * FROM archived WHERE {_VALID_EVENT_PREDICATE})"""

STORED_TOTALS_CTE = f"""
stored_totals AS (
    SELECT * REPLACE (
        {utc("window_start")} AS window_start, {utc("window_end")} AS window_end,
        {utc("created_at")} AS created_at, {utc("updated_at")} AS updated_at
    )
    FROM activity_store
)"""

STORED_SESSIONS_CTE = f"""
stored_sessions AS (
    SELECT * REPLACE ({utc("session_start")} AS session_start, {utc("session_end")} AS session_end)
    FROM session_store
)"""
