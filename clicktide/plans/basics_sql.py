"""DuckDB SQL equivalents of the basic queries."""

from clicktide.plans.inputs_sql import (
    DECODED_CTES,
    SITE_EPOCH_SECONDS,
    STORED_TOTALS_CTE,
    TYPED_EVENTS_CTE,
    instant,
    seconds,
    build_session_ctes,
    utc,
)

SOURCE_SEQUENCE = "SELECT row_number() OVER () AS n FROM site_events"

MAP_VALUES = f"SELECT n, 2 * n AS doubled FROM ({SOURCE_SEQUENCE})"

MAP_ROW_FIELD = "SELECT event_type FROM site_events"

PROJECT_COLUMNS = f"""
SELECT msg_partition AS "partition", msg_offset AS "offset", {utc("broker_time")} AS "timestamp"
FROM topic_messages
"""

PROJECT_DERIVED = f"""
SELECT user_id, event_type, {instant("t")} AS event_time, CAST({instant("t")} AS DATE) AS event_date
FROM (SELECT user_id, event_type, {SITE_EPOCH_SECONDS} AS t FROM site_events)
"""

PROJECT_SQL_EXPR = f"""
SELECT id, {seconds("window_end")} - {seconds("window_start")} AS window_seconds,
       total_value / nullif(event_count, 0) AS mean_value
FROM activity_store
"""

PROJECT_STRUCT_FIELDS = f"WITH {DECODED_CTES} SELECT msg_partition, msg_offset, user_id, event_type FROM decoded"

FILTER_EQUALS = "SELECT * FROM site_events WHERE event_type = 'click'"

FILTER_AFTER_PROJECT = "SELECT user_id FROM events WHERE event_type = 'click'"

PREDICATE_IS_NULL = "SELECT * FROM site_events WHERE user_id IS NULL"

PREDICATE_GREATER = """
SELECT session_key, session_duration_sec FROM session_store WHERE session_duration_sec > 1800
"""

CASE_WHEN = """
SELECT session_key,
       CASE WHEN is_bounce = 1 THEN 'bounced' WHEN session_duration_sec > 600 THEN 'engaged'
            WHEN session_duration_sec >= 0 THEN 'brief' ELSE 'unknown' END AS engagement
FROM session_store
"""

COUNT_ROWS = "SELECT count(*) AS total_records FROM event_archive"

COUNT_FILTERED = f"SELECT count(*) AS click_count FROM ({FILTER_EQUALS})"

COUNT_BY_GROUP = 'SELECT event_type, count(*) AS "count" FROM site_events GROUP BY ALL'

COUNT_BY_GROUP_SQL = (
    "SELECT event_type, count(*) AS cnt FROM event_archive GROUP BY ALL"
)

AGG_MIN_MAX = f"""
SELECT user_id, {instant("min(t)")} AS first_event, {instant("max(t)")} AS last_event
FROM (SELECT user_id, {SITE_EPOCH_SECONDS} AS t FROM site_events)
GROUP BY user_id
"""

AGG_COUNT_DISTINCT = """
SELECT user_id, count(DISTINCT event_type) AS unique_event_types FROM site_events GROUP BY ALL
"""

AGG_SUM_COUNT = """
SELECT user_id, event_type, CAST(sum(value) AS BIGINT) AS total_value, count(*) AS event_count
FROM event_archive
GROUP BY ALL
"""

WINDOW_LAG = f"""
WITH {TYPED_EVENTS_CTE}, {build_session_ctes("typed")}
SELECT user_id, event_type, t AS event_time, previous_t AS prev_event_time FROM sessions_events
UNION ALL
SELECT user_id, event_type, NULL, NULL FROM events WHERE ts IS NULL
"""

WINDOW_GAP_MINUTES = f"""
WITH timed AS (SELECT *, {seconds("event_time")} AS t FROM event_archive WHERE event_time IS NOT NULL),
{build_session_ctes("timed")}
SELECT user_id, event_type, t AS event_time, (t - previous_t) / 60 AS time_diff_min FROM sessions_events
"""

WINDOW_RUNNING_SUM = f"""
WITH {STORED_TOTALS_CTE}
SELECT id, user_id, window_start, event_count,
       CAST(sum(event_count) OVER (PARTITION BY user_id ORDER BY {seconds("window_start")}) AS BIGINT)
           AS events_so_far
FROM stored_totals
"""

LIMIT_ROWS = f"""
SELECT {utc("broker_time")} AS broker_time, msg_partition, msg_offset FROM topic_messages ORDER BY ALL LIMIT 5
"""

LAYOUT_CACHE = f"""
SELECT user_id, count(*) AS clicks, count(*) / sum(count(*)) OVER () AS share
FROM ({FILTER_EQUALS})
GROUP BY user_id
"""

LAYOUT_REPARTITION = "SELECT * FROM site_events"
