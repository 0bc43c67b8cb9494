"""The session queries in DuckDB SQL."""

from clicktide.plans.inputs_sql import (
    ARCHIVED_CTES,
    SITE_CTES,
    SITE_EPOCH_SECONDS,
    SITE_SESSIONS_CTES,
    TYPED_EVENTS_CTE,
    instant,
    seconds,
    build_session_ctes,
)

SITE_EVENT_QUALITY = f"""
WITH counts AS (
    SELECT count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (length(user_id) > 50) AS long_user,
           count(*) FILTER (event_type IS NULL) AS null_type,
           count(*) FILTER (event_time IS NULL) AS null_time,
           count(event_time) - count({SITE_EPOCH_SECONDS}) AS unreadable_time,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM site_events)) AS repeated_row,
           count(*) AS total_rows
    FROM site_events
)
SELECT check_name, failing_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failing_rows)
"""

SESSIONIZE = f"""
WITH {SITE_SESSIONS_CTES}
SELECT user_id, event_type, t AS event_time, previous_t AS prev_event_time,
       (t - previous_t) / 60 AS time_diff_min, new_session, session_id
FROM sessions_events
"""

WINDOW_PARTITION_SUM = f"""
WITH {SITE_SESSIONS_CTES}
SELECT user_id, event_type, {instant("t")} AS event_time,
       CAST(sum(new_session) OVER (PARTITION BY user_id) AS BIGINT) AS session_count
FROM sessions_events
"""

SESSION_EXPORT = f"WITH {SITE_SESSIONS_CTES} SELECT * EXCLUDE purchases FROM sessions"

SESSION_METRICS = f"WITH {TYPED_EVENTS_CTE}, {build_session_ctes('typed')} SELECT * EXCLUDE purchases FROM sessions"

ARCHIVE_SESSIONS = f"""
WITH {ARCHIVED_CTES}, {build_session_ctes("archived WHERE t IS NOT NULL")},
sums AS (SELECT user_id, session_id, CAST(sum(value) AS BIGINT) AS total_value FROM sessions_events GROUP BY ALL)
SELECT s.* EXCLUDE (session_date, session_key, purchases), total_value
FROM sessions s JOIN sums ON s.user_id IS NOT DISTINCT FROM sums.user_id AND s.session_id = sums.session_id
"""

SESSION_BOUNCE = f"""
WITH {SITE_SESSIONS_CTES},
judged AS (
    SELECT session_date, 'single_type' AS bounce_rule, unique_event_types = 1 AS bounced FROM sessions
    UNION ALL
    SELECT session_date, 'single_event', total_events = 1 FROM sessions
)
SELECT session_date, bounce_rule, count(*) AS sessions, count(*) FILTER (bounced) AS bounces,
       count(*) FILTER (bounced) / count(*) AS bounce_rate
FROM judged
GROUP BY ALL
"""

SESSION_DURATION_RANGE = f"""
WITH {SITE_SESSIONS_CTES}
SELECT min(session_duration_sec) AS min_session_duration, max(session_duration_sec) AS max_session_duration
FROM sessions
"""

CONCURRENT_SESSIONS = f"""
WITH {SITE_SESSIONS_CTES},
open_seconds AS (
    SELECT session_key, unnest(generate_series({seconds("session_start")}, {seconds("session_end")})) AS t
    FROM sessions
),
hours AS (
    SELECT floor(t / 3600) AS hour_no, count(DISTINCT session_key) AS open_sessions FROM open_seconds GROUP BY ALL
),
loads AS (SELECT floor(t / 3600) AS hour_no, t, count(*) AS at_once FROM open_seconds GROUP BY ALL)
SELECT {instant("hour_no * 3600")} AS hour_start, open_sessions, at_once AS peak_sessions,
       {instant("t")} AS peak_time
FROM hours JOIN loads USING (hour_no)
QUALIFY row_number() OVER (PARTITION BY hour_no ORDER BY at_once DESC, t) = 1
"""

SESSION_GAP_SWEEP = f"WITH {SITE_CTES} " + " UNION ALL ".join(f"""(
    WITH {build_session_ctes("site", gap_seconds=60 * minutes)}
    SELECT {minutes} AS gap_minutes, count(*) AS sessions, count(*) FILTER (is_bounce = 1) AS bounces,
           avg(total_events) AS avg_events, avg(session_duration_sec) AS avg_duration_sec,
           max(session_duration_sec) AS max_duration_sec
    FROM sessions
    HAVING count(*) > 0
)""" for minutes in (5, 15, 30, 60, 120))

DAILY_SESSION_DASHBOARD = f"""
WITH {SITE_SESSIONS_CTES}
SELECT session_date, count(*) AS sessions, count(DISTINCT [user_id]) AS users,
       count(*) FILTER (session_id = 1) AS new_users, CAST(sum(total_events) AS BIGINT) AS total_events,
       avg(is_bounce) AS bounce_rate, avg(session_duration_sec) AS avg_duration_sec,
       median(session_duration_sec) AS median_duration_sec
FROM sessions
GROUP BY ALL
"""

SESSION_TABLE_AUDIT = f"""
WITH timed AS (
    SELECT *, {seconds("session_start")} AS first_sec, {seconds("session_end")} AS last_sec FROM session_store
),
judged AS (
    SELECT session_id IS NULL OR first_sec IS NULL OR last_sec IS NULL OR total_events IS NULL
               OR unique_event_types IS NULL OR session_duration_sec IS NULL OR is_bounce IS NULL
               OR session_date IS NULL AS incomplete,
           session_duration_sec <> last_sec - first_sec AS wrong_duration,
           is_bounce <> CAST(unique_event_types = 1 AS INT) AS wrong_bounce,
           session_date <> CAST({instant("first_sec")} AS DATE) AS wrong_date,
           session_key <> concat_ws('-', user_id, session_id, session_date) AS wrong_key,
           first_sec - max(greatest(first_sec, last_sec)) OVER (
               PARTITION BY user_id ORDER BY first_sec NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) <= 1800 AS cut_off
    FROM timed
)
SELECT check_name, failing_rows, (SELECT count(*) FROM session_store) AS total_rows
FROM (
    UNPIVOT (SELECT CAST(coalesce(count_if(COLUMNS(*)), 0) AS BIGINT) FROM judged)
    ON COLUMNS(*) INTO NAME check_name VALUE failing_rows
)
"""
