"""Expected outputs of the session jobs in DuckDB SQL."""

from clicktide.plans.inputs_sql import (
    ARCHIVED_CTES,
    DECODED_CTES,
    SITE_SESSIONS_CTES,
    STORED_SESSIONS_CTE,
    instant,
    seconds,
    build_session_ctes,
)

_USER_ID_WITHIN_LIMIT = "coalesce(length(user_id) <= 50, true)"

SESSION_EXPORT_JOB = f"WITH {SITE_SESSIONS_CTES} SELECT * EXCLUDE purchases, {_USER_ID_WITHIN_LIMIT} AS in_table FROM sessions"

SESSION_TABLE_APPEND = f"""
WITH {SITE_SESSIONS_CTES}, {STORED_SESSIONS_CTE}
SELECT session_key, 'stored' AS outcome, user_id, session_start, session_end, total_events FROM stored_sessions
UNION ALL
SELECT session_key,
       CASE WHEN NOT {_USER_ID_WITHIN_LIMIT} THEN 'too_long'
            WHEN session_key IN (SELECT session_key FROM stored_sessions) THEN 'duplicate_key'
            ELSE 'appended' END,
       user_id, session_start, session_end, total_events
FROM sessions
"""

SESSION_TABLE_UPSERT = f"""
WITH {SITE_SESSIONS_CTES}, {STORED_SESSIONS_CTE},
fitting AS (SELECT * FROM sessions WHERE {_USER_ID_WITHIN_LIMIT})
SELECT session_key, user_id, session_start, session_end, total_events, is_bounce, 'kept' AS merge_action
FROM stored_sessions ANTI JOIN fitting USING (session_key)
UNION ALL
SELECT session_key, user_id, session_start, session_end, total_events, is_bounce,
       CASE WHEN session_key IN (SELECT session_key FROM stored_sessions) THEN 'replaced' ELSE 'inserted' END
FROM fitting
"""

SESSION_ARCHIVE_OVERWRITE = f"""
WITH {SITE_SESSIONS_CTES}, {STORED_SESSIONS_CTE},
archive AS (
    SELECT session_date, total_events, is_bounce, true AS rewritten FROM sessions
    UNION ALL
    SELECT session_date, total_events, is_bounce, false
    FROM stored_sessions ANTI JOIN sessions USING (session_date)
)
SELECT session_date, count(*) AS sessions, CAST(sum(total_events) AS BIGINT) AS total_events,
       count(*) FILTER (is_bounce = 1) AS bounces, rewritten
FROM archive
GROUP BY ALL
"""

SESSION_INCREMENTAL_LOAD = f"""
WITH {SITE_SESSIONS_CTES}
SELECT * EXCLUDE (session_date, session_key, purchases),
       CASE WHEN session_start < DATE '2026-03-11' THEN 1 WHEN session_start < DATE '2026-03-21' THEN 2
            ELSE 3 END AS first_load,
       CASE WHEN session_end < DATE '2026-03-11' THEN 1 WHEN session_end < DATE '2026-03-21' THEN 2
            ELSE 3 END AS last_load
FROM sessions
"""

SESSION_LATE_MERGE = f"""
WITH {ARCHIVED_CTES}, {DECODED_CTES},
old_events AS (SELECT user_id, event_type, t FROM archived WHERE user_id IS NOT NULL AND t IS NOT NULL),
all_events AS (
    SELECT * FROM old_events
    UNION ALL
    SELECT user_id, event_type, t FROM usable ANTI JOIN archived USING (msg_partition, msg_offset)
),
{build_session_ctes("old_events", "earlier")}, {build_session_ctes("all_events", "later")}
SELECT user_id, session_start,
       CASE WHEN earlier.total_events IS NULL THEN 'insert' WHEN later.total_events IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       coalesce(later.session_end, earlier.session_end) AS session_end,
       coalesce(later.total_events, earlier.total_events) AS total_events
FROM earlier FULL JOIN later USING (user_id, session_start)
WHERE earlier.total_events IS DISTINCT FROM later.total_events
"""

SESSION_TABLE_REPAIR = f"""
WITH pieces AS (
    SELECT user_id, session_key AS old_key, total_events, {seconds("session_start")} AS s, {seconds("session_end")} AS e
    FROM legacy_sessions
    WHERE s <= e
),
reaching AS (
    SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, old_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS reached
    FROM pieces
),
numbered AS (
    SELECT *, count(*) FILTER (coalesce(s - reached > 1800, true)) OVER (PARTITION BY user_id ORDER BY s) AS session_id
    FROM reaching
)
SELECT user_id, session_id, {instant("min(s)")} AS session_start, {instant("max(e)")} AS session_end,
       max(e) - min(s) AS session_duration_sec, CAST(session_start AS DATE) AS session_date,
       concat_ws('-', user_id, session_id, session_date) AS session_key, count(*) AS pieces,
       CASE WHEN count(*) FILTER (total_events IS NULL OR s <= reached) = 0 THEN CAST(sum(total_events) AS BIGINT) END
           AS total_events
FROM numbered
GROUP BY user_id, session_id
"""
