"""DuckDB SQL for the exactly reproducible features and labels of the behaviour queries, excluding model output."""

from clicktide.plans.inputs_sql import VISITOR_SESSIONS_CTES, instant, seconds

_CUTOFF = "TIMESTAMP '2026-03-23 00:00:00'"

SESSION_HISTORY_FEATURES = f"""
WITH {VISITOR_SESSIONS_CTES}
SELECT s.user_id, s.session_id, s.session_start,
       {seconds("s.session_start")} - {seconds("max(p.session_end)")} AS idle_sec,
       CAST(coalesce(sum(p.total_events), 0) AS BIGINT) AS prior_events,
       CAST(coalesce(sum(p.is_bounce), 0) AS BIGINT) AS prior_bounces,
       CAST(coalesce(sum(p.purchases), 0) AS BIGINT) AS prior_purchases,
       count(*) FILTER (p.session_start >= s.session_start - INTERVAL 7 DAY) AS recent_sessions,
       avg(p.session_duration_sec) AS avg_prior_duration_sec
FROM sessions s LEFT JOIN sessions p ON p.user_id = s.user_id AND p.session_id < s.session_id
GROUP BY s.user_id, s.session_id, s.session_start
"""

RETURN_OUTCOMES = f"""
WITH {VISITOR_SESSIONS_CTES}
SELECT user_id, count(*) FILTER (new_session = 1 AND moment < {_CUTOFF}) AS past_sessions,
       CAST(bool_or(moment >= {_CUTOFF} AND moment < {_CUTOFF} + INTERVAL 7 DAY) AS INT) AS returned
FROM (SELECT *, {instant("t")} AS moment FROM sessions_events)
GROUP BY user_id
HAVING past_sessions > 0
"""

PURCHASE_OUTCOMES = f"""
WITH {VISITOR_SESSIONS_CTES}
SELECT user_id, session_start, coalesce(avg(CAST(purchases > 0 AS INT)) OVER earlier, 0) AS prior_share,
       CAST(purchases > 0 AS INT) AS purchased
FROM sessions
WINDOW earlier AS (PARTITION BY user_id ORDER BY session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY session_start >= {_CUTOFF}
"""

NEXT_EVENT_OUTCOMES = f"""
WITH {VISITOR_SESSIONS_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, event_type) AS event_no
    FROM sessions_events
    WHERE event_type IS NOT NULL
)
SELECT user_id, event_no, event_type,
       lead(event_type) OVER (PARTITION BY user_id, session_id ORDER BY event_no) AS next_type
FROM numbered
QUALIFY next_type IS NOT NULL AND {instant("t")} >= {_CUTOFF}
"""

USER_HABITS = f"""
WITH {VISITOR_SESSIONS_CTES}
SELECT user_id, count(*) AS sessions, avg(total_events) AS events_per_session, avg(is_bounce) AS bounce_share,
       avg(CAST(purchases > 0 AS INT)) AS purchase_share
FROM sessions
GROUP BY user_id
"""
