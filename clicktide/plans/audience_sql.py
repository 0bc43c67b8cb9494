"""DuckDB SQL equivalents of the audience, retention and conversion queries."""

from clicktide.plans.inputs_sql import (
    SITE_CTES,
    SITE_SESSIONS_CTES,
    VISITOR_SESSIONS_CTES,
    instant,
    seconds,
)

USER_ACTIVITY_ROLLUP = f"""
WITH {SITE_SESSIONS_CTES}
SELECT user_id, max(session_id) AS session_count, {instant("min(t)")} AS first_event,
       {instant("max(t)")} AS last_event, count(*) AS total_events,
       count(DISTINCT event_type) AS unique_event_types, max(t) - min(t) AS span_sec,
       CAST(count(DISTINCT event_type) = 1 AS INT) AS is_bounce
FROM sessions_events
GROUP BY user_id
"""

HEAVY_USERS = f"""
WITH {SITE_SESSIONS_CTES},
minutes AS (
    SELECT user_id, count(*) AS events, sum(new_session) AS starts
    FROM sessions_events
    GROUP BY user_id, floor(t / 60)
)
SELECT CAST(row_number() OVER (ORDER BY sum(events) DESC, user_id NULLS FIRST) AS INT) AS user_rank, user_id,
       CAST(sum(events) AS BIGINT) AS total_events, sum(events) / (SELECT count(*) FROM site) AS share,
       CAST(sum(starts) AS BIGINT) AS sessions, max(events) AS peak_per_minute
FROM minutes
GROUP BY user_id
QUALIFY user_rank <= 20
"""

ACTIVE_USERS_ROLLING = f"""
WITH {SITE_CTES},
visits AS (SELECT DISTINCT user_id, CAST({instant("t")} AS DATE) AS visit_date FROM visitors),
counts AS (
    SELECT activity_date, count(*) FILTER (visit_date = activity_date) AS daily_users,
           count(DISTINCT user_id) AS weekly_users
    FROM (SELECT DISTINCT visit_date AS activity_date FROM visits)
    JOIN visits ON visit_date BETWEEN activity_date - 6 AND activity_date
    GROUP BY ALL
)
SELECT *, daily_users / weekly_users AS stickiness FROM counts
"""

RETENTION_COHORTS = f"""
WITH {SITE_CTES},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {instant("t")}) AS DATE) AS monday FROM visitors),
members AS (SELECT user_id, min(monday) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_week, CAST((monday - cohort_week) / 7 AS INT) AS week_no, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, monday, cohort_size
"""

USER_LIFECYCLE = f"""
WITH {SITE_CTES},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {instant("t")}) AS DATE) AS week FROM visitors),
counts AS (
    SELECT week, count(*) AS active_users, count(*) FILTER (week = first_week) AS new_users,
           count(*) FILTER (EXISTS (FROM weeks e WHERE e.user_id = w.user_id AND e.week = w.week - 7)) AS retained_users
    FROM (SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week FROM weeks) w
    GROUP BY week
    UNION ALL
    SELECT DISTINCT week + 7, 0, 0, 0
    FROM weeks
    WHERE week < (SELECT max(week) FROM weeks) AND week + 7 NOT IN (SELECT week FROM weeks)
)
SELECT c.*, c.active_users - c.new_users - c.retained_users AS revived_users,
       coalesce(before.active_users, 0) - c.retained_users AS lapsed_users
FROM counts c LEFT JOIN counts before ON before.week = c.week - 7
"""

SESSION_RETURN_CURVE = f"""
WITH {VISITOR_SESSIONS_CTES},
spans AS (
    SELECT max(t) AS left_at, lead(min(t)) OVER (PARTITION BY user_id ORDER BY session_id) AS back_at
    FROM sessions_events
    GROUP BY user_id, session_id
),
days AS (
    SELECT (coalesce(back_at, (SELECT max(t) FROM visitors)) - left_at) // 86400 AS days_away, count(*) AS ended,
           count(back_at) AS returns
    FROM spans
    GROUP BY 1
),
exposed AS (SELECT days_away, CAST(sum(ended) OVER (ORDER BY days_away DESC) AS BIGINT) AS absences, returns FROM days)
SELECT *, 1 - product(1 - returns / absences) OVER (ORDER BY days_away) AS returned_share FROM exposed
"""

CONVERSION_RATES = f"""
WITH {SITE_SESSIONS_CTES}
SELECT session_date, CASE WHEN session_id = 1 THEN 'new' ELSE 'returning' END AS visitor_kind,
       count(*) AS sessions, count(*) FILTER (purchases > 0) AS converted_sessions,
       CAST(sum(purchases) AS BIGINT) AS purchases,
       count(*) FILTER (purchases > 0) / count(*) AS conversion_rate
FROM sessions
GROUP BY 1, 2
"""

SESSION_FUNNEL = f"""
WITH RECURSIVE {SITE_SESSIONS_CTES},
steps (step_no, event_type) AS (
    VALUES (1, 'view'), (2, 'click'), (3, 'add_to_cart'), (4, 'checkout'), (5, 'purchase')
),
reached (user_id, session_id, step_no, t) AS (
    SELECT user_id, session_id, 0, min(t) FROM sessions_events GROUP BY user_id, session_id
    UNION ALL
    SELECT e.user_id, e.session_id, steps.step_no, min(e.t)
    FROM reached r
    JOIN steps ON steps.step_no = r.step_no + 1
    JOIN sessions_events e ON e.user_id IS NOT DISTINCT FROM r.user_id AND e.session_id = r.session_id
                          AND e.event_type = steps.event_type AND e.t >= r.t
    GROUP BY ALL
),
counts AS (
    SELECT step_no, event_type, count(session_id) AS reaching
    FROM steps LEFT JOIN reached USING (step_no)
    GROUP BY ALL
)
SELECT step_no, event_type, reaching AS sessions,
       reaching / nullif(lag(reaching) OVER (ORDER BY step_no), 0) AS step_rate
FROM counts
"""

TIME_TO_FIRST_PURCHASE = f"""
WITH {VISITOR_SESSIONS_CTES},
buyers AS (
    SELECT user_id, min(t) AS bought, min(session_id) AS purchase_session
    FROM sessions_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT user_id, {instant("min(t)")} AS first_event, {instant("bought")} AS first_purchase,
       bought - min(t) AS seconds_to_purchase, purchase_session, count(*) FILTER (t < bought) AS events_before
FROM buyers JOIN visitors USING (user_id)
GROUP BY user_id, bought, purchase_session
"""

EVENT_TRANSITIONS = f"""
WITH {SITE_SESSIONS_CTES},
neighbours AS (
    SELECT event_type, lag(event_type) OVER path AS before, lead(event_type) OVER path AS after
    FROM sessions_events
    WHERE event_type IS NOT NULL
    WINDOW path AS (PARTITION BY user_id, session_id ORDER BY t, event_type)
),
moves AS (
    SELECT event_type AS from_type, after AS to_type FROM neighbours
    UNION ALL
    SELECT NULL, event_type FROM neighbours WHERE before IS NULL
)
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM moves
GROUP BY from_type, to_type
"""

TRAFFIC_ANOMALIES = f"""
WITH {SITE_CTES},
counted AS (
    SELECT floor(t / 3600) AS hour_no, count(*) AS events, count(DISTINCT user_id) AS users FROM site GROUP BY 1
),
hours AS (
    SELECT hour_no, coalesce(events, 0) AS events, coalesce(users, 0) AS users
    FROM (SELECT DISTINCT floor(hour_no / 24) * 24 + unnest(range(8 * 24)) AS hour_no FROM counted)
    LEFT JOIN counted USING (hour_no)
    WHERE hour_no <= (SELECT max(hour_no) FROM counted)
),
baselines AS (
    SELECT hour_no + 24 * days AS hour_no, median(users) AS usual_users
    FROM (SELECT *, unnest(range(1, 8)) AS days FROM hours)
    GROUP BY 1
    HAVING count(*) >= 3
)
SELECT {instant("hour_no * 3600")} AS hour_start, events, users, usual_users,
       2 * (sqrt(users) - sqrt(usual_users)) AS score,
       CASE WHEN score >= 4 THEN 'spike' WHEN score <= -4 THEN 'dip' END AS finding
FROM hours LEFT JOIN baselines USING (hour_no)
"""

CART_ABANDONMENT = f"""
WITH {VISITOR_SESSIONS_CTES},
carts AS (
    SELECT session_date, coalesce(filled > emptied, true) AS is_abandoned,
           is_abandoned AND EXISTS (
               FROM visitors v
               WHERE v.user_id = s.user_id AND v.event_type = 'purchase'
                     AND v.t - {seconds("s.session_end")} BETWEEN 1 AND 86400
           ) AS is_won_back
    FROM sessions s JOIN (
        SELECT user_id, session_id, max(t) FILTER (event_type = 'add_to_cart') AS filled,
               max(t) FILTER (event_type = 'purchase') AS emptied
        FROM sessions_events
        GROUP BY ALL
    ) USING (user_id, session_id)
    WHERE filled IS NOT NULL
)
SELECT session_date, count(*) AS cart_sessions, count(*) FILTER (is_abandoned) AS abandoned,
       count(*) FILTER (is_won_back) AS won_back, abandoned / cart_sessions AS abandonment_rate,
       won_back / nullif(abandoned, 0) AS win_back_rate
FROM carts
GROUP BY session_date
"""

SESSION_ENTRY_OUTCOMES = f"""
WITH {SITE_SESSIONS_CTES},
entries AS (
    SELECT first(event_type ORDER BY t, event_type) FILTER (event_type IS NOT NULL) AS entry_type,
           max(t) - min(t) AS duration, CAST(count(DISTINCT event_type) = 1 AS INT) AS is_bounce,
           CAST(count(*) FILTER (event_type = 'purchase') > 0 AS INT) AS converted
    FROM sessions_events
    GROUP BY user_id, session_id
)
SELECT entry_type, count(*) AS sessions, avg(duration) AS avg_duration_sec, avg(is_bounce) AS bounce_rate,
       avg(converted) AS conversion_rate
FROM entries
GROUP BY entry_type
"""

FUNNEL_DISCOVERY = f"""
WITH RECURSIVE {SITE_SESSIONS_CTES},
typed AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS session_no, event_type, t
    FROM sessions_events
    WHERE event_type IS NOT NULL
),
common AS MATERIALIZED (
    FROM typed
    QUALIFY 100 * count(DISTINCT session_no) OVER (PARTITION BY event_type) >= (SELECT count(*) FROM sessions)
),
reached (session_no, steps, t) AS (
    SELECT session_no, [event_type], min(t) FROM common GROUP BY ALL
    UNION ALL
    SELECT session_no, list_append(steps, event_type), min(e.t)
    FROM reached r JOIN common e USING (session_no)
    WHERE len(steps) < 5 AND e.t >= r.t AND NOT list_contains(steps, event_type)
    GROUP BY ALL
),
counts AS (SELECT steps, count(*) AS completing FROM reached GROUP BY steps)
SELECT c.steps[1] AS step_1, c.steps[2] AS step_2, c.steps[3] AS step_3, c.steps[4] AS step_4, c.steps[5] AS step_5,
       c.completing AS sessions, c.completing / (SELECT count(*) FROM sessions) AS session_share,
       c.completing / before.completing AS step_rate
FROM counts c LEFT JOIN counts before ON before.steps = c.steps[:len(c.steps) - 1]
WHERE 100 * c.completing >= (SELECT count(*) FROM sessions)
"""
