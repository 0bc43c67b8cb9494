"""DuckDB reference SQL for the activity queries."""

from clicktide.plans.inputs_sql import (
    ARCHIVED_CTES,
    DECODED_CTES,
    STORED_TOTALS_CTE,
    instant,
    build_window_totals_sql,
)

_RECONCILIATION_CTES = f"""{ARCHIVED_CTES}, {STORED_TOTALS_CTE},
counted AS ({build_window_totals_sql("usable_archived")}),
compared AS (
    SELECT window_start, window_end, user_id, event_type, c.total_value, c.event_count, s.id,
           s.total_value AS stored_value, s.event_count AS stored_count,
           c.total_value IS NOT DISTINCT FROM s.total_value AND c.event_count = s.event_count AS agrees
    FROM counted c FULL JOIN stored_totals s USING (window_start, window_end, user_id, event_type)
)"""

WINDOWED_ACTIVITY = f"""
WITH {DECODED_CTES}
SELECT * EXCLUDE event_count, event_count AS events_count
FROM (({build_window_totals_sql("usable")}) UNION ALL ({build_window_totals_sql("usable", 86400)}))
"""

COMBINED_DAILY_ACTIVITY = f"""
WITH {ARCHIVED_CTES}, {DECODED_CTES},
combined AS (
    SELECT user_id, event_type, value, t, false AS is_recent FROM usable_archived
    UNION ALL
    SELECT user_id, event_type, value, t, true FROM usable ANTI JOIN archived USING (msg_partition, msg_offset)
)
SELECT CAST({instant("t")} AS DATE) AS event_date, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS users, CAST(sum(value) AS BIGINT) AS total_value,
       count(*) FILTER (is_recent) AS from_topic
FROM combined
GROUP BY ALL
"""

PLAYBACK_TIME = f"""
WITH {ARCHIVED_CTES},
controls AS (
    SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY t, msg_partition, msg_offset) - t AS lasted
    FROM usable_archived
    WHERE event_type IN ('play', 'pause', 'stop')
)
SELECT user_id, CAST({instant("t")} AS DATE) AS play_date, count(*) AS plays,
       count(*) FILTER (lasted IS NULL OR lasted > 1800) AS unclosed_plays,
       CAST(coalesce(sum(lasted) FILTER (lasted <= 1800), 0) AS BIGINT) AS played_seconds
FROM controls
WHERE event_type = 'play'
GROUP BY ALL
"""

TOP_LATEST_WINDOWS = f"""
WITH {STORED_TOTALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, id) AS INT) AS row_no, *
FROM stored_totals
QUALIFY row_no <= 10
"""

ACTIVITY_ROLLUPS = f"""
WITH {STORED_TOTALS_CTE},
periods AS (
    SELECT *, CAST(date_trunc(grain, window_start) AS TIMESTAMP) AS period_start
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM stored_totals)
)
SELECT grain, period_start, event_type, count(DISTINCT user_id) AS users,
       CAST(sum(event_count) AS BIGINT) AS event_count, CAST(sum(total_value) AS BIGINT) AS total_value
FROM periods
GROUP BY grain, period_start, ROLLUP (event_type)
"""

SERVING_TABLE_AUDIT = f"""
WITH {_RECONCILIATION_CTES}
SELECT CAST(window_start AS DATE) AS window_date, count(*) FILTER (agrees) AS matching_keys,
       count(*) FILTER (id IS NOT NULL AND event_count IS NOT NULL AND NOT agrees) AS differing_keys,
       count(*) FILTER (id IS NULL) AS missing_keys, count(*) FILTER (event_count IS NULL) AS extra_keys,
       CAST(coalesce(sum(event_count), 0) - coalesce(sum(stored_count), 0) AS BIGINT) AS event_count_gap
FROM compared
GROUP BY ALL
"""

ACTIVITY_BACKFILL_UPSERT = f"""
WITH {_RECONCILIATION_CTES}
SELECT window_start, window_end, user_id, event_type,
       CASE WHEN c.event_count IS NULL THEN stored_value ELSE c.total_value END AS total_value,
       coalesce(c.event_count, stored_count) AS event_count, id AS stored_id,
       CASE WHEN id IS NULL THEN 'inserted' WHEN c.event_count IS NULL THEN 'kept' WHEN agrees THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM compared c
"""

PLAYBACK_STALLS = f"""
WITH {ARCHIVED_CTES}
SELECT {instant("floor(t / 3600) * 3600")} AS hour_start, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (event_type = 'buffer') AS stalled_users,
       count(*) FILTER (event_type = 'play') AS plays, count(*) FILTER (event_type = 'buffer') AS stalls,
       stalls / nullif(plays, 0) AS stalls_per_play, stalled_users / users AS stalled_share
FROM usable_archived
GROUP BY 1
"""

_LOWERCASE_TYPE_TEMPLATE = "translate({}.event_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SERVING_TABLE_PREFLIGHT = f"""
WITH {ARCHIVED_CTES}, {STORED_TOTALS_CTE},
complete AS (FROM archived WHERE user_id IS NOT NULL AND t IS NOT NULL AND event_type IS NOT NULL),
counted AS ({build_window_totals_sql("complete")}),
known AS (FROM counted UNION ALL BY NAME FROM stored_totals),
judged AS (SELECT *, CASE
    WHEN length(event_type) > 50 THEN 'long_type'
    WHEN epoch(window_start) < 1 OR epoch(window_end) > 2147483647 THEN 'time_range'
    WHEN total_value IS NULL THEN 'null_total'
    WHEN total_value NOT BETWEEN -2147483648 AND 2147483647 OR event_count > 2147483647 THEN 'overflow'
    WHEN EXISTS (
        FROM known k
        WHERE k.user_id = c.user_id AND k.window_start = c.window_start AND k.window_end = c.window_end
              AND k.event_type <> c.event_type AND {_LOWERCASE_TYPE_TEMPLATE.format("k")} = {_LOWERCASE_TYPE_TEMPLATE.format("c")}
    ) THEN 'key_clash'
END AS reason FROM counted c)
FROM judged WHERE reason IS NOT NULL
"""
