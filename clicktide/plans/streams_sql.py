"""Expected outputs of the streaming queries in DuckDB SQL."""

from clicktide.plans.inputs_sql import (
    DECODED_CTES,
    STORED_TOTALS_CTE,
    instant,
    seconds,
    build_session_ctes,
    build_window_totals_sql,
    utc,
)
from clicktide.plans.messages_sql import DECODE_EVENTS

_MINUTE_END = "(floor(t / 60) + 1) * 60"
_OFFSET_RANGE_AGGREGATES = "count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset"

# Spark filters late events in batch N using the watermark of batch N-1, computed from batches up to N-2.
_WATERMARK_CTES = f"""{DECODED_CTES},
fronts AS (
    SELECT batch_no,
           max(max(usable.t)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS front
    FROM (SELECT DISTINCT batch_no FROM decoded) LEFT JOIN usable USING (batch_no)
    GROUP BY batch_no
),
kept AS (SELECT * FROM usable JOIN fronts USING (batch_no) WHERE front IS NULL OR {_MINUTE_END} + 30 > front)"""

STREAM_INGEST_JOB = f"""
WITH {DECODED_CTES}, {STORED_TOTALS_CTE}, counted AS ({build_window_totals_sql("usable")})
SELECT window_start, window_end, user_id, event_type,
       CASE WHEN c.event_count IS NULL THEN s.total_value ELSE c.total_value END AS total_value,
       coalesce(c.event_count, s.event_count) AS event_count, id AS stored_id
FROM counted c FULL JOIN stored_totals s USING (window_start, window_end, user_id, event_type)
"""

PUBLISH_CONSUME_ROUNDTRIP = f"""
WITH sent AS (
    SELECT *, {seconds("event_time")} AS t
    FROM outbox_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND length(event_type) <= 50
)
{build_window_totals_sql("sent")}
"""

STREAM_INGEST_CORRECTED = (
    f"WITH {DECODED_CTES} {build_window_totals_sql('usable', 3600)}"
)

STREAM_FANOUT = f"""
WITH {DECODED_CTES}
SELECT CAST({instant("decoded.t")} AS DATE) AS event_date, count(*) AS archived_events,
       count(usable.t) AS totalled_events
FROM decoded LEFT JOIN usable USING (msg_partition, msg_offset)
GROUP BY ALL
"""

SINK_PARQUET_STREAM = (
    f"SELECT *, CAST(event_time AS DATE) AS event_date FROM ({DECODE_EVENTS})"
)

STREAM_TRIGGER = (
    f"SELECT msg_partition, {_OFFSET_RANGE_AGGREGATES} FROM topic_messages GROUP BY ALL"
)

STREAM_CHECKPOINT_RESUME = f"""
WITH {DECODED_CTES},
kept AS (
    SELECT *, (SELECT max(t) FROM usable WHERE broker_time < DATE '2026-03-26') AS front
    FROM usable
)
{build_window_totals_sql(f"kept WHERE broker_time < DATE '2026-03-26' OR front IS NULL OR {_MINUTE_END} + 30 > front")}
"""

STREAM_START_LATEST = f"""
SELECT start_from, msg_partition, {_OFFSET_RANGE_AGGREGATES}
FROM (SELECT *, unnest(['earliest', 'latest']) AS start_from FROM topic_messages)
WHERE start_from = 'earliest' OR {utc("broker_time")} >= DATE '2026-03-27'
GROUP BY ALL
"""

FOREACH_BATCH = f"WITH {DECODED_CTES} SELECT batch_no, msg_partition, {_OFFSET_RANGE_AGGREGATES} FROM decoded GROUP BY ALL"

STREAM_TUMBLING_WINDOW = (
    f"WITH {DECODED_CTES} {build_window_totals_sql('usable', 3600)}"
)

STREAM_WATERMARK = f"WITH {_WATERMARK_CTES} {build_window_totals_sql('kept')}"

STREAM_UPDATE_AGGREGATE = f"""
WITH {DECODED_CTES}
SELECT DISTINCT batch_date, {instant(f"{_MINUTE_END} - 60")} AS window_start,
       {instant(_MINUTE_END)} AS window_end, user_id, event_type,
       CAST(sum(value) OVER so_far AS BIGINT) AS total_value, count(*) OVER so_far AS event_count
FROM usable
WINDOW so_far AS (PARTITION BY floor(t / 60), user_id, event_type ORDER BY batch_date)
"""

STREAM_LATE_CORRECTION = f"""
WITH {_WATERMARK_CTES}, counted AS ({build_window_totals_sql("usable")}), streamed AS ({build_window_totals_sql("kept")})
SELECT counted.*, coalesce(streamed.event_count, 0) AS streamed_count
FROM counted LEFT JOIN streamed USING (window_start, window_end, user_id, event_type)
WHERE streamed_count < counted.event_count
"""

STREAM_SLIDING_ACTIVITY = f"""
WITH {DECODED_CTES}
SELECT {instant("minute_no * 60")} AS window_start, {instant("minute_no * 60 + 300")} AS window_end, event_type,
       count(*) AS event_count, CAST(sum(value) AS BIGINT) AS total_value
FROM (SELECT event_type, value, floor(t / 60) - unnest(range(5)) AS minute_no FROM usable)
GROUP BY ALL
"""

EXACT_HOURLY_USERS = f"""
WITH {DECODED_CTES}
SELECT {instant("floor(t / 3600) * 3600")} AS hour_start, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS users
FROM usable
GROUP BY ALL
"""

STREAM_USER_TOTALS = f"""
WITH {DECODED_CTES}
SELECT user_id, count(*) AS event_count, CAST(sum(value) AS BIGINT) AS total_value,
       {instant("min(t)")} AS first_event, {instant("max(t)")} AS last_event,
       last(event_type ORDER BY t, msg_partition, msg_offset) AS last_event_type
FROM usable
GROUP BY user_id
"""

STREAM_DEDUP_RETRIES = f"""
WITH {DECODED_CTES}
SELECT DISTINCT user_id, event_type, {instant("t")} AS event_time, value FROM usable
"""

STREAM_SESSIONS = f"""
WITH {DECODED_CTES}, {build_session_ctes("usable")}
SELECT * EXCLUDE (session_id, session_date, session_key, purchases) FROM sessions
"""

STREAM_CLOSED_SESSIONS = f"""
WITH {DECODED_CTES}, {build_session_ctes("usable")}
SELECT * EXCLUDE (session_id, session_key, purchases)
FROM sessions
WHERE {seconds("session_end")} + 1800 + 30 <= (SELECT max(t) FROM usable)
"""
