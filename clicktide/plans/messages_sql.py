"""The message queries in DuckDB SQL."""

from clicktide.plans.inputs_sql import (
    ARCHIVED_CTES,
    DECODED_CTES,
    instant,
    seconds,
    utc,
)

FN_SHIFT_TIME = f"""
SELECT *, event_time - to_seconds(coalesce(delay_seconds, 0)) AS shifted_time,
       date_trunc('minute', shifted_time) <> date_trunc('minute', event_time) AS changes_window
FROM (SELECT * REPLACE ({utc("event_time")} AS event_time) FROM outbox_events)
"""

PUBLISHED_FIELDS = f"""
SELECT user_id, strftime({utc("event_time")}, '%Y-%m-%dT%H:%M:%SZ') AS event_time, value, event_type
FROM outbox_events
"""

DECODE_EVENTS = f"""
WITH {DECODED_CTES}
SELECT user_id, event_type, value, {instant("t")} AS event_time, msg_partition, msg_offset,
       strftime({instant("t")}, '%Y-%m-%d %H-%M-%S') AS event_date_time
FROM decoded
"""

MESSAGE_QUARANTINE = f"""
WITH {DECODED_CTES}
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'malformed'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN t IS NULL THEN 'bad_time'
            WHEN event_type IS NULL OR length(event_type) > 50 THEN 'bad_type' END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM decoded
WHERE reason IS NOT NULL
"""

TOPIC_PARTITION_LOAD = f"""
SELECT msg_partition, hour_start, count(*) AS messages,
       CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, max(in_span) AS peak_10s,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT *, date_trunc('hour', {utc("broker_time")}) AS hour_start,
           count(*) OVER (PARTITION BY msg_partition, floor({seconds("broker_time")} / 10)) AS in_span
    FROM topic_messages
)
GROUP BY msg_partition, hour_start
"""

MESSAGE_LATENESS = f"""
WITH {DECODED_CTES}
SELECT batch_date AS arrival_date, {seconds("broker_time")} - t AS lateness_sec FROM usable
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {DECODED_CTES},
fronts AS MATERIALIZED (
    SELECT t, max(t) OVER (ORDER BY broker_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM usable
),
settings AS (
    SELECT window_seconds, unnest([10, 30, 60, 600, 3600]) AS delay_seconds
    FROM (SELECT unnest([60, 300]) AS window_seconds)
)
SELECT window_seconds, delay_seconds, count(t) AS late_messages,
       count(t) / nullif((SELECT count(*) FROM fronts), 0) AS late_share
FROM settings LEFT JOIN fronts ON (floor(t / window_seconds) + 1) * window_seconds + delay_seconds <= front
GROUP BY window_seconds, delay_seconds
"""

SINK_KAFKA = f"WITH {ARCHIVED_CTES} SELECT user_id, event_type, value, {instant('t')} AS event_time FROM archived"

PAYLOAD_FIELD_USAGE = f"""
WITH {DECODED_CTES}
SELECT field, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field IN ('user_id', 'event_time', 'value', 'event_type') AS is_declared
FROM (SELECT broker_time, unnest(list_distinct(json_keys(object))) AS field FROM decoded)
GROUP BY field
"""

MESSAGE_RETRIES = f"""
WITH {DECODED_CTES}
SELECT CAST({instant("t")} AS DATE) AS event_date, count(*) AS messages, count(*) FILTER (copy_no > 1) AS retries,
       max(copy_no) AS most_copies, CAST(coalesce(sum(value) FILTER (copy_no > 1), 0) AS BIGINT) AS excess_value,
       retries / messages AS retry_share
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_type, t, value) AS copy_no FROM usable)
GROUP BY 1
"""
