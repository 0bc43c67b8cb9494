"""DuckDB SQL equivalents of the format conversion queries."""

from clicktide.plans.inputs_sql import (
    DECODED_CTES,
    SITE_EPOCH_SECONDS,
    STORED_SESSIONS_CTE,
    instant,
    seconds,
    utc,
)
from clicktide.plans.messages_sql import PUBLISHED_FIELDS

FN_BINARY_TO_STRING = """
SELECT msg_partition, msg_offset, try(decode(payload)) AS payload_text FROM topic_messages
"""

FN_FROM_JSON = f"""
WITH {DECODED_CTES}
SELECT msg_partition, msg_offset, object IS NOT NULL AS is_object, user_id, time_text AS event_time, value,
       event_type
FROM decoded
"""

FN_TO_JSON = (
    f"SELECT CAST(to_json(sent) AS VARCHAR) AS payload FROM ({PUBLISHED_FIELDS}) sent"
)

FN_PARSE_TIMESTAMP = f"""
WITH {DECODED_CTES}
SELECT msg_partition, msg_offset, time_text, {instant("t")} AS instant FROM decoded
"""

FN_FORMAT_TIMESTAMP = f"""
SELECT event_time, strftime(event_time, '%Y-%m-%d %H-%M-%S') AS event_date_time
FROM (SELECT {utc("event_time")} AS event_time FROM outbox_events)
"""

FN_TO_EPOCH = (
    f"SELECT event_time, {SITE_EPOCH_SECONDS} AS epoch_seconds FROM site_events"
)

FN_FROM_EPOCH = f"""
WITH {STORED_SESSIONS_CTE}
SELECT session_key, {seconds("session_start")} AS epoch_seconds,
       strftime(session_start, '%Y-%m-%d %H:%M:%S') AS start_text
FROM stored_sessions
"""

FN_TO_DATE = f"""
SELECT msg_partition, msg_offset, CAST({utc("event_time")} AS DATE) AS event_date FROM event_archive
"""

FN_CONCAT_KEY = f"""
WITH {STORED_SESSIONS_CTE}
SELECT s.session_key AS stored_key,
       concat_ws('-', user_id, session_id, CAST(session_start AS DATE)) AS session_key
FROM stored_sessions s
"""

FN_ARITHMETIC = f"""
SELECT session_key, {seconds("session_end")} - {seconds("session_start")} AS duration_sec,
       duration_sec / 60 AS duration_min
FROM session_store
"""
