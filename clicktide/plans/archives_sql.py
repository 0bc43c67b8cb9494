"""DuckDB reference SQL for the archive and table queries."""

from clicktide.plans.inputs_sql import (
    ARCHIVED_CTES,
    DECODED_CTES,
    STORED_SESSIONS_CTE,
    instant,
    build_window_totals_sql,
    utc,
)

_ARCHIVE_SUBQUERY = (
    f"(SELECT * REPLACE ({utc('event_time')} AS event_time) FROM event_archive)"
)

SCAN_PARQUET_PARTITION = f"""
SELECT *, CAST(event_time AS DATE) AS event_date, count(*) OVER () AS total_records
FROM {_ARCHIVE_SUBQUERY}
WHERE CAST(event_time AS DATE) = DATE '2026-03-10'
"""

ARCHIVE_OFFSET_AUDIT = """
WITH offsets AS (SELECT msg_partition, msg_offset, count(*) AS copies FROM event_archive GROUP BY ALL),
repeated AS (
    SELECT *, msg_offset - row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run
    FROM offsets
    WHERE copies > 1
)
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, 'repeated' AS finding,
       CAST(sum(copies) AS BIGINT) AS stored_rows
FROM repeated
GROUP BY msg_partition, run
UNION ALL
SELECT msg_partition, msg_offset + 1,
       lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS hole_end, 'missing', 0
FROM offsets
QUALIFY hole_end > msg_offset
"""

ARCHIVE_DEDUPLICATE = f"""
SELECT *, count(*) OVER copies_of AS copies
FROM {_ARCHIVE_SUBQUERY}
WINDOW copies_of AS (PARTITION BY msg_partition, msg_offset)
QUALIFY row_number() OVER copies_of = 1
"""

ARCHIVE_CATCH_UP = f"""
WITH {DECODED_CTES}
SELECT *, CAST(event_time AS DATE) AS event_date
FROM (
    SELECT DISTINCT user_id, event_type, value, event_time, msg_partition, msg_offset FROM {_ARCHIVE_SUBQUERY}
    UNION ALL
    SELECT user_id, event_type, value, {instant("t")}, msg_partition, msg_offset
    FROM decoded ANTI JOIN event_archive USING (msg_partition, msg_offset)
)
"""

ARCHIVE_GAP_FILL = """
WITH known AS (
    SELECT msg_partition, msg_offset, bool_and(mirrored) AS restored
    FROM (
        SELECT msg_partition, msg_offset, false AS mirrored FROM event_archive
        UNION ALL
        SELECT msg_partition, msg_offset, true FROM topic_history
    )
    GROUP BY ALL
)
SELECT msg_partition, count(*) AS archived_rows, count(*) FILTER (restored) AS restored_rows,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS lost_offsets
FROM known
GROUP BY msg_partition
"""

SINK_PARQUET = f"WITH {STORED_SESSIONS_CTE} SELECT * FROM stored_sessions"

SINK_JDBC_APPEND = SINK_PARQUET

SINK_JDBC_UPSERT = (
    f"WITH {ARCHIVED_CTES} {build_window_totals_sql('usable_archived', 86400)}"
)

SINK_FANOUT = f"SELECT *, 'matching' AS finding FROM ({SINK_JDBC_UPSERT})"
