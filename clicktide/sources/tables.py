"""Input tables and their declared schemas. Table ``name`` is stored in the file or directory ``name.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SITE_EVENT_SCHEMA = "user_id string, event_type string, event_time string"
MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, broker_time timestamp, payload binary"
)
DECODED_EVENT_SCHEMA = (
    "user_id int, event_type string, value int, event_time timestamp, "
    "msg_partition int, msg_offset bigint, event_date_time string"
)
OUTBOX_SCHEMA = (
    "user_id int, event_time timestamp, value int, event_type string, delay_seconds int"
)
ACTIVITY_SCHEMA = (
    "id bigint, user_id int, event_type string, window_start timestamp, window_end timestamp, "
    "total_value int, event_count int, created_at timestamp, updated_at timestamp"
)
SESSION_SCHEMA = (
    "session_key string, user_id string, session_id bigint, session_start timestamp, session_end timestamp, "
    "total_events bigint, unique_event_types bigint, session_duration_sec bigint, is_bounce int, "
    "session_date date"
)

SCHEMAS = {
    "site_events": SITE_EVENT_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "event_archive": DECODED_EVENT_SCHEMA,
    "outbox_events": OUTBOX_SCHEMA,
    "activity_store": ACTIVITY_SCHEMA,
    "session_store": SESSION_SCHEMA,
    "legacy_sessions": SESSION_SCHEMA,
    "topic_history": MESSAGE_SCHEMA,
}


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a declared schema. Raise on missing columns, which Spark would otherwise read as nulls."""
    df = spark.read.schema(schema).parquet(path)
    missing_columns = set(df.columns) - {
        name.lower() for name in spark.read.parquet(path).columns
    }
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream, with all existing rows as the initial backlog."""
    # The file stream source treats a plain path as a directory. A glob pattern can also match a single file.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
