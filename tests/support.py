"""Test data builders and assertion helpers."""

import io
import json
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktide.runtime import create_small_dataframe
from clicktide.sources.tables import MESSAGE_SCHEMA

ORIGIN = datetime(2026, 3, 2, tzinfo=timezone.utc)


def tables_at(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``ORIGIN`` (midnight UTC on a Monday)."""
    return ORIGIN + timedelta(seconds=seconds)


def make_events(
    spark: SparkSession, rows: Iterable[tuple], user_id_type: str = "string"
) -> DataFrame:
    """Build an events DataFrame from (user ID, event type, seconds after ``ORIGIN``) tuples."""
    event_rows = [(user, kind, at(second)) for user, kind, second in rows]
    return create_small_dataframe(
        spark,
        event_rows,
        f"user_id {user_id_type}, event_type string, event_time timestamp",
    )


def payload(
    second: float, user: int = 1, kind: str = "play", value: int | None = 1
) -> bytes:
    """Build a valid JSON payload for an event ``second`` seconds after ``ORIGIN``."""
    event_time = at(second).strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps(
        {"user_id": user, "event_time": event_time, "value": value, "event_type": kind}
    ).encode()


def make_messages(
    spark: SparkSession,
    payloads: Iterable[bytes | None],
    first_offset: int = 0,
    day: int = 0,
) -> DataFrame:
    """Build a DataFrame of messages from one topic partition, received ``day`` days after ``ORIGIN``."""
    rows = [
        (0, offset, at(day * 86400), body)
        for offset, body in enumerate(payloads, first_offset)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (field.name, utc_type if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        cells = [(value is not None, value) for value in row]
        return [
            (True, 0.0) if isinstance(cell[1], float) else cell for cell in cells
        ], cells

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    return in_order(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = in_order(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_results_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, column types and rows."""
    actual_table = _to_arrow(result)
    expected_table = _to_arrow(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"found\n{actual_table.schema}\nexpected\n{expected_table.schema}"
    assert_rows(actual_table, collect_sorted_rows(expected_table))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each file under ``directory`` to its modification time, so tests can check that nothing changed."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
