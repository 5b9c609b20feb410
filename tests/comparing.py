"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "vehicle_positions",
    "topic_messages",
    "feed_lines",
    "feed_files",
    "point_lines",
)

# Equivalent JSON can be serialized in different ways, so these columns are normalized before comparison.
_JSON_COLUMNS = ("geojson", "shape", "msg_value")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def run_query(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def _normalize_value(column_name: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, str) and column_name in _JSON_COLUMNS:
        # Adding zero normalizes -0.0 to 0.0, so that these equal values serialize identically.
        return json.dumps(
            json.loads(value, parse_float=lambda text: float(text) + 0.0),
            sort_keys=True,
        )
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return (
        *non_float_keys,
        *(f"{value + 0.0:.9e}" for value in row if isinstance(value, float)),
    )


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, a, b))
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first difference: {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
