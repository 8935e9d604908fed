"""Helpers for comparing results across Spark, DuckDB and pure Python."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from faultline.sources.catalog import SCHEMAS, table_path


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    if isinstance(value, dict):
        return tuple(_normalize_value(field_value) for field_value in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(element) for element in value)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(element) for element in value))
    if value is None:
        return (0, 0)
    return (1, round(value, 6) if isinstance(value, float) else value)


def rows(result) -> list[tuple]:
    """Collect a Spark DataFrame, Arrow table, DuckDB relation or list as sorted rows with UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.fetchall()
    return sorted((_normalize_value(row) for row in result), key=_sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return one == other or (
            len(one) == len(other) and all(map(_values_equal, one, other))
        )
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12)
    return one == other


def _column_names(result) -> list[str]:
    return result.column_names if isinstance(result, pa.Table) else list(result.columns)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, ignoring order and within floating-point tolerance."""
    if hasattr(actual, "columns") and hasattr(expected, "columns"):
        assert _column_names(actual) == _column_names(expected)
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def parallel_map(function: Callable, arguments: Sequence) -> list:
    """Apply ``function`` to each argument concurrently, since small jobs leave most cores idle."""
    with ThreadPoolExecutor(len(arguments)) as pool:
        return list(pool.map(function, arguments))
