"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _normalize_value(value):
    """Convert Spark or DuckDB rows, structs and lists to nested tuples."""
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that a DataFrame contains exactly the expected rows, given as tuples or as another DataFrame."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(_normalize_value, expected)
    )
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that a DataFrame's columns and rows match the result of running ``sql`` in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        expected = result.fetchall()
    assert expected or allow_empty, "the data gives this query nothing to return"
    assert_rows_equal(df, expected)
