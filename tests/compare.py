"""Helpers for comparing a DataFrame with a reference DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(library_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``library_dir``."""
    connection = duckdb.connect()
    for path in Path(library_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_rows(library_dir: str | Path, sql: str) -> list[tuple]:
    with connect(library_dir) as connection:
        return connection.sql(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def _to_sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    values = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.select(columns).columns
    ]
    return sorted(
        zip(*values), key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_matches_sql(df: DataFrame, library_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the query's columns and rows, in any order, within float tolerance."""
    with connect(library_dir) as connection:
        expected_table = pa.table(connection.sql(sql))
    assert sorted(df.columns) == sorted(expected_table.column_names)
    actual = _to_sorted_rows(df.toArrow(), df.columns)
    expected = _to_sorted_rows(expected_table, df.columns)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)
