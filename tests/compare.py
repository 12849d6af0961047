"""Helpers for comparing results, ignoring row order and small floating-point differences."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from stationwise.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _connect(
    data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in tables:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with _connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only `columns` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    left, right = (
        collect_sorted_rows(side) if isinstance(side, DataFrame) else _sort_rows(side)
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    with _connect(data_dir, tables) as connection:
        expected = connection.sql(sql)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        )
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())
