"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spokeline.equivalent_sql import duckdb_sql
from spokeline.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps converted to naive UTC."""
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df)]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_schema(df: DataFrame, expected_ddl: str) -> None:
    """Assert that column names, types and order match DDL like ``"name string, count bigint"``."""
    actual_ddl = ", ".join(map(" ".join, df.dtypes))
    assert actual_ddl == expected_ddl, f"\n   got {actual_ddl}\nwanted {expected_ddl}"


def run_duckdb_query(query, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query's equivalent DuckDB SQL and return its (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(duckdb_sql(query))
        types = (_SPARK_TYPES[str(dtype)] for dtype in result.types)
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df: DataFrame, query, data_dir: str) -> None:
    columns, rows = run_duckdb_query(query, data_dir)
    assert_schema(df, ", ".join(map(" ".join, columns)))
    assert_same_rows(df, rows)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors can't reorder rows that differ in them."""
    non_floats = [None if isinstance(value, float) else value for value in row]
    floats = [value for value in row if isinstance(value, float)]
    rounded = [(1, 0.0) if math.isnan(x) else (0, float(f"{x:.7g}")) for x in floats]
    return repr(non_floats), [isinstance(value, float) for value in row], rounded


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
