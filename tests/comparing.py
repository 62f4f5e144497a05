"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "decimal(18,5)": "DECIMAL(18,5)",
    "decimal(19,5)": "DECIMAL(19,5)",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(folder: str | Path):
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that the schema and rows match a DuckDB query, and return the row count."""
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(sql)
        columns = [
            (name, str(dtype).replace(" ", ""))
            for name, dtype, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    assert [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes] == columns
    assert_same_rows(result, expected)
    return len(expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists contain the same rows, ignoring order."""
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_sorted_tuples(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
