"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillstream.schemas import ARCHIVE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "binary": "BLOB",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each archived table."""
    connection = duckdb.connect()
    for table in ARCHIVE_SCHEMAS:
        path = Path(archive_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def fetch_sql_rows(archive_dir: str, sql: str) -> list[tuple]:
    return connect(archive_dir).execute(sql).fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot reorder rows with different keys."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return non_floats, [
        (index,) if math.isnan(value) else (index, value) for index, value in floats
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, counting duplicates and ignoring order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected_rows
    ), f"surplus {actual[len(expected_rows) :][:3]}, missing {expected_rows[len(actual) :][:3]}"


def assert_matches_sql(df: DataFrame, archive_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    cursor = connect(archive_dir).execute(sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_schema = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} are not {expected_schema}"
    assert_rows_equal(df, cursor.fetchall())
