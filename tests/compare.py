"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import datetime
import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def sql_rows(data_dir, query):
    return connect(data_dir).execute(query).fetchall()


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone().replace(tzinfo=None)
    return value


def _row_sort_key(row):
    """Build a sort key with exact values first, so rounding error cannot misalign two results."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected, context=""):
    """Assert that two DataFrames or lists have the same rows in any order, counting duplicates."""
    actual, expected = (
        sorted(
            _normalize_value(
                rows.collect() if hasattr(rows, "collect") else list(rows)
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    count_message = f"{len(actual)} rows, {len(expected)} expected {context}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}; {count_message}"
    assert len(actual) == len(expected), count_message


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame matches the schema and rows of a DuckDB query."""
    expected_schema = sql_rows(data_dir, f"DESCRIBE {query}")
    assert df.dtypes == [
        (name, DUCKDB_TYPES[dtype]) for name, dtype, *_ in expected_schema
    ]
    assert_rows_equal(df, sql_rows(data_dir, query), f"in {data_dir}")


def physical_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
