"""Test helpers for comparing results and querying a data directory with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    unexpected, missing = (
        sorted(rows.elements(), key=non_float_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    rows_match = len(unexpected) == len(missing) and all(
        len(left) == len(right) and all(map(values_match, left, right))
        for left, right in zip(unexpected, missing)
    )
    assert (
        rows_match
    ), f"{len(unexpected)} unexpected rows, like {unexpected[:3]}; {len(missing)} missing, like {missing[:3]}"


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB result."""
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in actual.dtypes
    ]
    expected_schema = [
        (name, str(dtype).lower())
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
