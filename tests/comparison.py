"""Helpers for comparing Spark query results with their DuckDB reference SQL."""

import math
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from barmill.plans.directory import load_duckdb_statements

STATEMENTS = load_duckdb_statements()
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables in `data_dir` and return its rows."""
    result = _connect_duckdb(data_dir).cursor().execute(statement)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def get_sql_schema(data_dir: str, statement: str) -> list[tuple[str, str]]:
    """Return a DuckDB statement's schema as ordered (column name, Spark type) pairs."""
    columns = run_sql(data_dir, f"DESCRIBE FROM (\n{statement})")
    duckdb_types = (column["column_type"].lower() for column in columns)
    spark_types = (SPARK_TYPES.get(name, name) for name in duckdb_types)
    return list(
        zip((column["column_name"] for column in columns), spark_types, strict=True)
    )


def rows_of(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict() for row in frame.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a relative or absolute float tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    cols = sorted(actual[0], key=lambda name: (name in float_cols, name))

    def sort_key(row: dict) -> list:
        return [
            (
                (False, 0)
                if row[name] is None
                else (True, round(row[name], 6) if name in float_cols else row[name])
            )
            for name in cols
        ]

    pairs = zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    )
    mismatches = [
        (got, want)
        for got, want in pairs
        if not all(_values_match(got[c], want[c]) for c in cols)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first: {mismatches[0]}"


def assert_matches_statement(frame: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the named DuckDB statement."""
    assert_same_rows(rows_of(frame), run_sql(data_dir, STATEMENTS[query_name]))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
