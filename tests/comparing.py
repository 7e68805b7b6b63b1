"""Helpers for comparing query results with expected rows or reference SQL."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.statements import load_query_sql
from tests.shops import ALL_TABLES

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Plan nodes for Cartesian or nested loop joins, or for running Python on the executors.
FORBIDDEN_PLAN_NODES = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a folder."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Capturing the output of ``explain`` would not be thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, since floats may differ by rounding error."""

    def sort_key(row: tuple):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits and other values exactly."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(actual, expected, strict=True):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"


def assert_matches_statement(spark: SparkSession, query: Callable, folder: str) -> None:
    """Assert that a query's schema and rows match its reference SQL in DuckDB and its plan has no forbidden nodes."""
    reference = connect_duckdb(folder).execute(load_query_sql(query))
    columns = [(name, str(dtype).lower()) for name, dtype, *_ in reference.description]
    result_df = query(spark, folder)
    assert result_df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]
    assert_rows_equal(result_df, reference.fetchall())
    assert not FORBIDDEN_PLAN_NODES.search(physical_plan(result_df))
