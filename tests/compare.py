"""Order-insensitive assertions for query results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tendershare.queries.sql import load_statement
from tendershare.sources.schemas import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-11, abs=1e-15) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that the column names, types and rows match the output of the query's SQL statement in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_statement(query_name))
        types = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(dtype).lower() for dtype in expected.types)
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
