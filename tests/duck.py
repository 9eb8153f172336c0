"""Helpers for comparing a Spark result with a DuckDB query over the same data folder."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch(data_dir, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def assert_matches(
    result: DataFrame, data_dir, query: str, sorted_by: list[str] | None = None
) -> None:
    """Assert that column names, types and rows match the DuckDB query. Only doubles are compared with a tolerance.

    The values of the ``sorted_by`` columns must also appear in the same order.
    """
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        assert result.dtypes == list(zip(relation.columns, types, strict=True))
        expected = relation.fetchall()
    actual = [tuple(row) for row in result.collect()]
    for col_index in map(result.columns.index, sorted_by or []):
        assert [row[col_index] for row in actual] == [
            row[col_index] for row in expected
        ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _non_float_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
