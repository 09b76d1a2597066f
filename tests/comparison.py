"""Helpers for comparing Spark and DuckDB query results over the same tables."""

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from policymart.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    with open_tables(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the query's column names, types and rows, ignoring row order."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    surplus = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(surplus) == len(missing), f"surplus {surplus[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(surplus, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-7)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
