"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from viewledger.duckdb_sql import load_sql_statements
from viewledger.sources.tables import SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _normalize_and_sort(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows in any order, using a relative tolerance for doubles."""
    actual = collect_sorted_rows(result)
    expected = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert actual[len(expected) :] == expected[len(actual) :]


def connect_duckdb(input_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``input_dir`` registered by name."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(f"{input_dir}/{name}.parquet"))
    return connection


def run_duckdb_query(query_name: str, input_dir) -> list[tuple]:
    """Run the named DuckDB query against the tables in ``input_dir`` and return the sorted rows."""
    return collect_sorted_rows(
        connect_duckdb(input_dir)
        .sql(load_sql_statements()[query_name])
        .to_arrow_table()
    )


def read_file_job_tables(input_dir) -> dict[str, list[dict]]:
    """Read the file jobs' input tables as lists of dicts."""
    names = ("channels", "column_rules", "export_files", "processed_files")
    return {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist() for name in names
    }


def _normalize_and_sort(rows: Iterable[Sequence]) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted((tuple(map(strip_timezone, row)) for row in rows), key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
    return left == right and type(left) is type(right)
