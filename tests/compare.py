"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pyarrow.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, nulls first. Timestamps are in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names and rows, including duplicates, match the SQL result.

    Doubles are compared to nine significant digits.
    """
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    actual_rows = to_sorted_tuples(df)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [(value is not None, _to_sortable(value)) for value in row]
    float_keys = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _to_sortable(value):
    if isinstance(value, float):
        return math.isnan(value)
    return repr(value) if isinstance(value, list) else value


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
