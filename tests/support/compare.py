"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

from collections.abc import Iterable

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ridecast.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | pd.DataFrame | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order. Floats use atol=1e-6, rtol=1e-9; other values must be equal."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return abs(a - b) <= 1e-6 + 1e-9 * abs(b)
    if isinstance(a, list):
        return len(a) == len(b) and np.allclose(a, b, rtol=1e-9, atol=1e-6)
    return a == b
