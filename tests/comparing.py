"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict[Any, dict]:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table().to_pylist()


def is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    """Compare with a relative tolerance (absolute below magnitude 1). Null matches only null; NaN never matches."""
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, np.ndarray):
        actual = np.asarray(actual, float)
        max_error = tolerance * np.maximum(np.abs(expected), 1)
        return actual.shape == expected.shape and bool(
            (np.abs(actual - expected) <= max_error).all()
        )
    if isinstance(expected, list):
        pairs = zip(actual, expected)
        return (
            actual == expected
            or len(actual) == len(expected)
            and all(is_close(*pair, tolerance) for pair in pairs)
        )
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order.

    Rows are matched on their string, integer and timestamp columns, which must form a unique key.
    """
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    inexact_types = (float, list, np.ndarray)
    key_cols: Sequence[str] = [
        name
        for name in next(iter(expected), ())
        if not any(isinstance(row[name], inexact_types) for row in expected)
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: [str(row[name]) for name in key_cols])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if not is_close(actual_row[name], value, tolerance):
                row_key = {column: expected_row[column] for column in key_cols}
                raise AssertionError(
                    f"{name} of {row_key} is {str(actual_row[name])[:300]}, not {str(value)[:300]}"
                )
