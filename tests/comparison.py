"""Helpers for comparing query results with expected rows, ignoring row order."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corater.sources.tables import SCHEMAS


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for a named query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_vectors(factors: DataFrame) -> dict[int, np.ndarray]:
    """Collect the first two columns as a mapping from ID to vector."""
    return {key: np.array(vector) for key, vector, *_ in collect_rows(factors)}


def read_output_files(output_dir: str | Path) -> list[list[str]]:
    """Return the lines of each Spark part file in `output_dir`, ordered by file name."""
    return [
        path.read_text().splitlines()
        for path in sorted(Path(output_dir).glob("part-*"))
    ]


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within `tolerance`."""
    actual_rows = sorted(collect_rows(actual), key=_order)
    expected_rows = sorted(expected, key=_order)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row, tolerance
        ), f"{row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the SQL result."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows(actual, collect_rows(expected))


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _order(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors can't reorder rows with different IDs."""
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
