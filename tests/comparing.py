"""Assertion helpers that compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from claimlens.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = enumerate(zip(actual_row, expected_row, strict=True))
        differences = {
            index: pair for index, pair in pairs if not _close(*pair, tolerance)
        }
        assert not differences, f"{differences} in {actual_row[:4]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows)


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=10 * tolerance)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error can't reorder rows with distinct keys."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]
