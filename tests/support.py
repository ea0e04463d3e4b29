"""Helpers for comparing Spark results with DuckDB and with hand-written rows."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def data_folder(scale: str) -> str:
    """Return the sample export folder for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the exports in ``folder`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in (
            *Path(folder).glob("raw_*.parquet"),
            Path(folder, "landing_lines.parquet"),
        ):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    sides = [
        side.collect() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in sides
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    columns, rows = run_sql(sql, folder)
    assert actual.columns == columns
    assert_rows(actual, rows)
