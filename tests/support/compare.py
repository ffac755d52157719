"""Helpers for comparing results with each other and with their SQL definitions, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are excluded from the sort key because their last digits may vary."""
    return sorted(
        rows,
        key=lambda row: [
            () if isinstance(value, float | None) else (value,) for value in row
        ],
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_lines(df: DataFrame, *columns: str) -> list[str]:
    """Collect sorted rows as lines such as ``a | 12.50 | null``, selecting only ``columns`` if given."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return [
        " | ".join("null" if value is None else str(value) for value in row)
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same rows, including duplicates, in any order. Floats use a 1e-9 tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
