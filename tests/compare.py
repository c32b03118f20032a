"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.plans.statements import statement
from tickloom.schemas import INPUT_TABLES
from tickloom.sources.inputs import get_table_location


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert the result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return to_arrow_table(result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row.values()) for row in collect_dicts(result)]


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(get_table_location(data_dir, table)).create_view(
                table
            )
        return connection.sql(statement(name)).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` contains exactly the ``expected`` rows, in any order."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        rows_match = len(got) == len(want) and all(
            _is_close(left, right, tolerance) for left, right in zip(got, want)
        )
        assert rows_match, f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two results have the same schema and rows."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nexpected\n{expected.schema}"
    assert_rows_equal(actual, collect_tuples(expected), tolerance)
