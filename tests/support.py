"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimstrata.queries.expected import build_expected_sql
from claimstrata.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in a deterministic order based only on their values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-13
) -> None:
    """Assert that rows match in any order, including duplicates. The relative float tolerance is far below a cent."""
    actual_rows = rows_of(actual)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(left, right, tolerance)
            for left, right in zip(got, want, strict=True)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual_table, rows_of(expected_table))


def to_records(table: DataFrame | pa.Table) -> list[SimpleNamespace]:
    """Collect all rows as objects with one attribute per column."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def expected_records(query_name: str, data_dir: str) -> list[SimpleNamespace]:
    """Return the DuckDB result of a query, for use as input to a brute-force check."""
    return to_records(run_sql(build_expected_sql(query_name), data_dir))


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the data files under `folder`. Every write generates new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
