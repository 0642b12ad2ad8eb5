"""Helpers for comparing query results regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    table = df.selectExpr(*(columns or "*")).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_nan(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(map(_normalize_nan, column.to_pylist()) for column in table.columns))
    return sorted(
        rows,
        key=lambda row: (
            [("" if isinstance(value, float) else repr(value)) for value in row],
            [round(value, 9) for value in row if isinstance(value, float)],
        ),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_same_rows(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows (including duplicates), with a tolerance for floats."""
    actual = result.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"
