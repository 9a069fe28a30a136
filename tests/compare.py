"""Helpers for comparing DataFrames with DuckDB results and expected rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources import captures

# Columns rounded after floating-point summation. Summation order can change their last decimal place.
_ROUNDING_TOLERANCES = {
    "turnover": 1e-6,
    "vwap": 1e-6,
    "avg_price": 1e-6,
    "mean_forward_pct": 1e-6,
    "correlation": 1e-6,
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the capture's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for name in captures.TABLES:
            path = captures.path(data_dir, name)
            connection.read_parquet(
                f"{path}/*.parquet" if Path(path).is_dir() else path
            ).create_view(name)
        return pa.table(connection.sql(statement).arrow())


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, preserving order and converting timestamps to UTC."""
    return [dict(zip(result.schema.names, row)) for row in collect_tuples(result)]


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, allowing for floating-point summation error."""
    expected_rows = (
        collect_tuples(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    mismatches = _find_mismatches(actual.columns, collect_tuples(actual), expected_rows)
    assert not mismatches, f"{len(mismatches)} values differ, such as {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, allowing one rounding difference per 500 rows."""
    actual_table = actual.toArrow()
    expected_table = run_sql(statement, data_dir)
    assert _column_types(actual_table) == _column_types(expected_table)
    mismatches = _find_mismatches(
        actual.columns, collect_tuples(actual_table), collect_tuples(expected_table)
    )
    out_of_tolerance = [
        mismatch
        for mismatch in mismatches
        if not _is_rounding_difference(*mismatch[:3])
    ]
    assert (
        not out_of_tolerance
    ), f"{len(out_of_tolerance)} values differ, such as {out_of_tolerance[:3]}"
    assert (
        len(mismatches) <= actual_table.num_rows // 500
    ), f"Too many sums tipped, such as {mismatches[:3]}"


def _find_mismatches(
    column_names: list[str], actual: list[tuple], expected: list[tuple]
) -> list[tuple]:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:8]} and {expected[:8]}"
    return [
        (name, left, right, left_row)
        for left_row, right_row in zip(
            sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
        )
        if left_row != right_row
        for name, left, right in zip(column_names, left_row, right_row, strict=True)
        if not _values_match(left, right)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-14)
    return left == right


def _is_rounding_difference(name: str, left, right) -> bool:
    return (
        name in _ROUNDING_TOLERANCES
        and None not in (left, right)
        and abs(left - right) < 1.01 * _ROUNDING_TOLERANCES[name]
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
