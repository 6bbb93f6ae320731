"""Helpers for running SQL on DuckDB and comparing tables regardless of row order."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline import schemas


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Convert a table to a list of tuples, with timestamps as naive UTC datetimes."""
    table = _strip_time_zones(
        table.toArrow() if isinstance(table, DataFrame) else table
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    actual = _strip_time_zones(df.toArrow())
    expected = _strip_time_zones(run_sql(data_dir, sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    has_float32 = pa.float32() in actual.schema.types
    assert_same_rows(
        to_tuples(actual), to_tuples(expected), 1e-6 if has_float32 else 1e-9
    )


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame,
    expected: Iterable[tuple] | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows are equal ignoring order, comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sort_rows(rows: Iterable[tuple] | DataFrame) -> list[tuple]:
    """Sort by non-float values, then rounded floats, so floating-point noise does not affect order."""

    def sort_key(row: tuple) -> tuple[str, str]:
        exact = ["float" if isinstance(value, float) else value for value in row]
        rounded = [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)]
        return repr(exact), repr(rounded)

    return sorted(
        to_tuples(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
    return a == b
