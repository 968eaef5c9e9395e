"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> Counter:
    """Return the rows as a multiset of tuples, with timezone-aware timestamps in UTC."""
    return _to_row_multiset(df.toArrow())


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    _assert_multisets_equal(
        rows_of(df), Counter(_normalize_value(tuple(row)) for row in expected)
    )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.columns == expected_df.columns
    _assert_multisets_equal(rows_of(actual_df), rows_of(expected_df))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result on the tables in `data_dir`."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    _assert_multisets_equal(_to_row_multiset(actual), _to_row_multiset(expected))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_multisets_equal(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{missing.total()} of {expected.total()} rows missing, like {str(list(missing)[:3])[:600]}"
        f"; {extra.total()} unexpected, like {str(list(extra)[:3])[:600]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    if pa.types.is_struct(data_type):
        return str([(field.name, _type_name(field.type)) for field in data_type])
    return str(data_type)


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table
            )
        )
    )


def _normalize_value(value):
    """Convert a value to a hashable form for comparison.

    Floats are rounded to ten significant digits because sums depend on summation order.
    """
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
