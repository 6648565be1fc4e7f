"""Helpers for comparing Spark results with DuckDB results."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple[str, list]]:
    """Return each row as (repr of non-float values, float values), sorted by the repr."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_arrays = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.drop_columns(float_cols).columns
    ]
    exact_reprs = map(repr, zip(*(column.to_pylist() for column in exact_arrays)))
    float_values = (list(row.values()) for row in table.select(float_cols).to_pylist())
    return sorted(zip(exact_reprs, float_values), key=lambda row: row[0])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and base type. Widths are ignored because the engines widen numbers differently."""
    return [
        (field.name, re.match("[a-z]+", str(field.type).removeprefix("large_"))[0])
        for field in table.schema
    ]


def assert_same_rows(
    actual_df: DataFrame, expected_table: pa.Table, may_be_empty: bool = False
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_table = actual_df.toArrow()
    assert _column_types(actual_table) == _column_types(expected_table)
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    assert len(expected_rows) == expected_table.num_rows and (
        expected_rows or may_be_empty
    )
    for (actual_repr, actual_floats), (expected_repr, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert actual_repr == expected_repr
        assert actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-9, abs=1e-9
        )
    assert len(actual_rows) == len(expected_rows)
