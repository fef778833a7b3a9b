"""Assertion helpers for comparing Spark DataFrames with DuckDB results and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query, with no float tolerance."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_tables_equal(actual, expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    _assert_tables_equal(actual.toArrow(), expected.select(actual.columns).toArrow())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if actual.columns == expected.columns:
        return
    for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if row[name] != expected_row[name]
        }
        assert not differences, f"{differences} in {row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
