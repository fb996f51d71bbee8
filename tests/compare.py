"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lapworks import schemas
from lapworks.sources.inputs import input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view of each input table."""
    connection = duckdb.connect()
    for name in schemas.INPUTS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
    return connection


def fetch(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    """Run a SQL statement and return the result as an Arrow table."""
    return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that schemas and rows are equal, allowing for rounding error in doubles."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_equal(*pair), (
                f"{name} differs:\n{actual.slice(index, 1).to_pylist()}\n"
                f"instead of\n{expected.slice(index, 1).to_pylist()}"
            )
