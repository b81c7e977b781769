"""Helpers for comparing Spark results with their reference SQL, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from cabstand import definitions
from cabstand.sources.tables import TABLES, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return _normalise_types(df.toArrow()).to_pylist()


def evaluate_column(
    spark: SparkSession, column: Column, schema: str, rows: Iterable[Any]
) -> list[Any]:
    """Evaluate ``column`` on each row and return the values in input order."""
    result_df = spark.createDataFrame(list(rows), schema).select(column.alias("value"))
    return [record["value"] for record in records(result_df)]


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables and shared reference views and return its rows."""
    return (
        connect_duckdb(data_dir).sql(definitions.prepend_shared_views(query)).fetchall()
    )


def run_reference_sql(report_name: str, data_dir: str) -> list[tuple]:
    """Run a report's reference SQL in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(definitions.sql(report_name)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_matches_reference_sql(
    df: DataFrame, report_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the report's reference SQL."""
    actual = _normalise_types(df.toArrow())
    expected = _normalise_types(
        connect_duckdb(data_dir).sql(definitions.sql(report_name)).to_arrow_table()
    )
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"got {got}, wanted {wanted}"
    assert len(actual) == len(expected)


def _normalise_types(table: pa.Table) -> pa.Table:
    """Drop time zones and reset list element names, which differ between Spark and DuckDB."""

    def normalise_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalise_type(field.type)) for field in table.schema])
    )


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return list(zip(table.schema.names, table.schema.types))


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
