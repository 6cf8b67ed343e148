"""Helpers for comparing Spark and DuckDB results over the same Parquet files."""

from __future__ import annotations

import math
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mixledger.schemas import ALL_TABLES


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each table in the directory registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    if pa.types.is_timestamp(arrow_type):
        return "instant" if arrow_type.tz else "local time"
    return str(arrow_type)


def _sorted_rows(table: pa.Table) -> list[tuple[Any, ...]]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order and float rounding error."""
    actual = result_df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
