"""Helpers for comparing DataFrames with each other, with stored tables and with DuckDB query results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from regionlift.operators.marts import union_marts
from regionlift.plans.warehouse import Warehouse
from regionlift.queries.definitions import complete
from regionlift.sources.schemas import INPUT_TABLES
from tests.builders import CITY_MAP, make_sessions


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query that may reference the shared SQL definitions and return its rows."""
    return run_duckdb_sql(complete(query), data_dir).to_pylist()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_duckdb_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_marts_match_full_build(
    warehouse: Warehouse, events: list[dict], map_entries: list[tuple] = CITY_MAP
) -> None:
    """Assert that the stored marts match a full rebuild from the given raw events and map entries."""
    sessions_df = make_sessions(warehouse.spark, events, map_entries)
    assert_same_rows(
        warehouse.stacked_marts(),
        union_marts({mart: mart.build(sessions_df) for mart in warehouse.marts}),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(root_dir: str) -> set[str]:
    """List Parquet files recursively. Every write generates new file names, so unchanged names mean unchanged data."""
    return set(map(str, Path(root_dir).rglob("*.parquet")))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n got {actual_row}\nwant {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(rows, key=sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)
