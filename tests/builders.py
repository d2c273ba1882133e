"""Builders for small, handwritten test inputs. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionlift.functions.dates import format_shard_name
from regionlift.operators.events import flatten
from regionlift.operators.marts import build_labelled_sessions
from regionlift.sources.schemas import INPUT_TABLES, TERRITORY_MAP

HOME_COUNTRY = "United Kingdom"
BASE_DATE = date(2025, 6, 10)
ASHFORD = (HOME_COUNTRY, "North", "Ashford")
BURFORD = (HOME_COUNTRY, "North", "Burford")
DALE = (HOME_COUNTRY, "South", "Dale")
CITY_MAP = [("North", "Ashford", "A", 51.0, 0.0), ("North", "Burford", "B", 52.0, 0.0)]
DAILY_SESSIONS_SCHEMA = "date date, tv_region string, sessions bigint"


def offset_date(days: int) -> date:
    """Return `BASE_DATE` shifted by `days`, which may be negative."""
    return BASE_DATE + timedelta(days=days)


def moment(day: date, hour: int = 0, minute: int = 0) -> datetime:
    return datetime.combine(day, time(hour, minute), timezone.utc)


def make_event_param(key: str | None, **value: object) -> dict:
    return {"key": key, "value": value or None}


def make_event(
    name: str = "page_view",
    day: date = BASE_DATE,
    user: str | None = "ann",
    sid: int | None = 1,
    at: int | None = 0,
    place: tuple | None = ASHFORD,
    touch: tuple | None = None,
    amount: float | None = None,
    order: str | None = None,
    engaged: str | None = None,
    **overrides: object,
) -> dict:
    """Build a raw event row that lands the next morning. `at` is the offset in seconds from noon UTC."""
    params = [make_event_param("page_location", string_value="https://shop.example/")]
    if sid is not None:
        params.append(make_event_param("ga_session_id", int_value=sid))
    if engaged is not None:
        params.append(make_event_param("session_engaged", string_value=engaged))
    ecommerce = {"purchase_revenue": amount, "transaction_id": order}
    return {
        "table_suffix": format_shard_name(day),
        "event_date": format_shard_name(day),
        "event_timestamp": (
            None if at is None else (int(moment(day, 12).timestamp()) + at) * 1_000_000
        ),
        "event_name": name,
        "event_params": params,
        "user_pseudo_id": user,
        "device": {"category": "mobile"},
        "geo": place and dict(zip(("country", "region", "city"), place)),
        "ecommerce": None if amount is None and order is None else ecommerce,
        "collected_traffic_source": touch
        and dict(zip(("manual_source", "manual_medium", "gclid"), touch)),
        "landed_at": moment(day + timedelta(days=1), 6),
        **overrides,
    }


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts that may omit columns. `schema` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def export(spark: SparkSession, events: list[dict]) -> DataFrame:
    return make_df(spark, "web_events", events)


def make_city_map(
    spark: SparkSession, map_entries: list[tuple] = CITY_MAP
) -> DataFrame:
    return make_df(spark, TERRITORY_MAP, map_entries)


def make_sessions(
    spark: SparkSession, events: list[dict], map_entries: list[tuple] = CITY_MAP
) -> DataFrame:
    """Build labelled sessions from raw event rows."""
    return build_labelled_sessions(
        flatten(export(spark, events)), make_city_map(spark, map_entries)
    )


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )
