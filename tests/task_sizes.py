"""Helpers for testing partitioning with small task sizes and multi-file inputs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.functions.dates import format_shard_name
from regionlift.operators import sessions
from regionlift.sources.schemas import INPUT_TABLES
from tests.builders import (
    ASHFORD,
    BURFORD,
    CITY_MAP,
    BASE_DATE,
    make_arrow_table,
    offset_date,
    make_event,
    moment,
)

ROWS_PER_FILE = 10
RECENT_DATE = date(2025, 6, 28)


def make_small_partition_session(spark: SparkSession) -> SparkSession:
    """Create a separate Spark session whose task size fits one small Parquet file."""
    session = spark.newSession()
    session.conf.set("spark.regionlift.taskSize", "8k")
    return session


def write_export(output_dir: Path, num_files: int) -> list[dict]:
    """Write the same events to each of `num_files` Parquet files and return all rows written."""
    rows = [make_event(user=f"visitor {n}") for n in range(ROWS_PER_FILE)]
    output_dir.mkdir()
    for file_index in range(num_files):
        pq.write_table(
            make_arrow_table("web_events", rows), output_dir / f"{file_index}.parquet"
        )
    return rows * num_files


def get_max_partition_rows(df: DataFrame) -> int:
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def make_high_traffic_tables() -> dict[str, list]:
    """Build input tables covering old, recent and restated dates, with one event per session in each of eight files."""

    def make_daily_events(day: date, **fields: object) -> list[dict]:
        locations = enumerate([ASHFORD, BURFORD] * (ROWS_PER_FILE // 2))
        return [
            make_event(day=day, user=f"visitor {n}", place=location, **fields)
            for n, location in locations
        ] * 8

    return {
        "web_events": [
            row
            for day in (date(2025, 3, 10), offset_date(-1), BASE_DATE, RECENT_DATE)
            for row in make_daily_events(day)
        ],
        "restated_events": make_daily_events(
            RECENT_DATE, name="purchase", amount=2.5, notice_id=1
        ),
        "restatement_notices": [
            (
                1,
                format_shard_name(RECENT_DATE),
                moment(date(2025, 6, 29), 12),
                "orders added",
            )
        ],
        "city_territories": [
            (line_no, *entry) for line_no, entry in enumerate(CITY_MAP, 1)
        ],
        "map_edits": [(1, "North", "Burford", "C", 52.0, 0.0)],
        "flights": [(1, "June", BASE_DATE, offset_date(6), ["A"], ["B"])],
    }


def write_small_files(output_dir: Path, **tables: list) -> str:
    """Write the input tables like `write_tables`, but each as a directory of small Parquet files."""
    for name in INPUT_TABLES:
        arrow_table = make_arrow_table(name, tables.get(name, []))
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for start in range(0, max(len(arrow_table), 1), ROWS_PER_FILE):
            pq.write_table(
                arrow_table.slice(start, ROWS_PER_FILE), table_dir / f"{start}.parquet"
            )
    return str(output_dir)


def capture_rollup_task_sizes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Patch `merge_pieces` and return a list that records each session rollup's maximum rows per partition."""
    max_partition_rows = []
    original_merge = sessions.merge_pieces

    def spy_merge_pieces(partial_sessions_df, *args):
        max_partition_rows.append(get_max_partition_rows(partial_sessions_df) or 0)
        return original_merge(partial_sessions_df, *args)

    monkeypatch.setattr(sessions, "merge_pieces", spy_merge_pieces)
    return max_partition_rows
