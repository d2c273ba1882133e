"""Read the event export and filter it by shard or date.

The export has one shard per day, named `yyyyMMdd`, and for recent days a provisional
`intraday_yyyyMMdd` copy. The filters compare raw string columns, so they are pushed down to the scan:
as partition filters if the export is partitioned by shard, and as row-group filters otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.functions.dates import Period, parse_shard_date, format_shard_name
from regionlift.sources import folders, schemas
from regionlift.sources.tables import PartitionedTable
from regionlift.task_sizes import tune_for_scan

INTRADAY_PREFIX = "intraday_"


def is_intraday() -> Column:
    return F.col("table_suffix").startswith(INTRADAY_PREFIX)


def daily_shards(export: DataFrame) -> DataFrame:
    return export.filter(~is_intraday())


def filter_in_periods(export: DataFrame, *periods: Period) -> DataFrame:
    conditions = (
        F.col("event_date").between(
            format_shard_name(period.start), format_shard_name(period.end)
        )
        for period in periods
    )
    return export.filter(reduce(or_, conditions))


def filter_outside_period(export: DataFrame, period: Period) -> DataFrame:
    return export.filter(
        ~F.col("event_date").between(
            format_shard_name(period.start), format_shard_name(period.end)
        )
    )


def filter_on_dates(export: DataFrame, days: Iterable[date]) -> DataFrame:
    return export.filter(
        F.col("event_date").isin([format_shard_name(day) for day in days])
    )


def shards_in_period(export: DataFrame, period: Period) -> DataFrame:
    """Filter to the period's daily shards. Names are compared as strings, which excludes intraday shards."""
    return export.filter(
        F.col("table_suffix").between(
            format_shard_name(period.start), format_shard_name(period.end)
        )
    )


def shards_for_days(export: DataFrame, days: Iterable[date]) -> DataFrame:
    return export.filter(
        F.col("table_suffix").isin([format_shard_name(day) for day in days])
    )


def landed_before(export: DataFrame, cutoff: datetime) -> DataFrame:
    """Filter to rows that landed before `cutoff`, which makes a past run reproducible."""
    if cutoff.tzinfo is None:
        raise ValueError("The moment needs a time zone.")
    return export.filter(F.col("landed_at") < cutoff)


def open_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the full export at `path` with bounded task sizes."""
    return tune_for_scan(spark.read.schema(schemas.EXPORT).parquet(path))


def open_shards(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Read the period's daily shards from `path`. If it is partitioned by shard, other partitions are not listed."""
    if next(folders.list_children(spark, path), "").startswith("table_suffix="):
        return read_window(_shard_partitioned_table(spark, path), period)
    return shards_in_period(open_export(spark, path), period)


def shard_store(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table under `root` that holds a copy of the export, partitioned by shard."""
    return _shard_partitioned_table(spark, f"{root}/export_shards")


def _shard_partitioned_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, schemas.EXPORT, "table_suffix", large=True)


def read_window(table: PartitionedTable, period: Period) -> DataFrame:
    """Read the period's daily shards from `table`. Other partitions are not opened, and missing days are skipped."""
    return table.read_range(
        format_shard_name(period.start), format_shard_name(period.end)
    )


def shard_overview(export: DataFrame) -> DataFrame:
    """Return the date, row count and event timestamp range of each daily shard."""
    shards = export.groupBy("table_suffix").agg(
        F.count("*").alias("n_events"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
    )
    return shards.select(
        "table_suffix",
        parse_shard_date("table_suffix").alias("dt"),
        "n_events",
        "first_timestamp",
        "last_timestamp",
    )
