"""Repartition exported rows into evenly sized partitions that each cover few days."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.task_sizes import shuffled_task_bytes

TASK_COLUMN = "_task"

# Number of timestamp hash buckets per day. A heavily skewed timestamp shows up as an oversized bucket.
_SALT_BUCKETS = 64
_DAY_RANGE_SCHEMA = pa.schema(
    {"event_date": pa.string(), "_start": pa.int64(), "_bytes": pa.int64()}
)


@dataclass(frozen=True)
class DayLayout:
    """Maps days to contiguous byte ranges (`stretches`), split into `tasks` partitions of `task_size` bytes.

    Small days share a partition and large days span many. Rows with the same day and timestamp are always
    co-located, so `left_out` excludes days where a single timestamp would overflow a partition, and null dates.
    """

    stretches: DataFrame
    tasks: int
    task_size: int
    left_out: list[str | None]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the rows for days in the layout, adding the partition ID as `TASK_COLUMN`."""
        byte_offset = F.col("_start") + _timestamp_salt(F.col("_bytes"))
        partition_id = (byte_offset / self.task_size).cast("int").alias(TASK_COLUMN)
        assigned = df.join(F.broadcast(self.stretches), "event_date").select(
            *df.columns, partition_id
        )
        return assigned.repartitionById(self.tasks, TASK_COLUMN)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that `deal` excludes."""
        return df.filter(
            F.col("event_date").isNull() | F.col("event_date").isin(self.left_out)
        )


def count_by_day(df: DataFrame) -> DataFrame:
    """Return each day's row count (`rows_in`) and estimated maximum rows per timestamp (`bunched`)."""
    bucket_counts = df.groupBy(
        "event_date", _timestamp_salt(F.lit(_SALT_BUCKETS))
    ).count()
    rows_in = F.sum("count")
    return bucket_counts.groupBy("event_date").agg(
        rows_in.alias("rows_in"),
        (F.max("count") - rows_in / _SALT_BUCKETS).alias("bunched"),
    )


def plan_day_layout(
    spark: SparkSession, *table_stats: tuple[DataFrame, int]
) -> DayLayout:
    """Plan a shared layout for several tables, each given as its `count_by_day` result and row size in bytes."""
    bytes_by_day = Counter()
    skewed_bytes_by_day = Counter()
    for counts, row_bytes in table_stats:
        for day in counts.collect():
            bytes_by_day[day.event_date] += day.rows_in * row_bytes
            skewed_bytes_by_day[day.event_date] += day.bunched * row_bytes

    task_size = shuffled_task_bytes(spark)
    excluded_days = [
        day
        for day in bytes_by_day
        if day is None or skewed_bytes_by_day[day] > task_size
    ]
    day_ranges, offset = [], 0
    for day in sorted(bytes_by_day.keys() - excluded_days):
        day_ranges.append(
            {"event_date": day, "_start": offset, "_bytes": bytes_by_day[day]}
        )
        offset += bytes_by_day[day]
    num_partitions = max(1, math.ceil(offset / task_size))
    return DayLayout(
        spark.createDataFrame(pa.Table.from_pylist(day_ranges, _DAY_RANGE_SCHEMA)),
        num_partitions,
        task_size,
        excluded_days,
    )


def _timestamp_salt(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("event_timestamp"), num_buckets)
