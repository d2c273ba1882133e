"""Limit task sizes so that higher data volume produces more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. Events and sessions compress so well that they expand 10-50x
during a sort, so a task with Spark's default 128 MB of input would need gigabytes of memory.

Spark reads task size settings only from the session, and at execution time rather than when a DataFrame is built.
The settings are therefore left in place on the session. They are only ever tightened and do not affect results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from regionlift.runtime import shuffle_partitions

TASK_SIZE_SETTING = "spark.regionlift.taskSize"
DEFAULT_TASK_SIZE = "8m"

# Spark's default ratio of maxPartitionBytes to openCostInBytes, which caps the number of small files per task.
_FILES_PER_TASK = 32
# Rows are larger in a shuffle than in Parquet. Adaptive query execution coalesces partitions that end up small.
_PARTITIONS_PER_SCAN_TASK = 2


def tune_for_scan(df: DataFrame) -> DataFrame:
    """Tune the session for `df`, a plain file scan, and return `df`. No-op if the scan fits in one task."""
    spark = df.sparkSession
    file_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if (num_tasks := math.ceil(file_bytes / _task_bytes(spark))) > 1:
        limit_task_size(spark)
        scale_shuffle_partitions(spark, num_tasks)
    return df


def limit_task_size(spark: SparkSession) -> None:
    """Cap the size of file splits (down to one row group) and of coalesced shuffle partitions."""
    task_bytes = _task_bytes(spark)
    cap_byte_setting(spark, "spark.sql.files.maxPartitionBytes", task_bytes)
    cap_byte_setting(
        spark, "spark.sql.files.openCostInBytes", task_bytes // _FILES_PER_TASK
    )
    cap_byte_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes
    )


def cap_byte_setting(spark: SparkSession, config_key: str, max_bytes: int) -> None:
    """Lower a byte-size setting to `max_bytes` if it is currently higher."""
    if _in_bytes(spark, spark.conf.get(config_key)) > max_bytes:
        spark.conf.set(config_key, max_bytes)


def scale_shuffle_partitions(spark: SparkSession, num_scan_tasks: int) -> None:
    """Increase the shuffle partition count in proportion to `num_scan_tasks`.

    Applies only above the default parallelism, as even a small input is split into one task per core.
    """
    num_partitions = num_scan_tasks * _PARTITIONS_PER_SCAN_TASK
    if (
        num_scan_tasks > spark.sparkContext.defaultParallelism
        and num_partitions > shuffle_partitions(spark)
    ):
        aqe_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        spark.conf.set(
            (
                aqe_key
                if spark.conf.get(aqe_key, None)
                else "spark.sql.shuffle.partitions"
            ),
            num_partitions,
        )


def write_task_count(spark: SparkSession, max_partitions: int | None = None) -> int:
    """Return the task count for writing one file per table partition, with at least one task per core.

    Each task sorts all the table partitions it writes, so the count grows with the shuffle partition count.
    If known, `max_partitions` caps that growth for writes that touch only a few table partitions.
    """
    shuffle_tasks = shuffle_partitions(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        min(shuffle_tasks, max_partitions or shuffle_tasks),
    )


def shuffled_task_bytes(spark: SparkSession) -> int:
    """Return the target shuffle read bytes per task: the smaller of the task size and the advisory partition size."""
    return min(
        _task_bytes(spark),
        _in_bytes(
            spark, spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        ),
    )


def _task_bytes(spark: SparkSession) -> int:
    return _in_bytes(spark, spark.conf.get(TASK_SIZE_SETTING, DEFAULT_TASK_SIZE))


def _in_bytes(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
