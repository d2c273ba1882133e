"""Merge micro-batches into a partitioned Parquet table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regionlift.sources import folders
from regionlift.sources.tables import PartitionedTable, Table, distinct_values


def materialize_batch(
    spark: SparkSession, path: str, batch_id: int, rows: DataFrame
) -> DataFrame:
    """Materialize `rows` once per batch id and return the stored result.

    On restart, Spark replays the last batch, which must not be merged into its own output. The result is
    therefore staged at `path` with a marker file. A replay that finds the marker only reads the staged rows.
    """
    staging_table = Table(spark, path, rows.schema.toNullable().toDDL())
    marker_path = _batch_marker_path(path, batch_id)
    if not folders.exists(spark, marker_path):
        staging_table.replace(rows)
        folders.touch(spark, marker_path)
    return staging_table.read()


def materialize_batch_with_values(
    spark: SparkSession, path: str, batch_id: int, rows: DataFrame, name: str
) -> tuple[DataFrame, list]:
    """Return the result of `materialize_batch` and the distinct values of column `name`.

    The values are collected during the write, so only a replay needs an extra scan.
    """
    if folders.exists(spark, _batch_marker_path(path, batch_id)):
        staged = materialize_batch(spark, path, batch_id, rows)
        return staged, distinct_values(staged, name)
    observation = Observation()
    staged = materialize_batch(
        spark,
        path,
        batch_id,
        rows.observe(observation, F.collect_set(name).alias(name)),
    )
    return staged, sorted(observation.get[name])


def _batch_marker_path(path: str, batch_id: int) -> str:
    return f"{path}/_BATCH_{batch_id}"


def upsert(
    table: PartitionedTable,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    checkpoint_dir: str,
    batch_id: int,
) -> None:
    """Overwrite the affected partitions with `merge_fn(existing, updates)`. Intended for small partitions."""
    # Consume the batch even on a replay, because a stateful query commits its state only when the batch is read.
    staging_table = Table(
        table.spark, f"{checkpoint_dir}/arrived", updates.schema.toDDL()
    )
    staging_table.replace(updates)
    partitions = distinct_values(staging_table.read(), table.partition_by)
    merged = merge_fn(table.read(partitions), staging_table.read())
    table.replace_partitions(
        materialize_batch(table.spark, f"{checkpoint_dir}/pending", batch_id, merged),
        partitions,
    )
