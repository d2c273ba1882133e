"""Spark session setup, and checkpointing and staging of intermediate results in shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from regionlift.sources import folders

Item = TypeVar("Item")
Result = TypeVar("Result")
Stager = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings do not affect results; they only reduce run time and disk usage.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most queries and all micro-batches begin with the same stages; these let them share compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
_MAX_CONCURRENT_JOBS = 6


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster set by `spark-submit`, or in local mode if `cores` is given."""
    builder = SparkSession.builder.appName("regionlift").config(map=SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            map=_single_machine_settings(cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _single_machine_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Parquet pages have their own checksums, so .crc sidecar files are unnecessary.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Configure and return the checkpoint root, which all executors can access and which survives executor loss."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares."
            )
        folder = tempfile.mkdtemp(prefix="regionlift-")
    if not f"{checkpoint_dir}/".startswith(f"{folders.qualify_path(spark, folder)}/"):
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return os.path.join(
        shared_folder(spark), f"regionlift-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that downstream branches do not each rescan the export.

    The checkpoint is stored in the shared folder, so it survives executor loss.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder.

    Readers can then prune columns, and Spark knows the actual size when it plans a join, so it broadcasts
    a small result without first shuffling the other side. Use this instead of `materialize` in loops:
    a checkpoint propagates an estimated size, which every subsequent join would multiply.
    """
    return _write_and_reload(rows, new_folder(rows.sparkSession, purpose))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Stager]:
    """Yield a function like `stage` that writes to a temporary folder.

    The folder is deleted when the `with` block exits. Any result needed afterwards must be
    written elsewhere before then.
    """
    temp_folder = new_folder(spark, purpose)
    try:
        yield lambda rows: _write_and_reload(
            rows, os.path.join(temp_folder, uuid.uuid4().hex)
        )
    finally:
        fs, hadoop_path = folders.resolve_hadoop_path(spark, temp_folder)
        fs.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small final stages do not leave the cluster idle.

    A failure is raised only after all jobs have finished, so no writes are still in progress.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
