"""Parquet-backed tables with explicit schemas, written only through Spark's `DataFrameWriter`."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionlift.runtime import run_concurrently
from regionlift.sources import folders
from regionlift.task_sizes import tune_for_scan, write_task_count


@dataclass(frozen=True)
class Table:
    """A table that is read and overwritten in full."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether a write has completed. Hidden files from an interrupted write are not an empty table."""
        return any(folders.list_children(self.spark, self.path))

    def require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"The table {self.path} has not been written yet.")

    def read(self) -> DataFrame:
        self.require()
        return self._load([self.path])

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        return self._load([self.path] if self.exists() else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must not read from this table."""
        _overwrite_writer(self._conform(df), "static").parquet(
            folders.ensure_replaceable(self.spark, self.path, ".parquet")
        )

    def _load(self, paths: list[str]) -> DataFrame:
        return self._scan(paths).selectExpr(*self.columns)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns by name, never by position, and cast them to their declared types."""
        fields = StructType.fromDDL(self.schema)
        return df.selectExpr(
            *(
                f"cast({field.name} as {field.dataType.simpleString()})"
                for field in fields
            )
        )


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by day or shard and sorted by `cluster_by` within each file.

    Spark stages new files and commits them only after all tasks succeed, so a failed run leaves
    the existing rows intact and no partition is ever partially written.

    Set `large` if partition size grows with traffic. Adaptive query execution then splits a busy day
    across as many tasks and files as needed, and scans use small tasks. Otherwise each partition
    is a single file.
    """

    partition_by: str
    cluster_by: tuple[str, ...] = ()
    large: bool = False

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings, using a single directory listing."""
        return sorted(self._folders())

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all rows, or only `partitions` without opening the others. Missing partitions are treated as empty."""
        if partitions is None:
            return super().read()
        partition_paths = self._folders()
        return self._load(
            [
                partition_paths[value]
                for value in sorted(partition_paths.keys() & map(str, partitions))
            ]
        )

    def read_range(self, start: object, end: object) -> DataFrame:
        """Read the partitions from `start` to `end` inclusive, comparing values as strings."""
        self.require()
        return self.read(
            value for value in self.partitions() if str(start) <= value <= str(end)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._swap_in(self._conform(df), self._folders().values())

    def replace_partitions(self, df: DataFrame, partitions: Collection[object]) -> None:
        """Overwrite `partitions` with the matching rows of `df`, leaving other partitions unchanged."""
        targets = set(map(str, partitions))
        if targets:
            filtered = self._conform(df).filter(
                F.col(self.partition_by).cast("string").isin(sorted(targets))
            )
            self._swap_in(
                filtered,
                [path for value, path in self._folders().items() if value in targets],
                len(targets),
            )

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. Unlike the other writes, this is not idempotent: a rerun duplicates the rows."""
        sorted_df = self._spread(self._conform(df)).sortWithinPartitions(
            self.partition_by, *self.cluster_by
        )
        sorted_df.write.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def clear(self, partitions: Iterable[object]) -> None:
        """Truncate any non-empty partitions in `partitions`, leaving an empty file in each."""
        if existing := self._folders().keys() & map(str, partitions):
            self.replace_partitions(
                self._load([]), distinct_values(self.read(existing), self.partition_by)
            )

    def _scan(self, paths: list[str]) -> DataFrame:
        df = super()._scan(paths)
        return tune_for_scan(df) if self.large else df

    def _swap_in(
        self,
        df: DataFrame,
        stale_paths: Collection[str],
        max_partitions: int | None = None,
    ) -> None:
        """Write `df` with dynamic partition overwrite, then truncate any `stale_paths` that received no rows."""
        get_unwritten_paths = folders.watch_for_rewrites(self.spark, stale_paths)
        sorted_df = self._spread(df, max_partitions).sortWithinPartitions(
            self.partition_by, *self.cluster_by
        )
        _overwrite_writer(sorted_df, "dynamic").partitionBy(self.partition_by).parquet(
            self.path
        )
        run_concurrently(self.spark, self._write_empty, get_unwritten_paths())

    def _write_empty(self, partition_path: str) -> None:
        _overwrite_writer(self._load([]).drop(self.partition_by), "static").parquet(
            partition_path
        )

    def _folders(self) -> dict[str, str]:
        prefix = f"{self.partition_by}="
        names = [
            name
            for name in folders.list_children(self.spark, self.path)
            if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}" for name in names
        }

    def _spread(self, df: DataFrame, max_partitions: int | None = None) -> DataFrame:
        if self.large:
            return df.hint("rebalance", self.partition_by)
        return df.repartition(
            write_task_count(self.spark, max_partitions), self.partition_by
        )


@dataclass(frozen=True)
class AppendTable(PartitionedTable):
    """A partitioned table that is appended to in named batches. Its schema must include a `batch` column."""

    def add(
        self, df: DataFrame, batch_id: object, *, already_spread: bool = False
    ) -> None:
        """Write `df` to its own batch subpartitions, so that rewriting a batch cannot create duplicates.

        Set `already_spread` to skip the shuffle when each task already holds only a few table partitions.
        """
        conformed = self._conform(df.withColumn("batch", F.lit(batch_id)))
        repartitioned = conformed if already_spread else self._spread(conformed)
        sorted_df = repartitioned.sortWithinPartitions(
            self.partition_by, "batch", *self.cluster_by
        )
        _overwrite_writer(sorted_df, "dynamic").partitionBy(
            self.partition_by, "batch"
        ).parquet(self.path)


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted, distinct non-null values of `column`. Use only for low-cardinality day or shard columns."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def _overwrite_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode("overwrite").option("partitionOverwriteMode", mode)
