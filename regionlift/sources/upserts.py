"""A partitioned table that supports upserts by key without rewriting partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.operators.ordering import top_n_per_group
from regionlift.sources.tables import PartitionedTable, distinct_values


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which newer row versions at `updates_path` override the rows in `base`.

    An upsert writes only its input rows. `compact` merges them into the base table, which avoids a join
    at read time. `key` identifies a row within its partition and may be null.
    """

    base: PartitionedTable
    updates_path: str
    key: str

    @property
    def updates(self) -> PartitionedTable:
        return replace(
            self.base,
            path=self.updates_path,
            schema=f"{self.base.schema}, revision bigint",
        )

    def exists(self) -> bool:
        return self.base.exists() or self.updates.exists()

    def partitions(self) -> list[str]:
        return sorted({*self.base.partitions(), *self.updates.partitions()})

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest version of each row, optionally limited to `partitions`."""
        if partitions is not None:
            targets = set(map(str, partitions))
            return self._updated(
                self.base.read(targets), targets.intersection(self.updates.partitions())
            )
        return self.read_or_empty() if self.updates.exists() else self.base.read()

    def read_or_empty(self) -> DataFrame:
        return self._updated(self.base.read_or_empty(), self.updates.partitions())

    def require(self) -> None:
        if not self.updates.exists():
            self.base.require()

    def upsert(self, df: DataFrame, partitions: Collection[object]) -> None:
        """Upsert `df` by key. All of its rows must belong to `partitions`. The operation is idempotent."""
        max_revision = self.updates.read(partitions).agg(F.max("revision")).first()[0]
        self.updates.append(df.withColumn("revision", F.lit((max_revision or 0) + 1)))

    def replace(self, df: DataFrame) -> None:
        self.base.replace(df)
        self.updates.clear(self.updates.partitions())

    def replace_partitions(self, df: DataFrame, partitions: Collection[object]) -> None:
        self.base.replace_partitions(df, partitions)
        self.updates.clear(partitions)

    def compact(self) -> list:
        """Merge updates into the base and return the rewritten partitions. Readers see the same rows throughout."""
        updated_partitions = distinct_values(
            self.updates.read_or_empty(), self.base.partition_by
        )
        self.replace_partitions(self.read(updated_partitions), updated_partitions)
        return updated_partitions

    def _updated(self, base_df: DataFrame, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return base_df
        key_cols = [self.base.partition_by, self.key]
        updates = self.updates.read(partitions)
        latest = top_n_per_group(updates, key_cols, [F.desc("revision")], 1).select(
            *base_df.columns
        )
        # Skip the anti join for partitions missing from the base table, such as a day written only by streaming.
        shared_partitions = sorted(set(partitions).intersection(self.base.partitions()))
        if not shared_partitions:
            return base_df.unionByName(latest)
        partition_col = F.col(self.base.partition_by).cast("string")
        base_updates = updates.filter(
            partition_col.isNull() | partition_col.isin(shared_partitions)
        )
        updated_keys = base_updates.select(F.struct(*key_cols).alias("replaced"))
        return base_df.join(
            updated_keys, F.struct(*key_cols) == F.col("replaced"), "left_anti"
        ).unionByName(latest)
