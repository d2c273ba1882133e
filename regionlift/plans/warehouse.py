"""Warehouse tables: the territory map, the labelled sessions, and the marts derived from them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.functions.numbers import AMOUNT_TYPE
from regionlift.operators.marts import (
    CHANNEL_MART,
    LOCATION_MART,
    MARTS,
    Mart,
    build_marts_separately,
    build_marts_single_pass,
    union_marts,
)
from regionlift.operators.restatements import announced_shards
from regionlift.operators.sketches import VISITOR_SUMMARIES
from regionlift.reports.mart_quality import reconcile
from regionlift.runtime import run_concurrently
from regionlift.sources import folders, schemas
from regionlift.sources.tables import PartitionedTable, Table
from regionlift.sources.upserts import UpsertTable

log = logging.getLogger(__name__)

SESSIONS_SCHEMA = f"""
    dt date, session_id string, user_pseudo_id string, sid bigint, country string, region string, city string,
    engaged int, is_new_user int, transactions bigint, revenue {AMOUNT_TYPE}, n_events bigint, digest bigint,
    touched_at bigint, src string, med string, gclid string, tv_region string, channel string
"""


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`, which is created on the first write.

    The export is read once for all marts, which keeps them consistent. If sessions are persisted, they are
    written first and the marts are built from the stored copy. A warehouse without sessions is cheaper and
    stores no visitor-level data, but does not support relabelling or streaming writes.
    """

    spark: SparkSession
    root: str
    marts: Sequence[Mart] = MARTS

    @property
    def territory_map(self) -> Table:
        return Table(self.spark, f"{self.root}/tv_region_map", schemas.TERRITORY_MAP)

    @property
    def sessions(self) -> UpsertTable:
        base = PartitionedTable(
            self.spark,
            f"{self.root}/sessions",
            SESSIONS_SCHEMA,
            "dt",
            ("tv_region",),
            large=True,
        )
        return UpsertTable(base, f"{self.root}/session_updates", "session_id")

    @property
    def notice_log(self) -> PartitionedTable:
        """The log of restatement notices applied to this warehouse."""
        schema = "table_suffix string, notice_id bigint, batch bigint"
        return PartitionedTable(
            self.spark, f"{self.root}/applied_notices", schema, "batch"
        )

    @property
    def restated_shards(self) -> PartitionedTable:
        """The replacement rows for export shards covered by applied notices."""
        return PartitionedTable(
            self.spark,
            f"{self.root}/restated_shards",
            schemas.EXPORT,
            "table_suffix",
            large=True,
        )

    def as_restated(self, export: DataFrame) -> DataFrame:
        """Return the export with logged restatements applied. All build jobs read this so none reverts a restatement."""
        if not self.notice_log.exists():
            return export
        shards = announced_shards(self.notice_log.read())
        return export.filter(~F.col("table_suffix").isin(shards)).unionByName(
            self.restated_shards.read(shards)
        )

    def mart(self, mart: Mart) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{mart.name}", mart.schema, "date", mart.cluster_by
        )

    def maintained_marts(self) -> list[Mart]:
        """Return the configured marts, plus the visitor summaries if any are stored."""
        return [
            *self.marts,
            *([VISITOR_SUMMARIES] if self.mart(VISITOR_SUMMARIES).partitions() else []),
        ]

    def stacked_marts(self) -> DataFrame:
        """Return the union of all marts, which is empty if no partitions have been written."""
        return union_marts(
            {mart: self.mart(mart).read_or_empty() for mart in self.marts}
        )

    def reconciliation(self) -> DataFrame:
        """Return the reconciliation report for the stored location and channel marts."""
        return reconcile(
            self.mart(LOCATION_MART).read(),
            self.mart(CHANNEL_MART).read(),
            self.sessions.read(),
        )

    def stored_days(self) -> set[date]:
        """Return the days that have a partition in the sessions table or any mart."""
        tables = [self.sessions, *map(self.mart, self.maintained_marts())]
        return {
            date.fromisoformat(value)
            for table in tables
            for value in table.partitions()
        }

    def register(self, namespace: str) -> None:
        """Register the stored tables as SQL views in `namespace`, creating it if needed.

        The sessions view reflects streamed and relabelled sessions only after compaction.
        """
        if not all(part.isidentifier() for part in namespace.split(".")):
            raise ValueError(f"{namespace!r} cannot name a namespace.")
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        partitioned_tables = (
            self.sessions.base,
            *map(self.mart, self.maintained_marts()),
        )
        for table in (
            self.territory_map,
            *(table for table in partitioned_tables if table.partitions()),
        ):
            name = table.path.rpartition("/")[2]
            columns = ", ".join(table.columns)
            escaped_path = folders.qualify_path(self.spark, table.path).replace(
                "`", "``"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT {columns} FROM parquet.`{escaped_path}`"
            )

    def replace_all(self, sessions: DataFrame, keep_sessions: bool = True) -> None:
        """Overwrite all history from `sessions`. An existing sessions table is rewritten regardless of `keep_sessions`."""
        if keep_sessions or self.sessions.exists():
            self.sessions.replace(sessions)
            self.write_marts(
                build_marts_separately(self.sessions.read(), self.maintained_marts())
            )
        else:
            self.write_marts(build_marts_single_pass(sessions, self.marts))

    def replace_days(self, sessions: DataFrame, days: Collection[date]) -> None:
        """Overwrite only the partitions for `days` from `sessions`, clearing those that have no sessions."""
        if self.sessions.exists():
            self.sessions.replace_partitions(sessions, days)
            self.rebuild_marts(days)
        elif days:
            self.write_marts(build_marts_single_pass(sessions, self.marts), days)

    def rebuild_marts(
        self, days: Collection[date], marts: Sequence[Mart] | None = None
    ) -> None:
        """Rebuild the partitions for `days` in the given marts (default: all) from the stored sessions."""
        marts = self.maintained_marts() if marts is None else marts
        if days and marts:
            self.write_marts(
                build_marts_separately(self.sessions.read(days), marts), days
            )

    def write_marts(
        self, mart_dfs: Mapping[Mart, DataFrame], days: Collection[date] | None = None
    ) -> None:
        """Overwrite the partitions for `days` in each given mart, or the whole table if `days` is None."""

        def write_mart(mart: Mart) -> None:
            if days is None:
                self.mart(mart).replace(mart_dfs[mart])
            else:
                self.mart(mart).replace_partitions(mart_dfs[mart], days)
            log.info(
                "Replaced %s days of %s.",
                "all" if days is None else len(days),
                mart.name,
            )

        run_concurrently(self.spark, write_mart, mart_dfs)
