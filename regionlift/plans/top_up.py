"""Load provisional rows from the intraday feed for today and any day whose daily shard is missing."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.dates import format_shard_name
from regionlift.plans.build import build_sessions_from_shards
from regionlift.plans.warehouse import Warehouse
from regionlift.sources.export import (
    daily_shards,
    filter_on_dates,
    is_intraday,
    landed_before,
)
from regionlift.sources.tables import PartitionedTable, distinct_values

FINAL, PROVISIONAL = "final", "provisional"


@dataclass(frozen=True)
class IncrementalRefresh:
    """An incremental refresh over rows landed by a cutoff time. A day is final once any row of its daily shard lands.

    Each run rebuilds the days that were not final in the previous run. Late rows for final days are handled by
    the regular refresh. That job reads only daily shards and clears provisional days, so run this one after it.
    """

    warehouse: Warehouse

    @property
    def day_status(self) -> PartitionedTable:
        path = f"{self.warehouse.root}/day_status"
        return PartitionedTable(
            self.warehouse.spark, path, "date date, status string", "status", ("date",)
        )

    def start(
        self, export: DataFrame, moment: datetime, keep_sessions: bool = False
    ) -> None:
        """Run a full load from the daily shards only and mark their days as final."""
        shards = daily_shards(self._seen(export, moment))
        self.warehouse.replace_all(
            build_sessions_from_shards(self.warehouse, shards), keep_sessions
        )
        self._note(PROVISIONAL, [])
        self._note(FINAL, _distinct_dates(shards, "table_suffix"))

    def run(self, export: DataFrame, moment: datetime) -> list[date]:
        """Rebuild each non-final day from its daily shard, falling back to the intraday feed, and return the days.

        On a warehouse's first incremental refresh, days that already have stored rows are treated as final.
        """
        if FINAL not in self.day_status.partitions():
            existing_days = distinct_values(self.warehouse.stacked_marts(), "date")
            self._note(FINAL, set(existing_days) - self._days(PROVISIONAL))
        landed = self._seen(export, moment)
        already_final = self._days(FINAL)
        newly_final = _distinct_dates(
            daily_shards(landed), "table_suffix", already_final
        )
        provisional = (
            (
                _distinct_dates(landed, "event_date", already_final)
                | self.warehouse.stored_days()
            )
            - already_final
            - newly_final
        )
        events = filter_on_dates(daily_shards(landed), newly_final).unionByName(
            filter_on_dates(landed.filter(is_intraday()), provisional)
        )

        # Write order matters: if interrupted, all provisional rows are still flagged and the next run retries the days.
        self._note(PROVISIONAL, provisional | self._days(PROVISIONAL))
        self.warehouse.replace_days(
            build_sessions_from_shards(self.warehouse, events),
            newly_final | provisional,
        )
        self._note(PROVISIONAL, provisional)
        self._note(FINAL, already_final | newly_final)
        return sorted(newly_final | provisional)

    def stacked_marts(self) -> DataFrame:
        """Return the union of all marts with a `provisional` flag on each row."""
        return self.warehouse.stacked_marts().withColumn(
            PROVISIONAL, F.col("date").isin(self._days(PROVISIONAL))
        )

    def _seen(self, export: DataFrame, moment: datetime) -> DataFrame:
        return self.warehouse.as_restated(landed_before(export, moment))

    def _days(self, status: str) -> set[date]:
        return set(distinct_values(self.day_status.read([status]), "date"))

    def _note(self, status: str, days: Collection[date]) -> None:
        days_df = self.warehouse.spark.createDataFrame(
            pa.table({"date": pa.array(sorted(days), pa.date32())})
        )
        self.day_status.replace_partitions(
            days_df.withColumn("status", F.lit(status)), [status]
        )


def _distinct_dates(
    df: DataFrame, column: str, excluded_days: Collection[date] = ()
) -> set[date]:
    """Return the distinct dates in a `yyyyMMdd` column, filtering out `excluded_days` so the scan can skip their files."""
    filtered = df.filter(
        ~F.col(column).isin([format_shard_name(day) for day in excluded_days])
    )
    return set(map(date.fromisoformat, distinct_values(filtered, column)))
