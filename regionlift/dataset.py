"""Access to a directory of input tables and the derived tables used by reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.operators.calendar import span
from regionlift.operators.channels import with_channel
from regionlift.operators.events import flatten
from regionlift.operators.marts import (
    CHANNEL_MART,
    LOCATION_MART,
    Mart,
    build_labelled_sessions,
)
from regionlift.operators.measures import ADDITIVE, daily_totals, summarise
from regionlift.operators.sessions import roll_up
from regionlift.operators.sketches import VISITOR_SUMMARIES
from regionlift.operators.territories import apply_edits, build_map
from regionlift.plans.flight_exchange import FlightStore
from regionlift.plans.warehouse import Warehouse
from regionlift.runtime import stage
from regionlift.sources.export import (
    daily_shards,
    filter_in_periods,
    filter_outside_period,
    open_export,
    open_shards,
)
from regionlift.sources.schemas import INPUT_TABLES
from regionlift.sources.tables import PartitionedTable
from regionlift.sources.upserts import UpsertTable
from regionlift.task_sizes import tune_for_scan


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at `<folder>/<name>.parquet`, each a single file or a directory.

    If `warehouse` is set, marts, sessions and the territory map are read from it, which avoids scanning the
    export. If `period` is set, traffic is read only for that period and any additional periods in `also`.
    """

    spark: SparkSession
    folder: str
    warehouse: str | None = None
    period: Period | None = None
    also: tuple[Period, ...] = ()

    def table(self, name: str) -> DataFrame:
        if name == "web_events":
            return open_export(self.spark, self._path(name))
        df = self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))
        return tune_for_scan(df) if name == "restated_events" else df

    def export(self) -> DataFrame:
        """Return the nested rows from all shards, including intraday shards."""
        df = self.table("web_events")
        return (
            df
            if self.period is None
            else filter_in_periods(df, self.period, *self.also)
        )

    def shards(self, period: Period) -> DataFrame:
        """Return the nested rows from the daily shards in `period`, for jobs that write daily partitions."""
        return open_shards(self.spark, self._path("web_events"), period)

    def events(self) -> DataFrame:
        """Return the flattened events from the daily shards."""
        return flatten(daily_shards(self.export()))

    def history(self) -> Period | None:
        """Return the full date range of the data, ignoring `period`."""
        unfiltered = replace(self, period=None)
        return (
            span(unfiltered.daily_sessions(), "date")
            if self.warehouse
            else span(unfiltered.events(), "dt")
        )

    def with_history(self, daily_df: DataFrame) -> tuple[DataFrame, Period | None]:
        """Return `daily_df` (metrics by `date`) and the `history` range without a second full scan of the export.

        The metrics are materialised first. Only events outside their date range can extend the history, so the
        scan for those events skips all other row groups.
        """
        if self.warehouse:
            return daily_df, self.history()
        daily_df = stage(daily_df, "daily-figures")
        if (covered_period := span(daily_df, "date")) is None:
            return daily_df, self.history()
        outside_events = flatten(
            daily_shards(
                filter_outside_period(self.table("web_events"), covered_period)
            )
        )
        return daily_df, span(
            daily_df.select("date").union(outside_events.select("dt")), "date"
        )

    def sessions(self, territories: bool = True) -> DataFrame:
        """Return sessions with channel and territory. Pass `territories=False` if the territory is not needed."""
        if self.warehouse:
            return self._read(self._stored.sessions)
        return (
            build_labelled_sessions(self.events(), self.territory_map())
            if territories
            else with_channel(roll_up(self.events()))
        )

    def mart(self, mart: Mart) -> DataFrame:
        if self.warehouse:
            return self._read(self._stored.mart(mart)).select(*mart.columns)
        return mart.build(self.sessions())

    def traffic(
        self, mart: Mart = LOCATION_MART, metric: str = "sessions"
    ) -> DataFrame:
        """Return the smallest source with the dimensions of `mart`: the stored mart if available, else sessions.

        Distinct user counts are not additive, so that `metric` always requires sessions.
        """
        if self.warehouse and metric in ADDITIVE:
            return mart.traffic(self._read(self._stored.mart(mart)))
        return self.sessions()

    def daily_totals(self) -> DataFrame:
        """Return the additive measures per date and territory, with revenue unrounded."""
        return daily_totals(self.traffic(), "tv_region")

    def daily_sessions(self, by_channel: bool = False) -> DataFrame:
        """Count sessions per date and territory. With a warehouse, this reads only the small channel mart."""
        dimensions = ["tv_region", "channel"] if by_channel else ["tv_region"]
        return summarise(
            self.traffic(CHANNEL_MART),
            [F.col("dt").alias("date"), *dimensions],
            ["sessions"],
        )

    def visitor_summaries(self) -> DataFrame:
        """Return visitor sketches per date and territory, read from the warehouse if it maintains them."""
        if self.warehouse and VISITOR_SUMMARIES in self._stored.maintained_marts():
            return self._read(self._stored.mart(VISITOR_SUMMARIES))
        return VISITOR_SUMMARIES.build(self.sessions())

    def territory_map(self) -> DataFrame:
        return (
            self._stored.territory_map.read()
            if self.warehouse
            else build_map(self.table("city_territories"))
        )

    def edited_map(self) -> DataFrame:
        return apply_edits(
            build_map(self.table("city_territories")), self.table("map_edits")
        )

    def flights(self) -> DataFrame:
        """Return the flights imported into the warehouse, falling back to the input table."""
        if (
            self.warehouse
            and (store := FlightStore(self.spark, self.warehouse)).revision()
        ):
            return store.flights().drop("file_id")
        return self.table("flights")

    def households(self) -> DataFrame:
        return self.table("tv_households")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def _stored(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    def _read(self, table: PartitionedTable | UpsertTable) -> DataFrame:
        if self.period is None:
            return table.read()
        table.require()
        days = map(date.fromisoformat, table.partitions())
        return table.read(
            day
            for day in days
            if any(day in period for period in (self.period, *self.also))
        )
