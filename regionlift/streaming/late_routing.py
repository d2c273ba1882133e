"""Route events that arrive too late for any scheduled refresh to a separate table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionlift.functions.dates import parse_shard_date
from regionlift.functions.numbers import format_output
from regionlift.operators.arrivals import REFRESH_DAYS, is_late
from regionlift.operators.events import flatten, purchase_revenue
from regionlift.sources import schemas
from regionlift.sources.export import daily_shards
from regionlift.sources.tables import Table, distinct_values
from regionlift.streaming.feed import Feed, checkpoint_location


@dataclass(frozen=True)
class RoutedExport:
    """On-time and late event tables under `root`, each partitioned by day.

    Lateness depends only on the row itself, so the stream is stateless. Each batch is read once and written
    in a single job to its own subpartitions, so a replay cannot create duplicates.
    """

    spark: SparkSession
    root: str
    refresh_days: int = REFRESH_DAYS

    @property
    def on_time(self) -> Table:
        return Table(self.spark, f"{self._folder}/route=on_time", schemas.EXPORT)

    @property
    def late(self) -> Table:
        return Table(self.spark, f"{self._folder}/route=late", schemas.EXPORT)

    @property
    def _folder(self) -> str:
        return f"{self.root}/routed_events"

    def follow(self, feed: Feed) -> StreamingQuery:
        """Start a stream that routes each event from the daily shards to the on-time or late table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            route = F.when(
                is_late(parse_shard_date("event_date"), self.refresh_days), "late"
            ).otherwise("on_time")
            routed = batch_df.withColumns({"route": route, "batch": F.lit(batch_id)})
            writer = routed.hint("rebalance", "route", "event_date").write.partitionBy(
                "route", "event_date", "batch"
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._folder)

        events = daily_shards(feed.read(self.spark, schemas.EXPORT))
        return feed.start(
            events.writeStream.foreachBatch(process_batch),
            checkpoint_location(self.root, "late_routing"),
        )

    def daily_report(self) -> DataFrame:
        """Return daily on-time and late row counts, and whether the late rows would change the marts."""
        on_time = (
            flatten(self.on_time.read_or_empty())
            .groupBy("dt")
            .agg(F.count("*").alias("on_time_rows"))
        )
        late = (
            flatten(self.late.read_or_empty())
            .groupBy("dt")
            .agg(
                F.count("*").alias("late_rows"),
                purchase_revenue().alias("late_revenue"),
                F.max("landed_at").alias("last_late_at"),
                (F.count("sid") > 0).alias("needs_rebuild"),
            )
        )
        report = on_time.join(late, "dt", "full")
        return format_output(
            report.fillna(0, ["on_time_rows", "late_rows", "late_revenue"]).fillna(
                {"needs_rebuild": False}
            )
        )

    def days_to_rebuild(self, landed_since: datetime | None = None) -> list[date]:
        """Return the days with late session events, optionally counting only arrivals at or after `landed_since`."""
        events = flatten(self.late.read_or_empty()).dropna(subset="sid")
        if landed_since is not None:
            events = events.filter(F.col("landed_at") >= landed_since)
        return distinct_values(events, "dt")
