"""Live hourly traffic metrics per territory, computed from the provisional intraday feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionlift.functions.dates import to_utc_date
from regionlift.operators.events import (
    flatten,
    is_event_named,
    is_purchase,
    purchase_revenue,
)
from regionlift.operators.flights import with_on_air
from regionlift.operators.territories import with_territory
from regionlift.sources import schemas
from regionlift.sources.export import is_intraday
from regionlift.sources.tables import PartitionedTable
from regionlift.streaming.feed import Feed, checkpoint_location
from regionlift.streaming.upsert import upsert

_KEY = ["hour_start", "tv_region"]
_FIGURES = ["n_events", "session_starts", "purchases", "revenue"]
_SCHEMA = """
    date date, hour_start timestamp, tv_region string,
    n_events bigint, session_starts bigint, purchases bigint, revenue double
"""


@dataclass(frozen=True)
class HourlyResponse:
    """Metrics per UTC hour and territory, stored under `root`. Each event's own location determines its territory."""

    spark: SparkSession
    root: str
    partitions: int = 4

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/hourly_response", _SCHEMA, "date", tuple(_KEY)
        )

    def follow(self, feed: Feed, territory_map: DataFrame) -> StreamingQuery:
        """Start a stateful aggregation that upserts the hours changed by each micro-batch.

        The state holds one row per hour and territory regardless of traffic, so no watermark is used and
        late rows are never dropped. Every batch writes one file per state partition, so the stream runs
        in a separate Spark session with few shuffle partitions. Increase `partitions` if the territory
        map is too large to broadcast, as the events are then shuffled too.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", self.partitions)
        events = flatten(
            feed.read(session, schemas.EXPORT).filter(is_intraday())
        ).dropna(subset="event_timestamp")
        hour_window = F.window(F.timestamp_micros("event_timestamp"), "1 hour").alias(
            "hour"
        )
        metrics = (
            with_territory(events, territory_map)
            .groupBy(hour_window, "tv_region")
            .agg(
                F.count("*").alias("n_events"),
                F.count_if(is_event_named("session_start")).alias("session_starts"),
                F.count_if(is_purchase()).alias("purchases"),
                purchase_revenue().cast("double").alias("revenue"),
            )
        )
        start = F.col("hour.start")
        output_df = metrics.select(
            to_utc_date(start).alias("date"),
            start.alias("hour_start"),
            "tv_region",
            *_FIGURES,
        )
        checkpoint_dir = checkpoint_location(self.root, "intraday")

        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, _KEY, "left_anti").unionByName(updates)

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            upsert(self.table, updates, merge_updates, checkpoint_dir, batch_id)

        return feed.start(
            output_df.writeStream.outputMode("update").foreachBatch(process_batch),
            checkpoint_dir,
        )

    def view(self, flights: DataFrame) -> DataFrame:
        """Return the stored hourly metrics with an `on_air` flag based on the current flight bookings."""
        return with_on_air(self.table.read_or_empty(), flights).select(
            *_KEY, *_FIGURES, "on_air"
        )
