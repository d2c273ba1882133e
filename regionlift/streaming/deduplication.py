"""Maintain a deduplicated copy of the incoming export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionlift.functions.dates import parse_shard_date
from regionlift.functions.numbers import format_output
from regionlift.operators.day_layout import TASK_COLUMN, count_by_day, plan_day_layout
from regionlift.operators.events import (
    content_fingerprint,
    flatten,
    is_purchase,
    purchase_revenue,
)
from regionlift.sources import schemas
from regionlift.sources.export import daily_shards
from regionlift.sources.tables import AppendTable, PartitionedTable, distinct_values
from regionlift.streaming.feed import Feed, checkpoint_location
from regionlift.streaming.upsert import materialize_batch

# Estimated shuffle bytes per row. These affect only task sizing, not results.
_EVENT_BYTES = 256
_FINGERPRINT_BYTES = 32


@dataclass(frozen=True)
class DeduplicatedExport:
    """Deduplicated events and input row counts, stored under `root`.

    Rows that differ only in `landed_at` are duplicates, no matter how far apart they arrive. This rules out
    a watermark, so duplicates are detected using the stored fingerprints for the same day rather than
    unbounded streaming state.
    """

    spark: SparkSession
    root: str

    @property
    def events(self) -> AppendTable:
        schema = f"{schemas.EXPORT}, fingerprint binary, batch bigint"
        return AppendTable(
            self.spark, f"{self.root}/distinct_events", schema, "event_date", large=True
        )

    @property
    def received(self) -> PartitionedTable:
        schema = "event_date string, rows_in bigint, batch bigint"
        return PartitionedTable(
            self.spark, f"{self.root}/received_rows", schema, "batch"
        )

    def follow(self, feed: Feed) -> StreamingQuery:
        """Start a stream that appends events from the daily shards, skipping those already stored."""
        stream_df = daily_shards(feed.read(self.spark, schemas.EXPORT))
        return feed.start_batches(
            stream_df, self._add, checkpoint_location(self.root, "deduplication")
        )

    def daily_report(self) -> DataFrame:
        """Return daily input row counts, along with the events, purchases and revenue after deduplication."""
        received_by_day = self.received.read_or_empty().groupBy(
            parse_shard_date("event_date").alias("dt")
        )
        deduplicated_totals = (
            flatten(self.events.read_or_empty())
            .groupBy("dt")
            .agg(
                F.count("*").alias("rows_kept"),
                F.count_if(is_purchase()).alias("purchases_kept"),
                purchase_revenue().alias("revenue_kept"),
            )
        )
        return format_output(
            received_by_day.agg(F.sum("rows_in").alias("rows_in")).join(
                deduplicated_totals, "dt"
            )
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_dir = checkpoint_location(self.root, "deduplication")
        counts = materialize_batch(
            self.spark,
            f"{checkpoint_dir}/pending_counts",
            batch_id,
            count_by_day(batch_df),
        )
        self.received.replace_partitions(
            counts.withColumn("batch", F.lit(batch_id)), [batch_id]
        )
        days = distinct_values(self.received.read([batch_id]), "event_date")

        # Compare only against earlier batches, so a replay ignores its own output and stays idempotent.
        existing = self.events.read(days).filter(F.col("batch") < batch_id)
        layout = plan_day_layout(
            self.spark,
            (counts, _EVENT_BYTES),
            (count_by_day(existing), _FINGERPRINT_BYTES),
        )
        # Duplicates share a day and timestamp, so one shuffle both co-locates them and clusters the write by day.
        new_events = _deduplicate_new_events(
            layout.deal(batch_df), layout.deal(existing), TASK_COLUMN
        )
        if layout.left_out:
            # Group before any other shuffle so that map-side aggregation collapses heavily duplicated events.
            remaining_events = _deduplicate_new_events(
                layout.others(batch_df), layout.others(existing)
            )
            new_events = new_events.unionByName(
                remaining_events.hint("rebalance", "event_date")
            )
        self.events.add(new_events, batch_id, already_spread=True)


def _deduplicate_new_events(
    df: DataFrame, existing: DataFrame, *partition_cols: str
) -> DataFrame:
    """Return the earliest-arriving row for each event that is not in `existing`.

    Input that is already partitioned by the helper columns `partition_cols` is not shuffled again.
    """
    events = df.drop(*partition_cols)
    deduplicated = df.groupBy(
        content_fingerprint(events).alias("fingerprint"), *partition_cols
    ).agg(F.min_by(F.struct(*events.columns), "landed_at").alias("copy"))
    # Use a sort-merge join, as the rows are already sorted. A broadcast join would run before the
    # aggregation and compute each fingerprint twice.
    new_events = deduplicated.join(
        existing.hint("merge"), ["fingerprint", *partition_cols], "left_anti"
    )
    return new_events.select("fingerprint", "copy.*")
