"""Apply restatement notices to the warehouse as they arrive, regardless of the restated day's age."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionlift.functions.dates import parse_shard_date
from regionlift.operators.marts import Mart
from regionlift.operators.restatements import latest_notices, replacement_rows
from regionlift.plans.build import build_sessions_from_shards
from regionlift.plans.warehouse import Warehouse
from regionlift.runtime import materialize
from regionlift.sources import schemas
from regionlift.sources.export import daily_shards, filter_on_dates, shards_for_days
from regionlift.sources.tables import distinct_values
from regionlift.streaming.feed import Feed, checkpoint_location

Reader = Callable[[], DataFrame]


def apply_notices(
    feed: Feed, warehouse: Warehouse, read_export: Reader, read_restated: Reader
) -> StreamingQuery:
    """Overwrite each restated shard with its notice's rows, unless a higher notice id has already been applied.

    The rows are persisted in the warehouse for later jobs. Rebuilds the days named in the notices, plus any
    other event dates in those shards' old or new rows. Both readers are called for every micro-batch.
    """

    def process_batch(notices: DataFrame, batch_id: int) -> None:
        applied = applied_notices(warehouse).withColumnRenamed(
            "notice_id", "applied_id"
        )
        # Accept an equal id so that a replayed batch is reprocessed rather than skipped.
        is_current = F.col("notice_id") >= F.coalesce("applied_id", "notice_id")
        current_notices = materialize(
            latest_notices(notices)
            .join(applied, "table_suffix", "left")
            .filter(is_current)
        )
        ids_by_shard = {
            row.table_suffix: row.notice_id for row in current_notices.collect()
        }

        export = daily_shards(read_export())
        restated = read_restated()
        new_rows = replacement_rows(
            restated.filter(F.col("notice_id").isin(list(ids_by_shard.values()))),
            current_notices,
        )
        warehouse.restated_shards.replace_partitions(new_rows, ids_by_shard)
        warehouse.notice_log.replace_partitions(
            current_notices.withColumn("batch", F.lit(batch_id)), [batch_id]
        )

        shard_days = set(map(date.fromisoformat, ids_by_shard))
        applied_rows = restated.join(
            shards_for_days(warehouse.notice_log.read(), shard_days),
            "notice_id",
            "left_semi",
        )
        event_dates = (
            shards_for_days(export, shard_days)
            .select("event_date")
            .union(applied_rows.select("event_date"))
        )
        days = shard_days.union(
            map(date.fromisoformat, distinct_values(event_dates, "event_date"))
        )
        warehouse.replace_days(
            build_sessions_from_shards(
                warehouse, filter_on_dates(warehouse.as_restated(export), days)
            ),
            days,
        )

    notices = feed.read(warehouse.spark, schemas.NOTICES)
    return feed.start(
        notices.writeStream.foreachBatch(process_batch),
        checkpoint_location(warehouse.root, "restatements"),
    )


def applied_notices(warehouse: Warehouse) -> DataFrame:
    """Return the applied notice with the highest id for each shard, even if it left the day empty."""
    return latest_notices(warehouse.notice_log.read_or_empty())


def mart_with_notices(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Read a mart and add the `notice_id` of each day's latest restatement, if any."""
    notices = applied_notices(warehouse).select(
        parse_shard_date("table_suffix").alias("date"), "notice_id"
    )
    return (
        warehouse.mart(mart).read().select(*mart.columns).join(notices, "date", "left")
    )
