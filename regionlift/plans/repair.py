"""Detect and rebuild date partitions that are out of sync with the export.

Rows that arrive after the refresh window and restatements of older days do not reach the marts
automatically. This job detects them at a fraction of the cost of a backfill: the check skips
sessionization and shuffles only one row per task and day.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.operators.events import event_digest, flatten
from regionlift.operators.marts import build_marts_separately
from regionlift.operators.sessions import filter_session_events
from regionlift.plans.build import build_sessions_from_shards
from regionlift.plans.warehouse import Warehouse
from regionlift.runtime import scratch
from regionlift.sources.export import (
    filter_in_periods,
    filter_on_dates,
    shards_in_period,
)
from regionlift.sources.tables import distinct_values


def find_stale_days(
    warehouse: Warehouse, export: DataFrame, period: Period
) -> list[date]:
    """Return the days in `period` for which any stored table does not match the export's current events.

    Sessions and marts store a digest of their events, so even a change to only a city or source is detected.
    """
    events = filter_session_events(
        flatten(
            filter_in_periods(
                shards_in_period(warehouse.as_restated(export), period), period
            )
        )
    )
    digest_dfs = [
        events.select(F.col("dt").alias("date"), event_digest().alias("digest"))
    ]
    digest_dfs += [
        warehouse.mart(mart).read().select("date", "digest") for mart in warehouse.marts
    ]
    if warehouse.sessions.exists():
        digest_dfs.append(
            warehouse.sessions.read(period.dates()).select(
                F.col("dt").alias("date"), "digest"
            )
        )

    daily_digests = (
        df.filter(period.holds("date"))
        .groupBy("date")
        .agg(F.sum("digest").alias("digest"))
        for df in digest_dfs
    )
    digest_counts = (
        reduce(DataFrame.union, daily_digests).groupBy("date", "digest").count()
    )
    return distinct_values(
        digest_counts.filter(F.col("count") < len(digest_dfs)), "date"
    )


def repair_stale_days(
    warehouse: Warehouse, export: DataFrame, period: Period
) -> list[date]:
    """Rebuild the stale days in `period` to match a backfill of that period, and return them."""
    days = find_stale_days(warehouse, export, period)
    if days:
        with scratch(warehouse.spark, "repair") as stage:
            sessions = stage(
                build_sessions_from_shards(
                    warehouse,
                    filter_on_dates(
                        shards_in_period(warehouse.as_restated(export), period), days
                    ),
                )
            )
            # Visitor summaries have no digest. Write sessions last so a rerun still detects any unfinished days.
            warehouse.write_marts(
                build_marts_separately(sessions, warehouse.maintained_marts()), days
            )
            if warehouse.sessions.exists():
                warehouse.sessions.replace_partitions(sessions, days)
    return days
