"""Warehouse build jobs: territory map load, full backfill and refresh of recent days.

Export data arrives late and can be restated, so recent days are never final. Each refresh rebuilds
those partitions in full instead of patching them. Jobs take the date as a parameter and never read the clock.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame

from regionlift.functions.dates import Period
from regionlift.operators.arrivals import REFRESH_DAYS, scheduled_run_time
from regionlift.operators.events import flatten
from regionlift.operators.marts import build_labelled_sessions
from regionlift.plans.warehouse import Warehouse
from regionlift.sources.export import (
    filter_in_periods,
    landed_before,
    shards_in_period,
    shards_for_days,
)

log = logging.getLogger(__name__)

# Default backfill start date.
HISTORY_START = date(2024, 4, 1)


def run(
    warehouse: Warehouse,
    read_shards: Callable[[Period], DataFrame],
    read_map: Callable[[], DataFrame],
    today: date,
    *,
    map_only: bool = False,
    refresh_only: bool = False,
    days: int = REFRESH_DAYS,
    since: date = HISTORY_START,
    keep_sessions: bool = True,
) -> None:
    """Store the map and backfill from `since` through yesterday, or run in map-only or refresh-only mode.

    `map_only` takes precedence over `refresh_only`. Each mode reads only the inputs it needs.
    """
    if map_only:
        store_map(warehouse, read_map())
    elif refresh_only:
        refresh(warehouse, read_shards(refresh_window(today, days)), today, days)
    else:
        backfill_period = Period(since, today - timedelta(days=1))
        shards = read_shards(backfill_period)
        store_map(warehouse, read_map())
        backfill(warehouse, shards, backfill_period, keep_sessions)


def store_map(warehouse: Warehouse, territory_map: DataFrame) -> int:
    """Overwrite the stored map and return its row count. Existing sessions are not relabelled."""
    warehouse.territory_map.replace(territory_map)
    mapping_count = warehouse.territory_map.read().count()
    log.info("Loaded %d city mappings.", mapping_count)
    return mapping_count


def backfill(
    warehouse: Warehouse, export: DataFrame, period: Period, keep_sessions: bool = True
) -> None:
    """Overwrite the marts, and the sessions table if enabled, with data built from the period's shards."""
    log.info("Backfilling %s to %s.", period.start, period.end)
    shards = shards_in_period(warehouse.as_restated(export), period)
    warehouse.replace_all(build_sessions_from_shards(warehouse, shards), keep_sessions)


def refresh_window(today: date, days: int = REFRESH_DAYS) -> Period:
    """Return the period covering `today` and the preceding `days` days."""
    return Period(today - timedelta(days=days), today)


def refresh(
    warehouse: Warehouse, export: DataFrame, today: date, days: int = REFRESH_DAYS
) -> None:
    """Rebuild the refresh window from its shards and clear any partitions dated after it."""
    window = refresh_window(today, days)
    log.info("Refreshing from %s.", window.start)
    days_to_replace = {
        *window.dates(),
        *(day for day in warehouse.stored_days() if day > today),
    }
    shards = shards_in_period(warehouse.as_restated(export), window)
    warehouse.replace_days(
        build_sessions_from_shards(warehouse, filter_in_periods(shards, window)),
        days_to_replace,
    )


def scheduled_refresh(warehouse: Warehouse, export: DataFrame, run_date: date) -> None:
    """Run the daily refresh using only rows that landed by its scheduled time, so retries are idempotent."""
    refresh(warehouse, landed_before(export, scheduled_run_time(run_date)), run_date)


def rebuild_days(
    warehouse: Warehouse, export: DataFrame, days: Collection[date]
) -> None:
    """Rebuild only the given date partitions, such as older ones with late-arriving rows."""
    warehouse.replace_days(
        build_sessions_from_shards(
            warehouse, shards_for_days(warehouse.as_restated(export), days)
        ),
        days,
    )


def build_sessions_from_shards(warehouse: Warehouse, shards: DataFrame) -> DataFrame:
    """Sessionize export rows and label them using the warehouse's territory map."""
    return build_labelled_sessions(flatten(shards), warehouse.territory_map.read())
