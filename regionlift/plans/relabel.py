"""Apply territory map changes to all stored history, including days outside the refresh window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.operators.marts import LOCATION_MART
from regionlift.operators.territories import with_territory
from regionlift.plans.build import store_map
from regionlift.plans.warehouse import Warehouse
from regionlift.sources.tables import distinct_values


def relabel_history(warehouse: Warehouse, territory_map: DataFrame) -> list[date]:
    """Store a new territory map, relabel the affected days and return them.

    The export is not read and no session file is rewritten: only sessions that change territory are upserted.
    Each location maps to one territory, so the location mart is relabelled from its own rows. The other marts
    aggregate across locations, so their distinct user counts must be recomputed from the sessions.
    """
    location_table = warehouse.mart(LOCATION_MART)
    days = distinct_values(
        _get_relabelled_rows(location_table.read(), territory_map), "date"
    )
    missing_days = sorted(set(map(str, days)) - set(warehouse.sessions.partitions()))
    if missing_days:
        raise FileNotFoundError(
            f"No sessions are stored for {', '.join(missing_days)}. Build them first."
        )

    store_map(warehouse, territory_map)
    if days:
        stored_map = warehouse.territory_map.read()
        warehouse.sessions.upsert(
            _get_relabelled_rows(warehouse.sessions.read(days), stored_map), days
        )
        # Stale days are detected from the location mart, so write it last. A rerun after an interruption
        # then still finds the unfinished days.
        warehouse.rebuild_marts(
            days,
            [mart for mart in warehouse.maintained_marts() if mart != LOCATION_MART],
        )
        warehouse.write_marts(
            {
                LOCATION_MART: with_territory(
                    location_table.read(days).drop("tv_region"), stored_map
                )
            },
            days,
        )
    return days


def _get_relabelled_rows(df: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Return the rows whose territory changes under `territory_map`, labelled with the new territory."""
    relabelled = with_territory(
        df.withColumnRenamed("tv_region", "old_tv_region"), territory_map
    )
    return relabelled.filter(F.col("tv_region") != F.col("old_tv_region"))
