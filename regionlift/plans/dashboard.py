"""Publish the data for the dashboard's seven tabs as one consistent release.

Each release is written to a new folder, with the manifest after the views. Readers use the latest
manifest, so they never see a partial release or views from different runs. Old releases remain readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period, get_comparison_period
from regionlift.operators.flights import get_required_period, flights_overlapping
from regionlift.operators.measures import (
    ADDITIVE,
    ALL,
    MEASURES,
    to_session_columns,
    daily_totals,
)
from regionlift.operators.sessions import LOCATION, SESSION_FIGURES
from regionlift.reports import campaigns, channels, cities, maps, territories, trends
from regionlift.runtime import Stager, scratch, run_concurrently
from regionlift.sources import folders
from regionlift.sources.csv_files import write_csv
from regionlift.sources.tables import Table

# A view's metric (`(all)` if it includes every applicable metric) and the function that computes the view.
View = tuple[str, Callable[[], DataFrame]]

_MANIFEST = """
    tab string, view string, period_start date, period_end date, metric string, comparison string, n_rows bigint
"""


@dataclass(frozen=True)
class DashboardSelection:
    """The period, metric and comparison selected in the dashboard filters."""

    period: Period
    metric: str = "revenue"
    comparison: str = "previous"

    def __post_init__(self) -> None:
        if self.metric not in MEASURES:
            raise ValueError(
                f"Unknown metric {self.metric!r}; choose from {', '.join(MEASURES)}."
            )
        get_comparison_period(self.period, self.comparison)

    @property
    def earlier(self) -> Period:
        return get_comparison_period(self.period, self.comparison)


def build_tab_views(
    dataset: Dataset, selection: DashboardSelection, stage: Stager
) -> dict[str, dict[str, View]]:
    """Build the view definitions for each tab.

    Only the selected period, its comparison period and the days around its flights are read.
    Views that count distinct users read the sessions. All others share one table of daily totals.
    """
    period = selection.period
    comparison_period = selection.earlier
    metric = selection.metric
    territory_map = dataset.territory_map()
    households = dataset.households()
    stores = dataset.table("stores")
    # Overlapping flights are evaluated on their own baseline and carryover windows, even outside the period.
    flights = flights_overlapping(dataset.flights(), period)
    flight_analysis_period = (
        get_required_period(flights, max(campaigns.CARRYOVER_DAYS)) or period
    )

    dimensions = (*LOCATION, "tv_region", "channel")
    sessions = replace(
        dataset, period=period, also=(comparison_period, flight_analysis_period)
    ).sessions()
    if not dataset.warehouse:
        sessions = stage(
            sessions.select("dt", "user_pseudo_id", *dimensions, *SESSION_FIGURES)
        )
    totals = to_session_columns(stage(daily_totals(sessions, *dimensions)))
    territory_daily = daily_totals(totals, "tv_region")

    in_period = period.holds("dt")
    in_either_period = period.holds("dt") | comparison_period.holds("dt")
    current_sessions = sessions.filter(in_period)
    periods = {"current": period, selection.comparison: comparison_period}
    both_periods_df = (totals if metric in ADDITIVE else sessions).filter(
        in_either_period
    )
    current_df = both_periods_df.filter(in_period)
    # Uplift requires a measure that is additive across days.
    uplift_metric = metric if metric in ADDITIVE else "sessions"
    return {
        "overview": {
            "kpis": (
                ALL,
                lambda: territories.headline_kpis(
                    sessions.filter(in_either_period), periods
                ),
            ),
            "league": (
                metric,
                lambda: territories.rank_territories(
                    current_df, territory_map, households, metric
                ),
            ),
            "monthly_share": (
                metric,
                lambda: territories.monthly_share(current_df, metric),
            ),
            "top_cities": (metric, lambda: cities.top_places(current_df, metric)),
        },
        "trends": {
            "by_territory": (ALL, lambda: trends.by_territory(current_sessions)),
            "by_nation": (ALL, lambda: trends.by_nation(current_sessions)),
            "comparison": (
                metric,
                lambda: trends.compared_series(
                    both_periods_df, period, comparison_period, metric
                ),
            ),
            "on_air": (
                metric,
                lambda: trends.with_flights(current_df, flights, [metric]),
            ),
        },
        "tv_regions": {
            "metrics": (ALL, lambda: territories.metrics_table(current_sessions)),
            "household_index": (
                ALL,
                lambda: territories.household_index(
                    current_sessions, territory_map, households
                ),
            ),
        },
        "cities": {
            "table": (metric, lambda: cities.table(current_sessions, metric)),
            "movers": (
                metric,
                lambda: cities.top_movers(
                    both_periods_df, period, comparison_period, [metric]
                ),
            ),
        },
        "map": {
            "points": (
                metric,
                lambda: maps.points(current_df, territory_map, stores, [metric]),
            )
        },
        "channel_mix": {
            "weekly": (metric, lambda: channels.weekly_mix(current_df, [metric])),
            "halo": (
                "sessions",
                lambda: channels.weekly_halo_index(
                    totals.filter(in_either_period), comparison_period, period
                ),
            ),
        },
        "campaign_impact": {
            "uplift": (ALL, lambda: campaigns.uplift(territory_daily, flights)),
            "indexed_series": (
                uplift_metric,
                lambda: campaigns.indexed_series(
                    territory_daily, flights, [uplift_metric]
                ),
            ),
            "carryover": (
                uplift_metric,
                lambda: campaigns.carryover(
                    territory_daily, flights, dataset.history(), [uplift_metric]
                ),
            ),
        },
    }


@dataclass(frozen=True)
class Release:
    """A published set of views, each stored at `<path>/<tab>/<view>`."""

    spark: SparkSession
    path: str

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Release | None:
        """Return the latest complete release in `folder`, or None if there is none."""
        names = sorted(folders.list_children(spark, folder), reverse=True)
        releases = (cls(spark, f"{folder}/{name}") for name in names)
        return next(
            (release for release in releases if folders.exists(spark, release.seal)),
            None,
        )

    @property
    def seal(self) -> str:
        return f"{self.path}/_COMPLETE"

    @property
    def manifest(self) -> Table:
        return Table(self.spark, f"{self.path}/manifest", _MANIFEST)

    def view(self, tab: str, view: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{tab}/{view}")


def publish(
    dataset: Dataset, selection: DashboardSelection, folder: str, with_csv: bool = False
) -> Release:
    """Write every view as Parquet, and optionally as CSV, to a new release in `folder`.

    All views read the session files listed at the start. If a concurrent refresh replaces any of them,
    the release fails without a `_COMPLETE` marker instead of mixing two snapshots.
    """
    spark = dataset.spark
    release = Release(
        spark,
        f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}",
    )

    def write_view(entry: tuple[str, str, View]) -> dict:
        tab, view, (metric, compute) = entry
        df = compute()
        path = f"{release.path}/{tab}/{view}"
        df.hint("rebalance").write.parquet(path)
        written_df = spark.read.schema(df.schema).parquet(path)
        if with_csv:
            write_csv(written_df, f"{release.path}/csv/{tab}", view)
        return {
            "tab": tab,
            "view": view,
            "period_start": selection.period.start,
            "period_end": selection.period.end,
            "metric": metric,
            "comparison": selection.comparison,
            "n_rows": written_df.count(),
        }

    with scratch(spark, "dashboard-input") as stage:
        tab_views = build_tab_views(dataset, selection, stage)
        manifest_rows = run_concurrently(
            spark,
            write_view,
            [
                (tab, *view)
                for tab, views in tab_views.items()
                for view in views.items()
            ],
        )
    release.manifest.replace(
        spark.createDataFrame(pa.Table.from_pylist(manifest_rows)).coalesce(1)
    )
    folders.touch(spark, release.seal)
    return release
