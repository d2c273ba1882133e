"""Territory, city and map queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period, get_comparison_period
from regionlift.operators.marts import build_labelled_sessions
from regionlift.operators.territories import PLACE
from regionlift.queries.defaults import REPORTING_PERIOD
from regionlift.reports import cities, maps, orders, territories


def kpi_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute home-market KPIs for all time, `period`, the previous period and the year-ago period."""
    periods = {
        "all": None,
        "current": period,
        "previous": period.previous(),
        "year_ago": period.year_ago(),
    }
    return territories.headline_kpis(
        Dataset(spark, data_dir, warehouse).sessions(territories=False), periods
    )


def territory_league(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
    metric: str = "revenue",
) -> DataFrame:
    """Rank home-market territories by `metric`, with share and per-household index."""
    data = Dataset(spark, data_dir, warehouse, period)
    return territories.rank_territories(
        data.traffic(metric=metric), data.territory_map(), data.households(), metric
    )


def household_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute each metric per thousand TV households, indexed to the national level."""
    data = Dataset(spark, data_dir, warehouse, period)
    return territories.household_index(
        data.sessions(), data.territory_map(), data.households()
    )


def territory_share(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute each territory's monthly share of home-market sessions and revenue."""
    return territories.monthly_share(
        Dataset(spark, data_dir, warehouse, period).traffic()
    )


def territory_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute all metrics and rates per territory."""
    return territories.metrics_table(
        Dataset(spark, data_dir, warehouse, period).sessions()
    )


def geo_drilldown(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Aggregate monthly metrics at global, country, region and city level."""
    return territories.drilldown(
        Dataset(spark, data_dir, warehouse, period).sessions(territories=False)
    )


def approx_order_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per territory and channel."""
    data = Dataset(spark, data_dir, warehouse, period)
    events = data.events()
    sessions = (
        data.sessions()
        if warehouse
        else build_labelled_sessions(
            orders.prefilter_purchase_sessions(events), data.territory_map()
        )
    )
    return orders.value_quantiles(events, sessions)


def top_cities(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
    metric: str = "revenue",
) -> DataFrame:
    """Return the top ten cities by `metric` for each territory and for the home market overall."""
    return cities.top_places(
        Dataset(spark, data_dir, warehouse, period).traffic(metric=metric), metric
    )


def city_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
    sort_by: str = "sessions",
) -> DataFrame:
    """Return the top 400 home-market cities with all metrics and rates."""
    return cities.table(Dataset(spark, data_dir, warehouse, period).sessions(), sort_by)


def city_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
    search: str = "FORD",
    sort_by: str = "aov",
) -> DataFrame:
    """Return home-market cities whose name contains `search`, sorted by a metric or rate."""
    matching_cities = cities.table(
        Dataset(spark, data_dir, warehouse, period).sessions(), sort_by, search
    )
    metric_columns = dict.fromkeys(
        ["sessions", "transactions", "revenue", "aov", sort_by]
    )
    return matching_cities.select(*PLACE, "position", "tv_region", *metric_columns)


def city_movers(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period = REPORTING_PERIOD,
    comparison: str = "previous",
) -> DataFrame:
    """Return the cities with the largest gains and declines against the previous or year-ago period."""
    comparison_period = get_comparison_period(period, comparison)
    return cities.top_movers(
        Dataset(spark, data_dir, warehouse, period, (comparison_period,)).traffic(),
        period,
        comparison_period,
    )


def map_points(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return city bubbles and store markers for the map."""
    data = Dataset(spark, data_dir, warehouse, period)
    return maps.points(data.traffic(), data.territory_map(), data.table("stores"))


def map_bubble_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Cluster neighbouring cities into one map bubble per urban area."""
    data = Dataset(spark, data_dir, warehouse, period)
    return maps.bubbles(data.sessions(territories=False), data.territory_map())


def store_catchment(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Aggregate online traffic and sales for the cities nearest to each store."""
    data = Dataset(spark, data_dir, warehouse, period)
    return maps.catchments(
        data.sessions(territories=False), data.territory_map(), data.table("stores")
    )
