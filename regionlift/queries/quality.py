"""Data quality checks for the export, sessions and territory map."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period
from regionlift.models.territory_suggestions import suggest_territories
from regionlift.plans.build import refresh_window
from regionlift.queries.defaults import TODAY
from regionlift.reports import (
    export_quality,
    map_upkeep,
    mart_quality,
    orders,
    session_quality,
    visitors,
)
from regionlift.sources.export import daily_shards


def export_quality_report(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Count rows per shard for each data quality issue that affects sessionisation."""
    return export_quality.count_issues_per_shard(
        Dataset(spark, data_dir, period=period).export()
    )


def export_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates whose daily shard is missing or only provisional."""
    return export_quality.calendar_gaps(Dataset(spark, data_dir).export())


def late_arrival_profile(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Profile event arrival delays in days to help size the refresh window."""
    return export_quality.arrival_delays(
        Dataset(spark, data_dir, period=period).events()
    )


def event_param_profile(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Profile the parameter keys and value fields of each event type."""
    return export_quality.parameter_profile(
        daily_shards(Dataset(spark, data_dir, period=period).export())
    )


def session_filter(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the events, purchases and revenue excluded from the marts because the session ID is missing."""
    return export_quality.sessionless_events(
        Dataset(spark, data_dir, period=period).events()
    )


def repeated_purchases(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Find duplicate orders and the amount by which they overstate revenue in the marts."""
    return orders.find_duplicate_orders(
        Dataset(spark, data_dir, period=period).events()
    )


def restatement_diff(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return location mart rows changed by restatements, flagging whether today's refresh window covers them."""
    data = Dataset(spark, data_dir)
    restated_events = data.table("restated_events")
    notices = data.table("restatement_notices")
    window = refresh_window(today)
    return mart_quality.restatement_changes(
        data.export(), restated_events, notices, data.territory_map(), window.start
    )


def midnight_split_sessions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report visits that span midnight and are split into multiple sessions by the daily grain."""
    return session_quality.midnight_splits(
        Dataset(spark, data_dir, warehouse).sessions(territories=False)
    )


def session_geo_conflicts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report sessions whose events have conflicting locations."""
    data = Dataset(spark, data_dir, period=period)
    return session_quality.location_conflicts(data.events(), data.territory_map())


def heavy_visitors(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Profile bots and shared browsers that could skew a territory's metrics."""
    data = Dataset(spark, data_dir, period=period)
    return visitors.profile_heavy_visitors(data.events(), data.territory_map())


def map_validation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Check each row of the city list for duplicates, conflicts, and household and traffic coverage."""
    data = Dataset(spark, data_dir, warehouse)
    return map_upkeep.validate_city_list(
        data.table("city_territories"),
        data.households(),
        data.sessions(territories=False),
    )


def unmapped_cities(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """List cities missing from the territory map, in descending order of traffic."""
    data = Dataset(spark, data_dir, warehouse, period)
    return map_upkeep.missing_cities(data.sessions(), data.territory_map())


def territory_suggestions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Suggest a territory for each unmapped city based on its visitor overlap with mapped cities."""
    data = Dataset(spark, data_dir, warehouse)
    return suggest_territories(data.sessions(territories=False), data.territory_map())


def map_edit_impact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Measure how much historical traffic the pending map edits would reassign between territories."""
    data = Dataset(spark, data_dir, warehouse)
    return map_upkeep.edit_impact(
        data.sessions(territories=False), data.territory_map(), data.edited_map()
    )
