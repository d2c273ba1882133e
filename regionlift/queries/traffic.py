"""Traffic trend, channel and visitor queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regionlift.dataset import Dataset
from regionlift.functions.dates import (
    GRAINS,
    Period,
    get_comparison_period,
    get_comparison_periods,
)
from regionlift.models import attribution, forecast, propensity
from regionlift.operators.marts import CHANNEL_MART
from regionlift.operators.sessions import SESSION_KEY
from regionlift.queries.defaults import FORECAST_START, HALO_BASELINE, REPORTING_PERIOD
from regionlift.reports import anomalies, channels, funnel, trends, visitors


def trend_by_territory(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return daily, weekly and monthly time series of every metric per territory."""
    return trends.by_territory(Dataset(spark, data_dir, warehouse, period).sessions())


def trend_by_nation(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return daily, weekly and monthly time series of every metric and rate per home nation."""
    return trends.by_nation(
        Dataset(spark, data_dir, warehouse, period).sessions(territories=False)
    )


def trend_yoy(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each territory's sessions and revenue year on year."""
    return trends.year_on_year(Dataset(spark, data_dir, warehouse).traffic())


def trend_pop(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compare each day of `period` with the matching day of the previous period, including running totals."""
    return trends.period_on_period(
        Dataset(spark, data_dir, warehouse, period, (period.previous(),)).traffic(),
        period,
    )


def trend_comparison(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period = REPORTING_PERIOD,
    metric: str = "users",
    comparison: str = "year_ago",
) -> DataFrame:
    """Return `metric` by day, week and month, with growth over the comparison period. Supports distinct users."""
    comparison_period = get_comparison_period(period, comparison)
    traffic = Dataset(spark, data_dir, warehouse, period, (comparison_period,)).traffic(
        metric=metric
    )
    return trends.compared_series(traffic, period, comparison_period, metric)


def trend_explorer(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period = REPORTING_PERIOD,
    comparison: str | None = None,
    dimension: str | None = None,
    grain: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Compare any metric or rate with an earlier period by day, week or month, per territory or nation.

    If `comparison`, `dimension`, `grain` or `metric` is None, all of its supported values are included.
    """
    comparison_periods = get_comparison_periods(period, comparison)
    metrics = [metric] if metric else trends.METRICS
    data = Dataset(
        spark, data_dir, warehouse, period, tuple(comparison_periods.values())
    )
    traffic = data.sessions() if "users" in metrics else data.traffic()
    dimensions = [dimension] if dimension else trends.DIMENSIONS
    return trends.compare_metrics_by_dimension(
        traffic,
        period,
        comparison_periods,
        dimensions,
        [grain] if grain else GRAINS,
        metrics,
    )


def territory_funnel(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute each territory's funnel drop-off from item view to purchase, split by on-air status."""
    data = Dataset(spark, data_dir, period=period)
    return funnel.by_territory(data.events(), data.territory_map(), data.flights())


def flight_overlay(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return each territory's daily metrics with an on-air flag."""
    data = Dataset(spark, data_dir, warehouse, period)
    return trends.with_flights(data.traffic(), data.flights())


def territory_anomaly_days(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Flag days on which a territory's traffic is anomalous for that day of the week."""
    data = Dataset(spark, data_dir, warehouse)
    daily_sessions, history = data.with_history(data.daily_sessions())
    return anomalies.detect_anomalous_days(
        daily_sessions, data.territory_map(), data.flights(), history
    )


def territory_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast each territory's sessions four weeks ahead, alongside actuals and a naive mean baseline."""
    data = Dataset(spark, data_dir, warehouse)
    return forecast.weekly_forecast(
        data.daily_sessions(), data.territory_map(), data.flights(), start
    )


def channel_mix_weekly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Break down each territory's weekly sessions and revenue by channel."""
    return channels.weekly_mix(
        Dataset(spark, data_dir, warehouse, period).traffic(CHANNEL_MART)
    )


def halo_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    baseline: Period = HALO_BASELINE,
) -> DataFrame:
    """Weekly Direct and Organic Search sessions per territory, indexed to a baseline."""
    return channels.weekly_halo_index(
        Dataset(spark, data_dir, warehouse).traffic(CHANNEL_MART), baseline
    )


def source_medium_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """List the raw source and medium tags that map to each channel."""
    return channels.tag_audit(
        Dataset(spark, data_dir, warehouse, period).sessions(territories=False)
    )


def rulebook_reclassification(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compare the default channel classification with one from a custom rule table."""
    data = Dataset(spark, data_dir, warehouse, period)
    return channels.reclassification(
        data.sessions(territories=False), data.table("channel_rulebook")
    )


def channel_removal_effects(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Attribute purchases to channels using removal effects across each visitor's full session path."""
    return attribution.removal_effects(
        Dataset(spark, data_dir, warehouse, period).sessions(territories=False)
    )


def period_users(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Count exact distinct visitors per quarter and report the overcount from summing daily users."""
    return visitors.count_quarterly_visitors(
        Dataset(spark, data_dir, warehouse, period).sessions()
    )


def rolling_users(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return exact daily, 7-day and 28-day active visitor counts per territory."""
    return visitors.count_rolling_visitors(
        Dataset(spark, data_dir, warehouse).sessions()
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, start: date = REPORTING_PERIOD.start
) -> DataFrame:
    """Score the purchase probability of sessions from `start` onwards with a model trained on earlier sessions."""

    def build_features(period: Period) -> DataFrame:
        data = Dataset(spark, data_dir, period=period)
        return propensity.session_features(data.events(), data.territory_map())

    model = propensity.PropensityModel.fit(build_features(Period.before(start)))
    return model.score(build_features(Period.since(start))).select(
        *SESSION_KEY, "bought", "score"
    )
