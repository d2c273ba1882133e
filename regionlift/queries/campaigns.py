"""Campaign flight evaluation and planning queries. Here, `period` selects the flights that overlap it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period
from regionlift.models import decay, propensity
from regionlift.models.synthetic_control import fit_control_weights
from regionlift.operators import sketches
from regionlift.operators.flights import get_required_period, flights_overlapping
from regionlift.operators.segments import daily_segment_sessions
from regionlift.reports import campaigns, planning, significance, spend, visitors
from regionlift.runtime import stage


def flight_validation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Check flights for invalid dates or arms, unknown territories, and controls contaminated by another flight."""
    data = Dataset(spark, data_dir, warehouse)
    return campaigns.validate_flights(data.flights(), data.territory_map())


def campaign_uplift(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute test-versus-control uplift and incremental volume per flight and metric."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return campaigns.uplift(data.daily_totals(), flights)


def campaign_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return daily test and control time series around each flight, indexed to their own baselines."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return campaigns.indexed_series(data.daily_totals(), flights)


def campaign_carryover(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute carryover uplift over the one, two and four weeks after each flight."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    daily_totals, history = data.with_history(data.daily_totals())
    return campaigns.carryover(daily_totals, flights, history)


def campaign_channel_uplift(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Break down each flight's incremental sessions by channel."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return campaigns.uplift_by_channel(data.daily_sessions(by_channel=True), flights)


def campaign_segment_uplift(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute each flight's session uplift by daypart, device and visitor type (new or returning)."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir))
    return campaigns.uplift_by_segment(
        daily_segment_sessions(data.events(), data.territory_map()), flights
    )


def campaign_territory_uplift(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute each flight's uplift by test territory, including uplift per thousand households."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return campaigns.uplift_by_territory(
        data.daily_sessions(), flights, data.households()
    )


def campaign_return_on_spend(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute incremental sessions and revenue per pound of airtime spend, by flight and test territory."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return spend.return_on_spend(
        data.daily_totals(), flights, data.table("flight_spend")
    )


def campaign_new_user_value(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare retention and spend of visitors acquired during each flight against control and baseline."""
    data = Dataset(spark, data_dir, warehouse)
    return campaigns.new_visitor_value(data.sessions(), data.flights())


def campaign_placebo_test(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Run a permutation test of each flight's uplift against all other splits of its territories."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return significance.placebo_test(data.daily_sessions(), flights)


def campaign_uplift_interval(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Estimate a 95% confidence interval for each flight's session uplift, accounting for returning visitors."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return significance.uplift_interval(data.sessions(), flights)


def campaign_backtest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backtest each flight's arms on pre-flight weeks to estimate noise and the minimum detectable uplift."""
    data = Dataset(spark, data_dir, warehouse)
    daily_sessions, history = data.with_history(data.daily_sessions())
    return significance.backtest(daily_sessions, data.flights(), history)


def campaign_robot_check(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each flight's session uplift with and without bots and other heavy visitors."""
    data = Dataset(spark, data_dir, warehouse)
    return significance.uplift_excluding_visitors(
        data.sessions(), data.flights(), visitors.find_heavy_visitors(data.events())
    )


def campaign_predicted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's uplift in predicted orders, a proxy for territories where actual orders are too sparse."""
    data = Dataset(spark, data_dir)
    features = stage(
        propensity.session_features(data.events(), data.territory_map()).drop(
            "session_id"
        ),
        "features",
    )
    daily_arm_traffic = campaigns.arm_traffic(
        propensity.predict_daily_orders(features), data.flights()
    )
    return campaigns.compare_arms(daily_arm_traffic, figure="predicted_orders")


def approx_flight_reach(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Estimate distinct visitors in each flight's test arm, control arm and their intersection."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return sketches.estimate_flight_reach(data.visitor_summaries(), flights)


def synthetic_control(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Estimate each flight's incremental sessions against a synthetic control fitted to its test arm."""
    data, flights = _load_flight_inputs(period, Dataset(spark, data_dir, warehouse))
    return fit_control_weights(data.daily_sessions(), flights)


def carryover_decay_fit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit the on-air uplift and its decay rate, pooled across all flights."""
    data = Dataset(spark, data_dir, warehouse)
    daily_sessions, history = data.with_history(data.daily_sessions())
    return decay.fit_decay(
        daily_sessions, data.territory_map(), data.flights(), history
    )


def control_matching(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank each flight's candidate control territories by how closely they tracked its test arm."""
    data = Dataset(spark, data_dir, warehouse)
    return planning.control_candidates(
        data.daily_sessions(), data.territory_map(), data.flights()
    )


def flight_arm_design(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank all three-territory test arms by the stability of their traffic share."""
    data = Dataset(spark, data_dir, warehouse)
    return planning.rank_arms_by_stability(data.daily_sessions(), data.territory_map())


def _load_flight_inputs(
    period: Period | None, data: Dataset
) -> tuple[Dataset, DataFrame]:
    """Return the dataset and the flights that overlap `period`, or both unfiltered if it is None.

    The dataset is restricted to the dates spanning those flights' baseline, on-air and carryover windows.
    """
    if period is None:
        return data, data.flights()
    flights = flights_overlapping(data.flights(), period)
    return (
        replace(
            data,
            period=get_required_period(flights, max(campaigns.CARRYOVER_DAYS))
            or period,
        ),
        flights,
    )
