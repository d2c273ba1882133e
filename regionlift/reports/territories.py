"""Headline KPIs and comparisons between TV territories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import Period, truncate_date
from regionlift.functions.numbers import format_output, safe_divide
from regionlift.operators.measures import ALL, MEASURES, measures, summarise, with_rates
from regionlift.operators.sessions import LOCATION
from regionlift.operators.shares import share_column_name, with_shares
from regionlift.operators.territories import (
    all_territories_window,
    filter_home_country,
    territories_with_households,
)

_LEVELS = ("world", *LOCATION)


def headline_kpis(
    sessions: DataFrame, periods: Mapping[str, Period | None]
) -> DataFrame:
    """Return the home market's measures and rates for each named period; None means all time."""
    period_labels = [
        F.lit(name) if period is None else F.when(period.holds("dt"), name)
        for name, period in periods.items()
    ]
    tagged = (
        filter_home_country(sessions)
        .withColumn("period", F.explode(F.array(*period_labels)))
        .dropna(subset="period")
    )
    all_periods = sessions.sparkSession.range(1).select(
        F.explode(F.lit(list(periods))).alias("period")
    )
    totals = all_periods.join(summarise(tagged, ["period"]), "period", "left").fillna(0)
    return format_output(with_rates(totals))


def rank_territories(
    sessions: DataFrame,
    territory_map: DataFrame,
    households: DataFrame,
    metric: str = "revenue",
) -> DataFrame:
    """Rank home territories by a measure, adding their share of the total and value per thousand households.

    The index compares a territory's value per household with that of all territories that have a
    household count (100), including those without traffic.
    """
    totals = summarise(filter_home_country(sessions), ["tv_region"], [metric])
    joined = totals.join(
        territories_with_households(territory_map, households), "tv_region", "full"
    )
    national_window = all_territories_window()
    value_with_households = F.when(F.col("households").isNotNull(), F.col(metric))
    national_average = safe_divide(
        F.sum(value_with_households).over(national_window),
        F.sum("households").over(national_window),
    )
    rank_window = national_window.orderBy(F.col(metric).desc_nulls_last(), "tv_region")
    ranked = with_shares(joined, national_window, [metric]).select(
        "tv_region",
        F.row_number().over(rank_window).alias("position"),
        metric,
        share_column_name(metric),
        (1000 * safe_divide(metric, "households")).alias(f"{metric}_per_1k"),
        (100 * safe_divide(safe_divide(metric, "households"), national_average)).alias(
            f"{metric}_index"
        ),
    )
    return format_output(ranked.filter(F.col(metric).isNotNull()))


def household_index(
    sessions: DataFrame, territory_map: DataFrame, households: DataFrame
) -> DataFrame:
    """Return measures per thousand TV households and their index (national = 100) per territory with a household count."""
    territories = territories_with_households(territory_map, households)
    totals = territories.join(summarise(sessions, ["tv_region"]), "tv_region", "left")
    unpivoted = totals.fillna(0).unpivot(
        ["tv_region", "households"], list(MEASURES), "metric", "value"
    )
    metric_window = Window.partitionBy("metric")
    per_household = safe_divide("value", "households")
    national_average = safe_divide(
        F.sum("value").over(metric_window), F.sum("households").over(metric_window)
    )
    return format_output(
        unpivoted,
        "tv_region",
        "metric",
        "households",
        "value",
        (1000 * per_household).alias("per_1k"),
        (100 * safe_divide(per_household, national_average)).alias("household_index"),
    )


def monthly_share(sessions: DataFrame, metric: str = "revenue") -> DataFrame:
    """Return each home territory's monthly share of sessions and of `metric`, and its rank by `metric`."""
    measure_names = list(dict.fromkeys(["sessions", metric]))
    totals = summarise(
        filter_home_country(sessions),
        [truncate_date("month", "dt").alias("month"), "tv_region"],
        measure_names,
    )
    month_window = Window.partitionBy("month")
    rank = F.rank().over(month_window.orderBy(F.desc(metric)))
    return format_output(
        with_shares(totals, month_window, measure_names).withColumn(
            f"{metric}_rank", rank
        )
    )


def metrics_table(sessions: DataFrame) -> DataFrame:
    """Return all measures and rates per territory, including foreign and unmapped traffic."""
    return format_output(with_rates(summarise(sessions, ["tv_region"])))


def drilldown(sessions: DataFrame) -> DataFrame:
    """Roll up monthly measures at world, country, region and city level, counting distinct users at each."""
    monthly = sessions.withColumn("month", truncate_date("month", "dt"))
    grouping_sets = [["month", *LOCATION[:depth]] for depth in range(len(_LEVELS))]
    depth = len(LOCATION) - F.bit_count(F.grouping_id())
    totals = monthly.groupingSets(grouping_sets, "month", *LOCATION).agg(
        F.get(F.lit(list(_LEVELS)), depth).alias("level"), *measures(*MEASURES)
    )
    return format_output(
        totals.fillna(ALL, list(LOCATION)), "month", "level", *LOCATION, *MEASURES
    )
