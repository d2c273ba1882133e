"""Period-over-period territory, city and channel tables, aggregated from the two marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.functions.numbers import format_output, total
from regionlift.operators.measures import ADDITIVE, ALL
from regionlift.operators.territories import FOREIGN, PLACE, filter_known_home_cities

_LABELS = ("tv_region", *PLACE, "channel")


def gainers_and_decliners(
    location_mart: DataFrame,
    channel_mart: DataFrame,
    current: Period,
    comparisons: Mapping[str, Period],
) -> DataFrame:
    """Rank domestic territories, places and channels by the change in each additive measure.

    Revenue is summed from the rounded values shown in the marts, so that it reconciles with them.
    """

    def build_report(
        name: str, mart: DataFrame, dimensions: Sequence[str]
    ) -> DataFrame:
        metrics = [metric for metric in ADDITIVE if metric in mart.columns]
        entries = [
            _comparison_entry(metric, current, *comparison)
            for comparison in comparisons.items()
            for metric in metrics
        ]
        domestic = mart.filter(F.col("tv_region") != FOREIGN).withColumn(
            "revenue", F.round("exact_revenue", 2)
        )
        aggregated = domestic.groupBy(*dimensions).agg(
            F.array_compact(F.array(*entries)).alias("entries")
        )
        dimension_cols = (
            column if column in dimensions else F.lit(ALL).alias(column)
            for column in _LABELS
        )
        return aggregated.select(
            F.lit(name).alias("report"), *dimension_cols, F.inline("entries")
        )

    reports = [
        build_report("territory", location_mart, ["tv_region"]),
        build_report(
            "city", filter_known_home_cities(location_mart), ["tv_region", *PLACE]
        ),
        build_report("channel", channel_mart, ["tv_region", "channel"]),
    ]
    partition_cols = ["report", "comparison", "metric"]
    delta = F.col("value") - F.col("prior_value")
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(delta.desc()))
    value_cols = "value", "prior_value", delta.alias("delta"), rank.alias("gain_rank")
    return format_output(
        reduce(DataFrame.unionByName, reports), *partition_cols, *_LABELS, *value_cols
    )


def _comparison_entry(
    metric: str, current: Period, comparison: str, prior: Period
) -> Column:
    """Build a struct of a group's totals in both periods, or null if it has no rows in either."""

    def sum_over_period(period: Period) -> Column:
        return total(F.when(period.holds("date"), F.col(metric))).cast("decimal(36,2)")

    totals = sum_over_period(current).alias("value"), sum_over_period(prior).alias(
        "prior_value"
    )
    entry = F.struct(
        F.lit(comparison).alias("comparison"), F.lit(metric).alias("metric"), *totals
    )
    return F.when(F.bool_or(current.holds("date") | prior.holds("date")), entry)
