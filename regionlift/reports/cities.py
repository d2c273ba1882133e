"""Rankings of domestic cities. A place is a (region, city) pair, spelled exactly as in the export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.dates import Period, truncate_date
from regionlift.functions.numbers import format_output, safe_divide
from regionlift.operators.measures import (
    ALL,
    MEASURES,
    RATES,
    aggregate_traffic_measure,
    summarise,
    with_rates,
)
from regionlift.operators.ordering import top_n, top_n_per_group
from regionlift.operators.shares import share_column_name, with_group_totals
from regionlift.operators.territories import PLACE, filter_known_home_cities
from regionlift.runtime import materialize

TABLE_ROWS = 400
# Round rates to this many decimals when ranking, so that floating-point error does not affect the order.
_RATE_DECIMALS = 6


def place_measures(sessions: DataFrame, metrics: Sequence[str] = MEASURES) -> DataFrame:
    """Aggregate the given metrics per place, including its territory."""
    return summarise(filter_known_home_cities(sessions), [*PLACE, "tv_region"], metrics)


def top_places(
    sessions: DataFrame, metric: str = "revenue", limit: int = 10
) -> DataFrame:
    """Return the top places per territory and nationwide, with their share of that scope's total."""
    metrics = list(dict.fromkeys(["sessions", metric]))
    places = materialize(place_measures(sessions, metrics))
    scoped = places.withColumn("scope", F.explode(F.array(F.lit(ALL), "tv_region")))
    with_totals = with_group_totals(scoped, ["scope"], {"scope_total": metric})
    ranked = top_n_per_group(with_totals, ["scope"], _ranking_order(metric), limit)
    share = safe_divide(metric, "scope_total").alias(share_column_name(metric))
    return format_output(ranked, "scope", "position", *PLACE, *metrics, share)


def table(
    sessions: DataFrame,
    sort_by: str = "sessions",
    search: str = "",
    limit: int = TABLE_ROWS,
) -> DataFrame:
    """Return the top places by a measure or rate, among those whose city contains `search` (case-insensitive)."""
    if sort_by not in (*MEASURES, *RATES):
        raise ValueError(
            f"Cannot sort by {sort_by!r}; choose from {', '.join((*MEASURES, *RATES))}."
        )
    matches = (
        sessions.filter(F.lower("city").contains(F.lower(F.lit(search))))
        if search
        else sessions
    )
    ranked = top_n(with_rates(place_measures(matches)), _ranking_order(sort_by), limit)
    return format_output(ranked, *PLACE, "position", "tv_region", *MEASURES, *RATES)


def monthly_place_metrics(sessions: DataFrame) -> DataFrame:
    """Return monthly traffic and sales per place, in the format media agencies request."""
    keys = [truncate_date("month", "dt").alias("month"), *PLACE, "tv_region"]
    return format_output(
        with_rates(
            summarise(
                filter_known_home_cities(sessions),
                keys,
                ["sessions", "transactions", "revenue"],
            ),
            ["aov"],
        )
    )


def top_movers(
    sessions: DataFrame,
    current: Period,
    previous: Period,
    metrics: Sequence[str] = ("sessions", "revenue"),
    limit: int = 20,
) -> DataFrame:
    """Return the places with the largest increases and decreases from `previous` to `current`, per metric."""
    in_current = current.holds("dt")
    in_previous = previous.holds("dt")
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            aggregate_traffic_measure(sessions, name, in_current)
            .cast("decimal(36,2)")
            .alias("current_value"),
            aggregate_traffic_measure(sessions, name, in_previous)
            .cast("decimal(36,2)")
            .alias("previous_value"),
        )
        for name in metrics
    ]
    totals = (
        filter_known_home_cities(sessions)
        .filter(in_current | in_previous)
        .groupBy(*PLACE, "tv_region")
        .agg(F.array(*metric_structs).alias("pairs"))
    )
    delta = F.col("delta")
    changes = (
        totals.select(*PLACE, "tv_region", F.inline("pairs"))
        .withColumn("delta", F.col("current_value") - F.col("previous_value"))
        .filter(delta != 0)
        .withColumn("direction", F.when(delta > 0, "gainer").otherwise("decliner"))
    )
    ranked = top_n_per_group(
        changes, ["metric", "direction"], [F.abs(delta).desc(), *PLACE], limit
    )
    return format_output(
        ranked,
        "metric",
        "direction",
        "position",
        *PLACE,
        "tv_region",
        "current_value",
        "previous_value",
        "delta",
        safe_divide(delta, "previous_value").alias("delta_ratio"),
    )


def _ranking_order(metric: str) -> list[Column | str]:
    sort_key = F.round(metric, _RATE_DECIMALS) if metric in RATES else F.col(metric)
    return [sort_key.desc_nulls_last(), F.desc("sessions"), *PLACE]
