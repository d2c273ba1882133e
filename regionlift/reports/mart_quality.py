"""Mart audits: reconciliation between the marts, and the impact of restatements."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import AMOUNT_TYPE, format_output
from regionlift.operators.events import flatten
from regionlift.operators.marts import LOCATION_MART, build_labelled_sessions
from regionlift.operators.measures import MEASURES, aggregate_measure
from regionlift.operators.restatements import (
    announced_shards,
    replacement_rows,
    restated_export,
)
from regionlift.sources.export import daily_shards
from regionlift.sources.tables import distinct_values

_RECONCILED_MEASURES = ("sessions", "engaged_sessions", "transactions")


def reconcile(
    location_mart: DataFrame, channel_mart: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compare both marts' totals per date and territory, adding an `agree` flag and the distinct user count.

    Revenue and users may differ, because revenue is rounded per mart row and a user can count in several rows.
    """
    keys = ["date", "tv_region"]

    def aggregate_mart(mart: DataFrame, prefix: str) -> DataFrame:
        with_decimal_revenue = mart.withColumn(
            "revenue", F.col("revenue").cast(AMOUNT_TYPE)
        )
        sums = (
            F.sum(name).alias(f"{prefix}_{name}")
            for name in (*_RECONCILED_MEASURES, "revenue", "users")
        )
        return with_decimal_revenue.groupBy(*keys).agg(*sums)

    user_counts = sessions.groupBy(F.col("dt").alias("date"), "tv_region").agg(
        aggregate_measure("users").alias("true_users")
    )
    joined = (
        aggregate_mart(location_mart, "geo")
        .join(aggregate_mart(channel_mart, "channel"), keys, "full")
        .join(user_counts, keys, "left")
    )
    totals_match = reduce(
        and_,
        (
            F.col(f"geo_{name}").eqNullSafe(F.col(f"channel_{name}"))
            for name in _RECONCILED_MEASURES
        ),
    )
    metrics = ("sessions", "transactions", "revenue", "users")
    metric_cols = (f"{mart}_{name}" for name in metrics for mart in ("geo", "channel"))
    return format_output(
        joined.fillna(0, ["true_users"]),
        *keys,
        *metric_cols,
        "true_users",
        totals_match.alias("agree"),
    )


def restatement_changes(
    export: DataFrame,
    restated: DataFrame,
    notices: DataFrame,
    territory_map: DataFrame,
    window_start: date,
) -> DataFrame:
    """Return the location mart rows that restatements add, remove or change.

    The old and new marts are built only for dates with superseded or replacement rows. `in_window`
    indicates whether a refresh starting at `window_start` would include the change.
    """
    superseded = export.filter(F.col("table_suffix").isin(announced_shards(notices)))
    affected_dates = distinct_values(
        superseded.unionByName(replacement_rows(restated, notices)), "event_date"
    )
    keys = ["date", *LOCATION_MART.labels]

    def build_mart(source: DataFrame, version: str) -> DataFrame:
        events = flatten(
            daily_shards(source).filter(F.col("event_date").isin(affected_dates))
        )
        return LOCATION_MART.build(
            build_labelled_sessions(events, territory_map)
        ).select(*keys, F.struct(*MEASURES).alias(version))

    old, new = F.col("old"), F.col("new")
    joined = build_mart(export, "old").join(
        build_mart(restated_export(export, restated, notices), "new"), keys, "full"
    )
    metrics = ("sessions", "transactions", "revenue")
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        *(
            F.col(version)[name].alias(f"{version}_{name}")
            for name in metrics
            for version in ("old", "new")
        ),
        (F.col("date") >= window_start).alias("in_window"),
    )
