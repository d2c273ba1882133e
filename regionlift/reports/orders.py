"""Order-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import format_output
from regionlift.operators.events import NOT_SET, is_purchase, purchase_amount
from regionlift.operators.measures import ALL
from regionlift.operators.membership import bloom_filter_by_key
from regionlift.operators.sessions import filter_session_events

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _purchases(events: DataFrame) -> DataFrame:
    return filter_session_events(events.filter(is_purchase())).withColumn(
        "amount", purchase_amount()
    )


def prefilter_purchase_sessions(events: DataFrame) -> DataFrame:
    """Bloom-filter events to sessions with a purchase to reduce the rollup input. Some false positives may remain."""
    # Visitor IDs that differ only by a trailing hyphen can produce the same session ID.
    visitor_key = F.rtrim("user_pseudo_id", F.lit("-"))
    return bloom_filter_by_key(events, events.filter(is_purchase()), "dt", visitor_key)


def value_quantiles(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values per territory and channel, and per territory across all channels."""
    orders = (
        _purchases(events)
        .select("dt", "session_id", F.col("amount").cast("double"))
        .dropna(subset="amount")
    )
    purchase_sessions = sessions.filter(F.col("transactions") > 0).select(
        F.col("dt").alias("buying_dt"),
        F.col("session_id").alias("buying_session"),
        "tv_region",
        "channel",
    )
    join_condition = (F.col("dt") == F.col("buying_dt")) & F.col(
        "session_id"
    ).eqNullSafe(F.col("buying_session"))
    scoped = orders.join(purchase_sessions, join_condition).withColumn(
        "channel", F.explode(F.array("channel", F.lit(ALL)))
    )
    summary = scoped.groupBy("tv_region", "channel").agg(
        F.count("*").alias("purchases"),
        F.percentile_approx(
            "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summary.select("tv_region", "channel", "purchases", *quantiles)


def find_duplicate_orders(events: DataFrame) -> DataFrame:
    """Find orders with duplicate purchase events, and the excess revenue the duplicates add to the marts.

    The earliest event is treated as the original, with ties broken by the highest amount.
    """
    purchases_with_id = _purchases(events).filter(
        ~F.col("transaction_id").isin("", NOT_SET)
    )
    amount = F.coalesce("amount", F.lit(0))
    original = F.min(F.struct("dt", "event_timestamp", (-amount).alias("negated")))
    orders = purchases_with_id.groupBy("transaction_id").agg(
        F.count("*").alias("purchases"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.min("dt").alias("first_date"),
        F.max("dt").alias("last_date"),
        F.round(F.sum(amount), 2).alias("counted_revenue"),
        F.round(F.sum(amount) + original["negated"], 2).alias("excess_revenue"),
    )
    return format_output(orders.filter(F.col("purchases") > 1))
