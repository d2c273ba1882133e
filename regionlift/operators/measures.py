"""Session measure and rate definitions shared by marts and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import safe_divide, rounded_total, total
from regionlift.functions.reuse import built_once

# Label for a rollup row that aggregates over all values of a column.
ALL = "(all)"

# Each measure's aggregate function and source column. Sessions are unique and have an ID if and only if they have
# a visitor, so no distinct count is needed. `new_users` counts sessions with a first visit, not distinct users.
_DEFINITIONS = {
    "sessions": (F.count, "user_pseudo_id"),
    "users": (F.count_distinct, "user_pseudo_id"),
    "new_users": (total, "is_new_user"),
    "engaged_sessions": (total, "engaged"),
    "transactions": (total, "transactions"),
    "revenue": (rounded_total, "revenue"),
}
MEASURES = tuple(_DEFINITIONS)
# `users` is non-additive: summing it across days, cities or channels would double-count returning visitors.
ADDITIVE = tuple(name for name in MEASURES if name != "users")

RATES = {
    "engagement_rate": ("engaged_sessions", "sessions"),
    "conversion_rate": ("transactions", "sessions"),
    "revenue_per_session": ("revenue", "sessions"),
    "aov": ("revenue", "transactions"),
}


def aggregate_measure(name: str, condition: Column | None = None) -> Column:
    """Return the aggregate expression for a measure over sessions, optionally filtered by `condition`."""
    if name not in _DEFINITIONS:
        raise ValueError(
            f"Unknown measure {name!r}; choose from {', '.join(MEASURES)}."
        )
    agg_func, source_col = _DEFINITIONS[name]
    return agg_func(
        F.col(source_col) if condition is None else F.when(condition, F.col(source_col))
    )


@built_once
def measures(*names: str) -> tuple[Column, ...]:
    return tuple(aggregate_measure(name).alias(name) for name in names)


def aggregate_traffic_measure(
    traffic: DataFrame, name: str, condition: Column | None = None
) -> Column:
    """Like `aggregate_measure`, but `traffic` may hold sessions or pre-aggregated rows with a `sessions` count."""
    return (
        sum_additive_measure(name, condition)
        if name == "sessions" and name in traffic.columns
        else aggregate_measure(name, condition)
    )


def summarise(
    traffic: DataFrame,
    group_by: Sequence[Column | str],
    names: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate the named measures, returning one row per group with at least one session."""
    return traffic.groupBy(*group_by).agg(
        *(aggregate_traffic_measure(traffic, name).alias(name) for name in names)
    )


def with_rates(totals: DataFrame, names: Sequence[str] = tuple(RATES)) -> DataFrame:
    """Add rate columns to aggregated measures. Rates are computed from totals, never by averaging other rates."""
    return totals.withColumns({name: safe_divide(*RATES[name]) for name in names})


def daily_totals(sessions: DataFrame, *labels: str) -> DataFrame:
    """Aggregate the additive measures by `date` and `labels`, leaving revenue unrounded.

    Grouped by territory, the row count is at most days times territories regardless of traffic volume, so
    reports run their date spines, windows and flight range joins on this instead of on sessions.
    """
    counts = (
        aggregate_traffic_measure(sessions, name).alias(name)
        for name in ADDITIVE
        if name != "revenue"
    )
    return sessions.groupBy(F.col("dt").alias("date"), *labels).agg(
        *counts, total("revenue").alias("revenue")
    )


def to_session_columns(totals: DataFrame) -> DataFrame:
    """Rename `daily_totals` columns to match the session schema, for reports that need only additive measures."""
    return totals.withColumnsRenamed(
        {"date": "dt", "new_users": "is_new_user", "engaged_sessions": "engaged"}
    )


def sum_additive_measure(name: str, condition: Column | None = None) -> Column:
    """Sum an additive measure over `daily_totals` rows, optionally filtered by `condition`."""
    value = F.col(name) if condition is None else F.when(condition, F.col(name))
    return rounded_total(value) if name == "revenue" else total(value)
