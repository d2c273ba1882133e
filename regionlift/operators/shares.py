"""Helpers for computing group totals and each row's share of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from regionlift.functions.numbers import safe_divide


def share_column_name(measure: str) -> str:
    return "session_share" if measure == "sessions" else f"{measure}_share"


def with_shares(
    df: DataFrame, window: WindowSpec, measures: Sequence[str]
) -> DataFrame:
    """Add each measure's share of its window total. Use for bounded partitions, such as a month's territories."""
    return df.withColumns(
        {
            share_column_name(name): safe_divide(name, F.sum(name).over(window))
            for name in measures
        }
    )


def with_group_totals(
    df: DataFrame, group_keys: Sequence[str], total_columns: Mapping[str, str]
) -> DataFrame:
    """Add group totals to each row. `total_columns` maps each output column to the column it sums.

    Unlike a window, this never moves a whole group into one task, so it supports groups of any size.
    `df` is read twice, so materialize it first.
    """
    group_totals = df.groupBy(*group_keys).agg(
        *(F.sum(source).alias(name) for name, source in total_columns.items())
    )
    return df.join(group_totals, list(group_keys))
