"""Date spines and gap filling: one row per day or week, including those with no activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.dates import Period


def span(df: DataFrame, date_col: Column | str) -> Period | None:
    """Return the inclusive range of `date_col` in `df`, or None if `df` is empty."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return None if min_date is None else Period(min_date, max_date)


def explode_period_dates(period: Period | None, step_days: int = 1) -> Column:
    """Explode the period into one row per date, at intervals of `step_days`."""
    if period is None:
        return F.explode(F.array().cast("array<date>"))
    step = F.make_interval(days=F.lit(step_days))
    return F.explode(F.sequence(F.lit(period.start), F.lit(period.end), step))


def fill_calendar(
    totals: DataFrame,
    territories: DataFrame,
    period: Period | None,
    measure_cols: Sequence[str],
    date_col: str = "date",
    step_days: int = 1,
) -> DataFrame:
    """Expand `territories` to one row per date and join `measure_cols` from `totals`, filling gaps with 0."""
    join_keys = ["tv_region", date_col]
    date_spine = territories.withColumn(
        date_col, explode_period_dates(period, step_days)
    )
    return date_spine.join(
        totals.select(*join_keys, *measure_cols), join_keys, "left"
    ).fillna(0, list(measure_cols))
