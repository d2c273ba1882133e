"""Anomaly detection for daily territory traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.operators.calendar import fill_calendar
from regionlift.operators.flights import with_on_air
from regionlift.operators.territories import mapped_territories


def detect_anomalous_days(
    daily_sessions: DataFrame,
    territory_map: DataFrame,
    flights: DataFrame,
    history: Period | None,
    lookback_weeks: int = 8,
    threshold: float = 4,
) -> DataFrame:
    """Score each mapped territory's daily sessions against the same-weekday median over `lookback_weeks`.

    The score is the difference in Poisson standard deviations, so one threshold applies to both small
    and large territories. Dates in `history` without a full lookback window are excluded.
    """
    filled_daily_sessions = fill_calendar(
        daily_sessions, mapped_territories(territory_map), history, ["sessions"]
    )
    weekday_window = (
        Window.partitionBy("tv_region", F.weekday("date"))
        .orderBy("date")
        .rowsBetween(-lookback_weeks, -1)
    )
    with_lookback = filled_daily_sessions.withColumn(
        "earlier", F.sort_array(F.collect_list("sessions").over(weekday_window))
    )
    rolling_median = (
        F.col("earlier")[(lookback_weeks - 1) // 2]
        + F.col("earlier")[lookback_weeks // 2]
    ) / 2
    score = F.col("score")
    scored = (
        with_lookback.filter(F.size("earlier") == lookback_weeks)
        .withColumn("usual", rolling_median)
        .withColumn(
            "score", (F.col("sessions") - F.col("usual")) / F.sqrt(F.col("usual") + 1)
        )
        .withColumn(
            "flag",
            F.when(score > threshold, "spike")
            .when(score < -threshold, "drop")
            .otherwise("normal"),
        )
    )
    return with_on_air(scored, flights).select(
        "tv_region", "date", "sessions", "usual", "score", "flag", "on_air"
    )
