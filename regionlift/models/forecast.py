"""Weekly session forecasts per territory: national level x territory share x the lift of booked flights.

Pooling across territories outperforms a territory's own recent average. The level is estimated from all
territories' recent weeks, and each share is the mean of the recent and full-year shares. Lift is estimated
from past flights and removed from the history, so past campaigns do not inflate the baseline.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.functions.numbers import safe_divide, total
from regionlift.operators.calendar import fill_calendar
from regionlift.operators.flights import with_on_air
from regionlift.operators.territories import all_territories_window, mapped_territories
from regionlift.runtime import materialize

LEVEL_WEEKS = 8
SHARE_WEEKS = 52
LIFT_WEEKS = 104
# Pseudo-count of on-air sessions with no lift, which stabilises the estimate when history is sparse.
LIFT_PRIOR_SESSIONS = 200
_LEVEL_ITERATIONS = 2


def weekly_forecast(
    daily: DataFrame,
    territory_map: DataFrame,
    flights: DataFrame,
    start: date,
    weeks: int = 4,
) -> DataFrame:
    """Forecast `weeks` weeks from `start`, training only on earlier sessions.

    The output also includes the `actual` sessions observed so far and a `naive` baseline, the recent weekly mean.
    """
    territories = mapped_territories(territory_map)
    calendar = Period(
        start - timedelta(weeks=LIFT_WEEKS), start + timedelta(weeks=weeks, days=-1)
    )
    panel = materialize(
        with_on_air(fill_calendar(daily, territories, calendar, ["sessions"]), flights)
    )
    model = _fit_forecast(panel.filter(F.col("date") < start), start)

    week_start = F.date_sub("date", F.datediff("date", F.lit(start)) % 7)
    horizon = (
        panel.filter(F.col("date") >= start)
        .groupBy("tv_region", week_start.alias("week"))
        .agg(
            F.count_if("on_air").alias("days_on_air"), F.sum("sessions").alias("actual")
        )
    )
    forecast = F.round(
        F.col("daily_rate") * (7 + (F.col("lift") - 1) * F.col("days_on_air")), 3
    )
    return horizon.join(model, "tv_region").select(
        "tv_region", "week", forecast.alias("forecast"), "actual", "naive"
    )


def _fit_forecast(history: DataFrame, start: date) -> DataFrame:
    """Estimate each territory's daily off-air sessions and naive weekly mean, along with the pooled `lift`."""
    on_air = F.col("on_air")
    sessions = F.col("sessions")
    date_window = Window.partitionBy("date")
    territory_window = Window.partitionBy("tv_region")

    def sum_off_air(value: Column, window: WindowSpec) -> Column:
        return F.sum(F.when(~on_air, value)).over(window)

    # Counterfactual off-air sessions: the territory's baseline share times that day's level in off-air territories.
    # The national total is only an initial estimate of the level, as it includes the lift of other territories.
    history = history.withColumn("level", F.sum(sessions).over(date_window))
    for _ in range(_LEVEL_ITERATIONS):
        history = history.withColumn(
            "share",
            safe_divide(
                sum_off_air(sessions, territory_window),
                sum_off_air(F.col("level"), territory_window),
            ),
        )
        history = history.withColumn(
            "level",
            safe_divide(
                sum_off_air(sessions, date_window),
                sum_off_air(F.col("share"), date_window),
            ),
        )
    history = history.withColumn("usual", F.col("share") * F.col("level"))

    def in_lookback(weeks: int) -> Column:
        return F.col("date") >= start - timedelta(weeks=weeks)

    is_comparable = on_air & F.col("usual").isNotNull()
    territory_totals = history.groupBy("tv_region").agg(
        total(F.when(is_comparable, sessions)).alias("aired"),
        total(F.when(is_comparable, F.col("usual"))).alias("aired_usual"),
        total(F.when(in_lookback(LEVEL_WEEKS), sessions)).alias("recent"),
        total(F.when(in_lookback(LEVEL_WEEKS) & on_air, sessions)).alias(
            "recent_aired"
        ),
        total(F.when(in_lookback(SHARE_WEEKS), sessions)).alias("long"),
        total(F.when(in_lookback(SHARE_WEEKS) & on_air, sessions)).alias("long_aired"),
    )

    def sum_national(value: Column | str) -> Column:
        return F.sum(value).over(all_territories_window())

    def remove_lift(name: str) -> Column:
        return F.col(name) - F.col(f"{name}_aired") * (1 - 1 / F.col("lift"))

    lift = (sum_national("aired") + LIFT_PRIOR_SESSIONS) / (
        sum_national("aired_usual") + LIFT_PRIOR_SESSIONS
    )
    level = sum_national(remove_lift("recent")) / (7 * LEVEL_WEEKS)
    share = (
        sum(
            safe_divide(remove_lift(name), sum_national(remove_lift(name)))
            for name in ("recent", "long")
        )
        / 2
    )
    return territory_totals.withColumn("lift", lift).select(
        "tv_region",
        "lift",
        F.coalesce(level * share, F.lit(0.0)).alias("daily_rate"),
        (F.col("recent") / LEVEL_WEEKS).alias("naive"),
    )
