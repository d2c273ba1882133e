"""Estimate the lift in a territory's sessions from being on air, and the decay rate of that effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.operators.calendar import fill_calendar
from regionlift.operators.flights import with_on_air
from regionlift.operators.territories import mapped_territories

# Exposure counts as collinear with the fixed effects if demeaning leaves less than this share of its sum of squares.
_VARIANCE_EPSILON = 1e-20
# Errors equal to this many decimal places are tied; smaller differences are noise from summation order.
_ERROR_DECIMALS = 9


def fit_decay(
    daily: DataFrame,
    territory_map: DataFrame,
    flights: DataFrame,
    history: Period | None,
    decay_percents: Sequence[int] = tuple(range(0, 100, 10)),
) -> DataFrame:
    """Regress log sessions on decayed exposure for each decay rate, with territory and date fixed effects.

    Exposure is 1 while on air and is multiplied by the decay rate each day afterwards. The panel is
    balanced, so demeaning by territory and date removes both sets of fixed effects exactly and
    leaves a univariate regression.
    """
    panel = fill_calendar(
        daily, mapped_territories(territory_map), history, ["sessions"]
    )
    last_aired = F.max(F.when(F.col("on_air"), F.col("date"))).over(
        Window.partitionBy("tv_region").orderBy("date")
    )
    territory_days = with_on_air(panel, flights).withColumn(
        "days_off_air", F.datediff("date", last_aired)
    )
    exposure = F.coalesce(
        F.pow(F.col("decay_percent") / 100, "days_off_air"), F.lit(0.0)
    )
    decay_grid = territory_days.withColumn(
        "decay_percent", F.explode(F.lit(list(decay_percents)))
    )
    decay_grid = decay_grid.withColumns(
        {"y": F.log1p("sessions"), "exposure": exposure}
    )

    demeaned = decay_grid.withColumn("x", F.col("exposure"))
    for fixed_effect in ("tv_region", "date"):
        window = Window.partitionBy("decay_percent", fixed_effect)
        demeaned = demeaned.withColumns(
            {name: F.col(name) - F.avg(name).over(window) for name in ("x", "y")}
        )

    def sum_product(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right))

    has_variance = sum_product("x", "x") > _VARIANCE_EPSILON * sum_product(
        "exposure", "exposure"
    )
    effect = F.when(has_variance, sum_product("x", "y") / sum_product("x", "x"))
    squared_error = F.greatest(
        sum_product("y", "y") - F.coalesce(effect * sum_product("x", "y"), F.lit(0.0)),
        F.lit(0.0),
    )
    fits = demeaned.groupBy("decay_percent").agg(
        effect.alias("effect"), squared_error.alias("squared_error")
    )
    rank = F.row_number().over(
        Window.orderBy(F.round("squared_error", _ERROR_DECIMALS), "decay_percent")
    )
    return fits.withColumn("best", rank == 1)
