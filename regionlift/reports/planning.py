"""Reports for selecting a flight's test and control arms."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import truncate_date, explode_date_range
from regionlift.functions.numbers import correlation, safe_divide
from regionlift.operators.calendar import fill_calendar, span
from regionlift.operators.combinations import combinations
from regionlift.operators.flights import get_on_air_territories, valid_flights
from regionlift.operators.measures import sum_additive_measure
from regionlift.operators.ordering import with_global_position
from regionlift.operators.territories import mapped_territories, territory_names
from regionlift.runtime import materialize

# Round scores to this many decimals when ranking, so that floating-point error does not affect the order.
_SCORE_DECIMALS = 6


def control_candidates(
    daily: DataFrame,
    territory_map: DataFrame,
    flights: DataFrame,
    lookback_days: int = 56,
) -> DataFrame:
    """Rank the territories outside each flight's test arm by how well their pre-flight daily sessions correlate with it.

    A candidate is `clean` if no flight aired there from the start of the lookback window to the flight's end.
    """
    flight_territories = valid_flights(flights).withColumn(
        "mapped", territory_names(territory_map)
    )
    territory_dates = flight_territories.withColumn(
        "tv_region", F.explode(F.array_union("mapped", "test_arm"))
    ).select(
        "flight_id",
        "tv_region",
        F.array_contains("test_arm", F.col("tv_region")).alias("in_test"),
        F.array_contains("control_arm", F.col("tv_region")).alias("in_control"),
        explode_date_range(
            F.date_sub("start_date", lookback_days), F.date_sub("start_date", 1)
        ).alias("date"),
    )
    traffic = territory_dates.join(daily, ["tv_region", "date"], "left").fillna(
        0, ["sessions"]
    )
    test_sessions = F.sum(F.when(F.col("in_test"), F.col("sessions"))).over(
        Window.partitionBy("flight_id", "date")
    )
    candidates = traffic.withColumn("test_sessions", test_sessions).filter(
        ~F.col("in_test")
    )
    scored = candidates.groupBy("flight_id", "tv_region", "in_control").agg(
        correlation("sessions", "test_sessions").alias("correlation")
    )

    contaminated = get_on_air_territories(flights, lookback_days).withColumn(
        "clean", F.lit(False)
    )
    correlation_desc = F.round("correlation", _SCORE_DECIMALS).desc_nulls_last()
    rank_window = Window.partitionBy("flight_id").orderBy(correlation_desc, "tv_region")
    return (
        scored.join(contaminated, ["flight_id", "tv_region"], "left")
        .fillna({"clean": True})
        .select(
            "flight_id",
            "tv_region",
            "correlation",
            "in_control",
            "clean",
            F.row_number().over(rank_window).alias("position"),
        )
    )


def rank_arms_by_stability(
    daily: DataFrame, territory_map: DataFrame, size: int = 3
) -> DataFrame:
    """Rank all test arms of `size` territories by the stability of their weekly share of sessions.

    `noise` is the share's coefficient of variation (standard deviation over mean); lower noise
    means a smaller minimum detectable uplift.
    """
    territories = mapped_territories(territory_map)
    week = truncate_date("week", "date").alias("week")
    weekly = materialize(
        daily.groupBy(week, "tv_region").agg(
            sum_additive_measure("sessions").alias("sessions")
        )
    )
    weekly_filled = fill_calendar(
        weekly, territories, span(weekly, "week"), ["sessions"], "week", 7
    )
    active_weeks = weekly_filled.withColumn(
        "in_week", F.sum("sessions").over(Window.partitionBy("week"))
    ).filter("in_week > 0")

    pool = daily.sparkSession.range(1).select(
        territory_names(territory_map).alias("names"), F.lit(size).alias("size")
    )
    members = combinations(pool, "names", "size").select(
        "chosen", F.explode("chosen").alias("tv_region")
    )
    shares = (
        members.join(active_weeks, "tv_region", "left")
        .groupBy("chosen", "week")
        .agg(
            safe_divide(sum_additive_measure("sessions"), F.max("in_week")).alias(
                "share"
            )
        )
    )
    arms = shares.groupBy("chosen").agg(
        F.avg("share").alias("mean_share"),
        safe_divide(F.stddev_samp("share"), F.avg("share")).alias("noise"),
    )
    ranked = with_global_position(
        arms, [F.round("noise", _SCORE_DECIMALS).asc_nulls_last(), "chosen"]
    )
    territory_cols = (
        F.col("chosen")[index].alias(f"territory_{ascii_lowercase[index]}")
        for index in range(size)
    )
    return ranked.select(
        *territory_cols, "mean_share", "noise", F.col("position").cast("int")
    )
