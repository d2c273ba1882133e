"""Maintenance reports for the city-to-territory map: validation, unmapped cities and the impact of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import truncate_date
from regionlift.functions.numbers import format_output, safe_divide
from regionlift.operators.measures import measures, summarise
from regionlift.operators.ordering import with_global_position
from regionlift.operators.territories import (
    PLACE,
    UNMAPPED,
    filter_home_country,
    filter_known_home_cities,
    filter_positive_households,
    with_territory,
    strip_city_quotes,
)


def validate_city_list(
    city_list: DataFrame, households: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Report whether the map uses each city list line, how many other names share its coordinates, and its traffic."""
    lines = strip_city_quotes(
        city_list.withColumn("had_quotes", F.col("city").contains('"'))
    )
    entry = F.struct("line_no", "tv_region", "lat", "lng")
    lines = lines.withColumn("used", F.min(entry).over(Window.partitionBy(*PLACE)))

    is_used = F.col("line_no") == F.col("used.line_no")
    status = (
        F.when(is_used, "used")
        .when(F.col("tv_region") == F.col("used.tv_region"), "repeat")
        .otherwise("conflict")
    )
    matches_used_coords = (F.col("lat") == F.col("used.lat")) & (
        F.col("lng") == F.col("used.lng")
    )
    alias_count = F.count_if(is_used).over(
        Window.partitionBy("lat", "lng")
    ) - matches_used_coords.cast("int")

    traffic = summarise(filter_home_country(sessions), PLACE, ["sessions"])
    validated = lines.withColumn("aliases", alias_count.cast("int"))
    validated = validated.join(
        filter_positive_households(households), "tv_region", "left"
    ).join(traffic, list(PLACE), "left")
    return validated.select(
        "line_no",
        "city",
        "had_quotes",
        status.alias("status"),
        "aliases",
        F.col("households").isNotNull().alias("has_households"),
        F.coalesce(F.when(is_used, F.col("sessions")), F.lit(0)).alias("sessions"),
    )


def missing_cities(sessions: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Rank unmapped places by session count, descending.

    `covered_share` is the cumulative share of their sessions up to and including each row.
    `similar_city` is a mapped name that differs only in case or surrounding spaces.
    """
    places = (
        filter_known_home_cities(sessions)
        .filter(F.col("tv_region") == UNMAPPED)
        .groupBy(*PLACE)
        .agg(
            *measures("sessions", "revenue"),
            F.min("dt").alias("first_date"),
            F.max("dt").alias("last_date"),
        )
    )
    ranked = with_global_position(
        places, [F.desc("sessions"), *PLACE], sums=["sessions"]
    )
    normalised_city = F.lower(F.trim("city"))
    city_lookup = territory_map.groupBy(
        "region", normalised_city.alias("spelling")
    ).agg(F.min("city").alias("similar_city"))
    return format_output(
        ranked.withColumn("spelling", normalised_city).join(
            city_lookup, ["region", "spelling"], "left"
        ),
        *PLACE,
        F.col("position").cast("int"),
        "sessions",
        "revenue",
        "first_date",
        "last_date",
        safe_divide("sessions_so_far", "sessions_overall").alias("covered_share"),
        "similar_city",
    )


def edit_impact(
    sessions: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Return the monthly traffic that `new_map` would reassign from one territory to another."""
    labelled = with_territory(
        with_territory(filter_home_country(sessions), old_map, "old_tv_region"),
        new_map,
        "new_tv_region",
    )
    reassigned = labelled.filter(F.col("old_tv_region") != F.col("new_tv_region"))
    return format_output(
        reassigned.groupBy(
            truncate_date("month", "dt").alias("month"),
            "old_tv_region",
            "new_tv_region",
        ).agg(
            F.count_distinct(*PLACE).alias("cities"),
            *measures("sessions", "users", "transactions", "revenue"),
        )
    )
