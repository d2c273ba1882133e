"""Build the lookup from home-country cities to TV territories and use it to label rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regionlift.functions.reuse import built_once
from regionlift.operators.events import NOT_SET

# The home market, and the fallback territories for traffic with no match in the map.
HOME_COUNTRY = "United Kingdom"
UNMAPPED = "UK - Other"
FOREIGN = "Non-UK"

PLACE = ("region", "city")
_MAP_ENTRY_COLUMNS = ("tv_region", "lat", "lng")


def strip_city_quotes(df: DataFrame) -> DataFrame:
    return df.withColumn("city", F.translate("city", '"', ""))


def build_map(city_list: DataFrame) -> DataFrame:
    """Deduplicate by region and city, keeping the first line, so that joins never duplicate sessions."""
    return _deduplicate_places(
        city_list, F.min(F.struct("line_no", *_MAP_ENTRY_COLUMNS))
    )


def apply_edits(territory_map: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest edit for each region and city. An edit with a null territory deletes the entry."""
    latest_edits = _deduplicate_places(
        edits, F.max(F.struct("edit_id", *_MAP_ENTRY_COLUMNS))
    )
    unchanged = territory_map.join(latest_edits, list(PLACE), "left_anti")
    return unchanged.unionByName(latest_edits.filter(F.col("tv_region").isNotNull()))


def _deduplicate_places(df: DataFrame, entry_agg: Column) -> DataFrame:
    places = strip_city_quotes(df).groupBy(*PLACE).agg(entry_agg.alias("entry"))
    return places.select(*PLACE, *(f"entry.{name}" for name in _MAP_ENTRY_COLUMNS))


def with_territory(
    df: DataFrame, territory_map: DataFrame, output_column: str = "tv_region"
) -> DataFrame:
    """Add a territory column based on each row's country, region and city."""
    return _with_map_entry(df, territory_map).select(
        *df.columns, _territory().alias(output_column)
    )


def with_territory_and_point(df: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Add the territory as in `with_territory`, plus `lat` and `lng` for rows that match the map."""
    joined = _with_map_entry(df, territory_map)
    return joined.select(*df.columns, _territory().alias("tv_region"), "_point.*")


def _with_map_entry(df: DataFrame, territory_map: DataFrame) -> DataFrame:
    lookup = territory_map.selectExpr(
        "region AS _region",
        "city AS _city",
        "tv_region AS _tv_region",
        "struct(lat, lng) AS _point",
    )
    return df.join(lookup, _map_join_condition(), "left")


@built_once
def _map_join_condition() -> Column:
    """Check the country in the join, not a filter, so foreign cities with the same name are kept but unmatched."""
    return (
        is_home()
        & (F.col("region") == F.col("_region"))
        & (F.col("city") == F.col("_city"))
    )


@built_once
def _territory() -> Column:
    return F.when(is_home(), F.coalesce("_tv_region", F.lit(UNMAPPED))).otherwise(
        FOREIGN
    )


@built_once
def is_home() -> Column:
    return F.col("country") == HOME_COUNTRY


def filter_home_country(sessions: DataFrame) -> DataFrame:
    return sessions.filter(is_home())


def filter_known_home_cities(sessions: DataFrame) -> DataFrame:
    """Filter to home-country sessions with a known city."""
    return sessions.filter(is_home() & (F.col("city") != NOT_SET))


def all_territories_window() -> WindowSpec:
    """Return an unpartitioned window for data with one row per territory, which is small at any traffic volume."""
    return Window.partitionBy()


def mapped_territories(territory_map: DataFrame) -> DataFrame:
    return territory_map.select("tv_region").distinct()


def territory_names(territory_map: DataFrame) -> Column:
    """Return the mapped territories as a sorted array, for results that need one row per territory."""
    return (
        mapped_territories(territory_map)
        .agg(F.sort_array(F.collect_list("tv_region")))
        .scalar()
    )


def filter_positive_households(households: DataFrame) -> DataFrame:
    return households.filter(F.col("households") > 0)


def territories_with_households(
    territory_map: DataFrame, households: DataFrame
) -> DataFrame:
    """Return the household counts of mapped territories, keeping only positive counts."""
    return filter_positive_households(households).join(
        territory_map, "tv_region", "left_semi"
    )
