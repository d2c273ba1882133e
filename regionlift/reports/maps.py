"""Datasets for the bubble map: cities, city clusters, stores and their catchments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.geometry import is_valid_coordinate
from regionlift.functions.numbers import format_output
from regionlift.operators.measures import measures, summarise
from regionlift.operators.proximity import with_cluster, with_nearest_site
from regionlift.operators.territories import (
    PLACE,
    filter_home_country,
    filter_known_home_cities,
)
from regionlift.reports.cities import place_measures
from regionlift.runtime import stage


def points(
    sessions: DataFrame,
    territory_map: DataFrame,
    stores: DataFrame,
    metrics: Sequence[str] = ("sessions", "revenue"),
) -> DataFrame:
    """Union two map layers: all places with their metrics, and all stores with valid coordinates."""
    places = place_measures(sessions, metrics).join(
        territory_map.drop("tv_region"), list(PLACE), "left"
    )
    city_layer = places.withColumnRenamed("city", "name").withColumn(
        "layer", F.lit("city")
    )
    store_layer = (
        stores.filter(is_valid_coordinate())
        .withColumnRenamed("store_name", "name")
        .withColumn("layer", F.lit("store"))
    )
    layers = city_layer.unionByName(store_layer, allowMissingColumns=True)
    return format_output(
        layers,
        "layer",
        "store_id",
        "region",
        "name",
        "tv_region",
        "lat",
        "lng",
        *metrics,
    )


def catchments(
    sessions: DataFrame,
    territory_map: DataFrame,
    stores: DataFrame,
    within_km: float = 40,
) -> DataFrame:
    """Aggregate online traffic and sales per store, assigning each mapped place to its nearest store within range."""
    valid_stores = stores.filter(is_valid_coordinate())
    nearest = with_nearest_site(
        territory_map.drop("tv_region"), valid_stores, "store_id", within_km
    )
    catchment_sessions = filter_known_home_cities(sessions).join(
        stage(nearest.select(*PLACE, "store_id", "km"), "catchments"), list(PLACE)
    )
    metrics = ["sessions", "users", "transactions", "revenue"]
    per_store = catchment_sessions.groupBy("store_id").agg(
        F.count_distinct(*PLACE).alias("places"),
        *measures(*metrics),
        F.max("km").alias("farthest_km"),
    )
    all_catchments = valid_stores.select("store_id", "store_name").join(
        per_store, "store_id", "left"
    )
    return format_output(all_catchments.fillna(0, ["places", *metrics]))


def bubbles(
    sessions: DataFrame, territory_map: DataFrame, within_km: float = 8
) -> DataFrame:
    """Return one bubble per single-linkage cluster of mapped cities, named after its first place in sort order."""
    members = stage(with_cluster(territory_map, within_km), "conurbations")
    cluster_attributes = members.groupBy("cluster").agg(
        F.min(F.struct(*PLACE)).alias("name"),
        F.count("*").alias("cities"),
        F.count_distinct("tv_region").alias("territories"),
        F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng"),
    )
    metrics = ["sessions", "users", "revenue"]
    traffic = summarise(
        filter_home_country(sessions).join(
            members.select(*PLACE, "cluster"), list(PLACE)
        ),
        ["cluster"],
        metrics,
    )
    clusters = cluster_attributes.join(traffic, "cluster", "left").fillna(0, metrics)
    return format_output(
        clusters, "name.*", "cities", "territories", "lat", "lng", *metrics
    )
