"""Nearest-site lookup and point clustering, using a spatial grid index to avoid a cross join."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.geometry import (
    get_neighbour_offsets,
    chord_km,
    distance_km,
    grid_cell_id,
)
from regionlift.operators.components import find_connected_components
from regionlift.runtime import materialize

_OTHER_POINT = {"lat": "_lat", "lng": "_lng"}
# Compare distances in kilometres to this many decimal places to ignore floating-point noise.
_KM_DECIMALS = 9


def with_nearest_site(
    points: DataFrame, sites: DataFrame, site_id_col: str, within_km: float
) -> DataFrame:
    """Return the points at most `within_km` from a site, with the nearest site's ID and distance `km`.

    Both tables must have `lat` and `lng`. Ties are broken by the lowest site ID.
    """
    cell_size = within_km * 1.001
    site_locations = (
        sites.groupBy("lat", "lng")
        .agg(F.min(site_id_col).alias(site_id_col))
        .withColumnsRenamed(_OTHER_POINT)
    )
    site_locations = site_locations.withColumn(
        "_cell", grid_cell_id("_lat", "_lng", cell_size)
    )
    probes = (
        points.select("lat", "lng")
        .distinct()
        .withColumn("_step", F.explode(F.lit(get_neighbour_offsets(1))))
    )
    probes = probes.withColumn(
        "_cell", grid_cell_id("lat", "lng", cell_size) + F.col("_step")
    )

    candidate_pairs = probes.join(site_locations, "_cell").withColumn(
        "km", distance_km("lat", "lng", "_lat", "_lng")
    )
    candidate = F.struct(F.round("km", _KM_DECIMALS), site_id_col, "km")
    nearest = (
        candidate_pairs.filter(F.col("km") <= within_km)
        .groupBy("lat", "lng")
        .agg(F.min(candidate).alias("site"))
    )
    return points.join(
        nearest.select("lat", "lng", f"site.{site_id_col}", "site.km"), ["lat", "lng"]
    )


def with_cluster(points: DataFrame, within_km: float) -> DataFrame:
    """Add a `cluster` ID using single-linkage clustering with a distance threshold of `within_km`.

    Cells are sized so that any two points in the same cell are within the threshold. A single matching pair
    is enough to connect two cells, so a semi join avoids generating point pairs in dense areas.
    """
    cell_size = chord_km(within_km) / math.sqrt(3) / 1.001
    indexed_points = materialize(
        points.withColumn("_cell", grid_cell_id("lat", "lng", cell_size))
    )
    locations = indexed_points.select("lat", "lng", "_cell").distinct()

    forward_offsets = F.explode(
        F.lit([offset for offset in get_neighbour_offsets(2) if offset > 0])
    )
    probes = locations.withColumn("_step", forward_offsets).select(
        "lat",
        "lng",
        F.col("_cell").alias("a"),
        (F.col("_cell") + F.col("_step")).alias("b"),
    )
    join_condition = (F.col("b") == F.col("_cell")) & (
        distance_km("lat", "lng", "_lat", "_lng") <= within_km
    )
    cell_edges = probes.join(
        locations.withColumnsRenamed(_OTHER_POINT), join_condition, "left_semi"
    )

    roots = find_connected_components(cell_edges.select("a", "b")).withColumnRenamed(
        "node", "_cell"
    )
    return (
        indexed_points.join(roots, "_cell", "left")
        .withColumn("cluster", F.coalesce("root", "_cell"))
        .drop("root", "_cell")
    )
