"""Great-circle distances and a spatial grid that turns proximity searches into equi-joins."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_CELLS_PER_AXIS = 2**20


def is_valid_coordinate(lat: str = "lat", lng: str = "lng") -> Column:
    return F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)


def distance_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Return the great-circle distance between two points given in degrees."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    lng_term = (
        F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * haversine(lng, other_lng)
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.least(haversine(lat, other_lat) + lng_term, F.lit(1.0))))
    )


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance `arc_km` to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_cell_id(lat: str, lng: str, cell_size_km: float) -> Column:
    """Return the ID of the cell containing a point in an Earth-centred 3D grid.

    Unlike a latitude/longitude grid, cubic cells need no special handling at the poles or the antimeridian.
    """
    if cell_size_km * _CELLS_PER_AXIS < 4 * EARTH_RADIUS_KM:
        raise ValueError(f"A grid of {cell_size_km} km is too fine to number.")
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    x, y, z = (
        F.floor(coord * (EARTH_RADIUS_KM / cell_size_km))
        for coord in (
            F.cos(lat_rad) * F.cos(lng_rad),
            F.cos(lat_rad) * F.sin(lng_rad),
            F.sin(lat_rad),
        )
    )
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z


def get_neighbour_offsets(radius: int) -> list[int]:
    """Return the ID offsets of all cells within `radius` cells along each axis, including the centre cell."""
    steps = range(-radius, radius + 1)
    return [
        (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
        for x, y, z in product(steps, repeat=3)
    ]
