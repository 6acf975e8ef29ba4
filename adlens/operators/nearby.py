"""Which named places lie within a distance of a point, as an equi-join of cells.

Points are put on the unit sphere and into cubes whose edge is the straight line
through the sphere between two points at the largest distance. Points in reach of
each other are then in the same cube or in neighbouring ones, also at the poles
and across the date line, where cells of degrees fail.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CUBE = ["cube_x", "cube_y", "cube_z"]


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle metres between two points in degrees (haversine formula)."""
    across = F.sin(F.radians(lon_b - lon_a) / 2)
    along = F.sin(F.radians(lat_b - lat_a) / 2)
    half = along * along + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def cubes(lon: Column, lat: Column, radius_m: float) -> list[Column]:
    """The numbers of the cube that holds a point, along each axis."""
    # A little wider than the line itself, so rounding can't put neighbours two cubes apart.
    edge = max(2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) * 1.000001, 1e-9)
    lon, lat = F.radians(lon), F.radians(lat)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / edge) for axis in axes]


def places_in_reach(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """``points`` with each distinct place name at most ``radius_m`` away, and the metres to it.

    ``points`` has lon_value and lat_value; ``places`` has area, lon and lat, and a
    name may have many locations: the nearest counts. Distances are taken once per
    distinct point, so a venue with a third of all rows is one row until the end.
    """
    at = ["lon_value", "lat_value"]
    spots = points.select(*at).distinct()
    spots = spots.withColumns(dict(zip(CUBE, cubes(F.col("lon_value"), F.col("lat_value"), radius_m))))
    around = places.select("area", "lon", "lat").distinct().withColumns(
        dict(zip(CUBE, cubes(F.col("lon"), F.col("lat"), radius_m))))
    for axis in CUBE:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    metres = distance_m(F.col("lon_value"), F.col("lat_value"), F.col("lon"), F.col("lat"))
    near = (spots.join(around, CUBE).select(*at, "area", metres.alias("distance_m"))
            .where(F.col("distance_m") <= radius_m)
            .groupBy(*at, "area").agg(F.min("distance_m").alias("distance_m")))
    return points.join(near, at)
