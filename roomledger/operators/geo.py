"""Distances on the globe, and cubes that bring near points together.

Points are placed on the unit sphere and the space around it is cut into cubes. Unlike cells of latitude
and longitude, cubes keep their size towards the poles and do not break at the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in kilometres between two points given in degrees."""
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def on_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    """Coordinates x, y and z of a point on the unit sphere."""
    la, lo = F.radians(lat), F.radians(lon)
    return {"x": F.cos(la) * F.cos(lo), "y": F.cos(la) * F.sin(lo), "z": F.sin(la)}


def cube(edge: Column) -> Column:
    """The cube that holds the point x, y, z."""
    return F.struct(*[F.floor((F.col(a) + 1) / edge).alias(a) for a in AXES])


def with_cubes_around(points: DataFrame, edge: Column, reach: Column) -> DataFrame:
    """One row per point and cube (column ``around``) that the sphere passes within ``reach`` of the point.

    ``reach`` is a straight distance in earth radii. It should be at most a few times the edge, as the number of cubes grows with it.
    """
    around = points.withColumns({"_edge": edge, "_reach": reach + 1e-12})  # a little more, for rounding
    for a in AXES:
        place = F.col(a) + 1
        cells = F.sequence(F.floor((place - F.col("_reach")) / F.col("_edge")), F.floor((place + F.col("_reach")) / F.col("_edge")))
        around = around.withColumn(f"_{a}", F.explode(cells))
    low = {a: F.col(f"_{a}") * F.col("_edge") - 1 for a in AXES}
    near = sum(F.pow(F.greatest(low[a] - F.col(a), F.col(a) - low[a] - F.col("_edge"), F.lit(0.0)), 2) for a in AXES)
    inner = sum(F.pow(F.greatest(low[a], -low[a] - F.col("_edge"), F.lit(0.0)), 2) for a in AXES)
    outer = sum(F.pow(F.greatest(F.abs(low[a]), F.abs(low[a] + F.col("_edge"))), 2) for a in AXES)
    return (
        around.where((near <= F.col("_reach") * F.col("_reach")) & (inner <= 1 + 1e-12) & (outer >= 1 - 1e-12))
        .withColumn("around", F.struct(*[F.col(f"_{a}").alias(a) for a in AXES]))
        .drop("_edge", "_reach", *[f"_{a}" for a in AXES])
    )
