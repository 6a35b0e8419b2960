"""The nearest of many places on a sphere, without comparing all pairs."""

from __future__ import annotations

from math import pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0


def _point(latitude: Column, longitude: Column) -> list[Column]:
    """A place as a point of the unit sphere in space, where neither the poles nor the date line are special."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each of ``points`` (point, latitude, longitude) the nearest of ``places`` (place, latitude, longitude).

    ``point`` and ``place`` identify rows; positions are in degrees. Returns point, place and
    distance_km along the surface of the earth, ties going to the smallest ``place``. Rows
    with a null position are left out, as are all points if there are no places.

    Space is cut into cubes. A point is compared with the places of its own cube and those
    around it; if one is found closer than a cube's side, none outside can be closer. The
    other points go on with cubes of twice the side, until these span the sphere. The first
    cubes hold about one place each, so few places are compared wherever they lie densely.
    """
    checkpoint_root(points.sparkSession)
    somewhere = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    # Places at one position count as the first of them.
    there = (places.where(somewhere & F.col("place").isNotNull()).groupBy("latitude", "longitude").agg(F.min("place").alias("place"))
             .select("place", *_point(F.col("latitude"), F.col("longitude"))).checkpoint())
    open_points = points.where(somewhere).select("point", *_point(F.col("latitude"), F.col("longitude"))).distinct().checkpoint()
    found = None
    side = 2 * sqrt(pi / max(there.count(), 1))
    while True:
        last = side > 2

        def cell(axis: str) -> Column:
            return F.floor(F.col(axis) / side).cast("int")

        around = [F.explode(F.sequence(cell(axis) - 1, cell(axis) + 1)).alias(f"c{axis}") for axis in "xyz"]
        near = open_points
        for axis, cells in zip("xyz", around):
            near = near.select("*", cells)
        cubes = there.select("place", *[F.col(a).alias(f"p{a}") for a in "xyz"], *[cell(a).alias(f"c{a}") for a in "xyz"])
        apart = F.sqrt(sum((F.col(a) - F.col(f"p{a}")) ** 2 for a in "xyz"))
        best = near.join(cubes, ["cx", "cy", "cz"]).groupBy("point").agg(F.min(F.struct(apart.alias("apart"), "place")).alias("best"))
        done = best if last else best.where(F.col("best.apart") < side * (1 - 1e-9))
        done = done.select("point", "best.place", (2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("best.apart") / 2, F.lit(1.0)))).alias("distance_km")).checkpoint()
        found = done if found is None else found.union(done)
        open_points = open_points.join(done.select("point"), "point", "left_anti").checkpoint()
        if last or open_points.isEmpty():
            return found
        side *= 2
