"""Nearest places on a sphere, found through a grid of cells that widens until the answer is certain."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.storage import stage

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")


def valid_position(latitude: str = "Latitude", longitude: str = "Longitude") -> Column:
    """Whether coordinates can be those of a structure: west of Greenwich, off the equator, not missing."""
    lat, lon = F.col(latitude), F.col(longitude)
    inside = lat.between(-90, 90) & (lat != 0) & (lon >= -180) & (lon < 0)
    return F.coalesce(inside & ~F.isnan(latitude) & ~F.isnan(longitude), F.lit(False))


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance along the surface by the haversine formula, which keeps small distances exact."""
    a, b = F.radians(lat), F.radians(other_lat)
    part = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(other_lon - lon) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def on_sphere(df: DataFrame) -> DataFrame:
    """Add the position on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def nearest_place(
    asking: DataFrame, places: DataFrame, key: Sequence[str], latitude: str = "Latitude", longitude: str = "Longitude"
) -> DataFrame:
    """The nearest of `places` to each position in `asking`: lat, lon, km and the place's key columns.

    Ties go to the smallest key. One row per distinct position; coordinates must be valid.
    Places are dealt to cubes. Whatever lies outside a position's own and neighbouring cubes
    is at least one side away, so an answer closer than that is final. Positions without one
    try again with cubes twice as wide. Equal positions are merged first, so no cube fills up
    with copies of one place.
    """
    at = [F.col(latitude).cast("double").alias("lat"), F.col(longitude).cast("double").alias("lon")]
    places = places.select(*at, F.struct(*key).alias("place")).groupBy("lat", "lon").agg(F.min("place").alias("place"))
    places = stage(on_sphere(places), "places")
    asking = stage(on_sphere(asking.select(*at).distinct()), "asking-positions")
    count = places.count()
    if not count:
        return places.select("lat", "lon", F.lit(0.0).alias("km"), "place.*")
    side = 2.0 ** -max(0, round(math.log2(max(count, 1)) / 2))
    found = []
    while True:
        cube = F.struct(*[F.floor(F.col(a) / side).alias(a) for a in _AXES])
        around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        near = asking.withColumn("cube", cube)
        for a in _AXES:
            near = near.withColumn(f"step_{a}", F.explode(around))
        beside = F.struct(*[(F.col(f"cube.{a}") + F.col(f"step_{a}")).alias(a) for a in _AXES])
        near = near.select("lat", "lon", *_AXES, beside.alias("cube"))
        dealt = places.select(cube.alias("cube"), "place", *[F.col(c).alias(f"their_{c}") for c in ("lat", "lon", *_AXES)])
        km = great_circle_km(F.col("lat"), F.col("lon"), F.col("their_lat"), F.col("their_lon"))
        straight = F.sqrt(sum((F.col(a) - F.col(f"their_{a}")) ** 2 for a in _AXES))
        best = near.join(dealt, "cube").groupBy("lat", "lon", *_AXES).agg(
            F.min(F.struct(km.alias("km"), "place")).alias("best"), F.min(straight).alias("straight")
        )
        best = stage(best, "nearest-places")
        final = best.where(F.col("straight") < side * (1 - 1e-9)) if side < 2 else best
        found.append(final.select("lat", "lon", "best.km", "best.place.*"))
        asking = stage(asking.join(final, ["lat", "lon"], "left_anti"), "asking-positions")
        if side >= 2 or asking.isEmpty():
            break
        side *= 2
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
