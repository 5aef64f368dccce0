"""Where places lie: coordinates and time zones from the gazetteer, distances,
and the nearest of many places."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingframe.operators.common import smallest_per_key

EARTH_RADIUS_KM = 6371.0
# Edges of the cubes that places are looked up in, on a sphere of radius 1:
# from about 100 km up to one that no two places exceed.
CUBE_EDGES = (1 / 64, 1 / 8, 2.0)


def city_points(cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Country, ASCII name, region, id, coordinates and time zone of cities.

    Coordinates that are no numbers within range are NULL, both of them.
    """
    where = gazetteer.select("geonameid", F.col("latitude").try_cast("double").alias("lat"),
                             F.col("longitude").try_cast("double").alias("lon"), "timezone")
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return cities.join(where, "geonameid").select(
        "country_code", "asciiname", "region", F.col("geonameid").try_cast("bigint").alias("id"),
        F.when(valid, F.col("lat")).alias("latitude"), F.when(valid, F.col("lon")).alias("longitude"), "timezone")


def lowest_id(points: DataFrame, keys: list[str]) -> DataFrame:
    """One city per keys: the one with the lowest numeric id."""
    return smallest_per_key(points, keys, [F.col("id").isNull(), "id", "latitude", "longitude", "timezone"],
                            keep=["latitude", "longitude", "timezone"])


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def _position(latitude: Column, longitude: Column) -> list[Column]:
    """Coordinates in space, on a sphere of radius 1."""
    phi, theta = F.radians(latitude), F.radians(longitude)
    return [F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)]


def nearest_place(places: DataFrame, candidates: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add nearest_km and the nearest candidate's `order` columns to places.

    Both have latitude, longitude and `group`, within which they are compared;
    of equally near candidates the one with the lowest `order` columns wins.
    Places are joined with the candidates in their cube of space and the 26
    around it. Whatever is found nearer than the cube's edge has nothing
    nearer outside; the rest is looked up again in larger cubes.
    """
    waiting = places.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    found = []
    for edge in CUBE_EDGES:
        def cube(shifts: tuple[int, ...]) -> list[Column]:
            return [F.transform(F.array(*map(F.lit, shifts)), lambda s, x=x: F.floor(x / edge).cast("int") + s)
                    for x in _position(F.col("latitude"), F.col("longitude"))]

        held = candidates.select(F.col(group).alias("_group"), *[F.col(c).alias(f"nearest_{c}") for c in order],
                                 F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                                 *[c[0].alias(f"_held{i}") for i, c in enumerate(cube((0,)))])
        around = waiting
        for i, shifted in enumerate(cube((-1, 0, 1))):
            around = around.withColumn(f"_cube{i}", F.explode(shifted))
        same_cube = reduce(lambda a, b: a & b, [F.col(f"_cube{i}") == F.col(f"_held{i}") for i in range(3)])
        near = (around.join(held, F.col(group).eqNullSafe(F.col("_group")) & same_cube)
                .withColumn("nearest_km", distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))))
        names = ["nearest_km", *[f"nearest_{c}" for c in order]]
        # An arc is longer than its chord, so this is on the safe side.
        best = smallest_per_key(near, ["_place"], names, keep=names)
        if edge != CUBE_EDGES[-1]:
            best = best.where(2 * F.sin(F.col("nearest_km") / (2 * EARTH_RADIUS_KM)) < edge * 0.999)
        best = best.checkpoint()
        found.append(waiting.join(best, "_place"))
        waiting = waiting.join(best, "_place", "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, found).drop("_place")
