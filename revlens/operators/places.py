"""The nearest similar businesses, by an exact search that widens where it must.

Places are points on the unit sphere, dealt to cubes in space, so the date line and the poles
need no special case. A business looks for others of its categories in the cubes around it.
Whoever has enough within a distance that these cubes cover for certain is settled; the rest
go on with cubes eight times as wide, at last with one that holds the whole sphere. Dense areas
are thereby searched in small cubes only, and no step compares all businesses with all others.
"""

from __future__ import annotations

from math import asin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.parsing import business_categories
from revlens.session import materialize

EARTH_RADIUS_M = 6_371_000
_WHOLE_SPHERE = 2.5  # a side with which the cubes around any point hold all others
_SIDES = tuple(8.0 ** -k for k in range(6, 0, -1))  # 24 m to 800 km on the ground


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _cube(side: float, *shift: int | Column) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [(F.floor(x / side) + (shift[i] if shift else 0)).alias(f"cube_{i}") for i, x in enumerate(point)]


def nearest_similar(businesses: DataFrame, k: int = 10) -> DataFrame:
    """(business_id, rank, other_business_id, distance_m, shared_categories): the ``k`` nearest of the same kind.

    Businesses are similar if they share a category. An id delivered in several rows has the
    categories and places of all of them, and distances are those of the nearest places, in
    whole metres; ties go to the smaller id. Without a category or finite coordinates a
    business takes no part.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    places = businesses.select("business_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    places = places.where(finite(F.col("lat")) & finite(F.col("lon"))).distinct()
    kinds = materialize(business_categories(businesses).select("business_id", "category").distinct())
    spots = materialize(places.join(kinds, "business_id"))
    # All businesses of one kind at one point are equally far from anyone, so the first k + 1 ids stand for them.
    first = Window.partitionBy("category", "lat", "lon").orderBy("business_id")
    offers = materialize(spots.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place"))
    waiting = spots.select("business_id", "lat", "lon").distinct()
    found = None
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    for side in (*_SIDES, _WHOLE_SPHERE):
        seekers = waiting.join(kinds, "business_id")
        for axis in "xyz":
            seekers = seekers.withColumn(axis, F.explode(around))
        seekers = seekers.select("business_id", "lat", "lon", "category", *_cube(side, F.col("x"), F.col("y"), F.col("z")))
        others = offers.select("category", *_cube(side), F.col("business_id").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
        metres = F.round(distance_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))).cast("long")
        met = (seekers.join(others, ["category", "cube_0", "cube_1", "cube_2"]).where("business_id <> other")
               .groupBy("business_id", "lat", "lon", "other").agg(F.min(metres).alias("distance_m")))
        by_distance = Window.partitionBy("business_id", "lat", "lon").orderBy("distance_m", "other")
        met = materialize(met.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k))
        if side < _WHOLE_SPHERE:
            # Nothing within this distance lies outside the cubes; a metre is spared for rounding.
            covered = 2 * EARTH_RADIUS_M * asin(side / 2) - 1
            settled = met.where((F.col("place") == k) & (F.col("distance_m") < covered)).select("business_id", "lat", "lon")
            met = met.join(settled, ["business_id", "lat", "lon"], "left_semi")
            waiting = materialize(waiting.join(settled, ["business_id", "lat", "lon"], "left_anti"))
        met = met.select("business_id", "other", "distance_m")
        found = met if found is None else found.union(met)
        if side < _WHOLE_SPHERE and waiting.isEmpty():
            break
    nearest = Window.partitionBy("business_id").orderBy("distance_m", "other")
    found = (found.groupBy("business_id", "other").agg(F.min("distance_m").alias("distance_m"))
             .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k))
    lists = kinds.groupBy("business_id").agg(F.collect_list("category").alias("own"))
    return (found.join(lists, "business_id").join(lists.select(F.col("business_id").alias("other"), F.col("own").alias("theirs")), "other")
            .select("business_id", "rank", F.col("other").alias("other_business_id"), "distance_m",
                    F.size(F.array_intersect("own", "theirs")).alias("shared_categories")))


def one_spelling_per_city(businesses: DataFrame) -> DataFrame:
    """``businesses`` with clean states and one spelling for each city of a state.

    White space is trimmed and its inner runs become one space; states are upper-cased. Cities
    of one state (null is a state too) that differ only in case get the spelling that most of
    their rows have, the first in binary order among equals. Spellings are counted before they
    are compared, so a city with very many businesses takes a few rows.
    """
    def tidy(name: str) -> Column:
        return F.regexp_replace(F.regexp_replace(name, "[ \\t\\r\\n]+", " "), "^ | $", "")

    columns = businesses.columns
    tidied = businesses.withColumns({"city": tidy("city"), "state": F.upper(tidy("state"))}).withColumn("_key", F.lower("city"))
    spellings = (tidied.where(F.col("city").isNotNull()).groupBy("state", "_key", "city").agg(F.count("*").alias("n"))
                 .groupBy(F.col("state").alias("_state"), F.col("_key").alias("_city"))
                 .agg(F.min(F.struct(-F.col("n"), "city")).getField("city").alias("_spelling")))
    same = F.col("state").eqNullSafe(F.col("_state")) & (F.col("_key") == F.col("_city"))
    return tidied.join(spellings, same, "left").withColumn("city", F.col("_spelling")).select(*columns)
