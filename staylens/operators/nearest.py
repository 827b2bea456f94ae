"""Exact nearest neighbours on the map, by a join over cells whose size follows the crowd.

Cells form a pyramid of halving sizes. Every spot looks for neighbours in the smallest cell around it
that surely holds enough of them, taken about twice as large and with the eight cells beside it: no neighbour outside
can be nearer than the last one found inside. Points at one spot are alike for all others, so of a crowd at
the same coordinates only as many take part as can be among the neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPHERE_RADIUS_M = 6_371_000
LEAST_CELL_M = 8.0


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere in whole metres (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * SPHERE_RADIUS_M * F.asin(F.least(F.sqrt(h), F.lit(1.0)))).cast("long")


def nearest_neighbours(points: DataFrame, k: int, alike: list[str], value: str, box: tuple, key: str = "id") -> DataFrame:
    """``points`` with ``near``: up to ``k`` nearest other points that agree in the ``alike`` columns.

    ``near`` is an array of (distance, key, value), the nearest first and ties by the smaller key; distances are
    whole metres. ``points`` holds ``key`` (unique), ``latitude``, ``longitude``, the ``alike`` columns and
    ``value``, none null, all inside ``box`` (longitudes, latitudes), which must not cross the date line or hold a
    pole. Distinct spots within one cell of ``LEAST_CELL_M`` are compared with each other.
    """
    lon0, lon1, lat0, lat1 = box
    metre = 180 / math.pi / SPHERE_RADIUS_M
    # cells are as wide as high where the box is narrowest, so nowhere narrower than high
    narrow = min(math.cos(math.radians(lat0)), math.cos(math.radians(lat1)))
    wide = 1.0 if lat0 < 0 < lat1 else max(math.cos(math.radians(lat0)), math.cos(math.radians(lat1)))
    lon_scale = 1 / narrow
    diagonal = math.hypot(1, wide / narrow)
    # so many levels up, a cell is longer than the diagonal of the full one, with room for rounding
    up = max(1, math.ceil(math.log2(diagonal + 0.15)))
    size = max(lat1 - lat0, (lon1 - lon0) / lon_scale, LEAST_CELL_M * metre) * 1.000001
    deepest = max(0, int(math.log2(size / (LEAST_CELL_M * metre))))
    spot, cell = [*alike, "latitude", "longitude"], [*alike, "level", "x", "y"]

    def place(level: Column) -> list[Column]:
        side = F.lit(size) / F.pow(F.lit(2.0), level)
        return [F.floor((F.col("longitude") - lon0) / (side * lon_scale)).alias("x"), F.floor((F.col("latitude") - lat0) / side).alias("y")]

    # a spot goes by the smallest key there, so that pairs of spots and points stay narrow
    ordered = Window.partitionBy(*spot).orderBy(key)
    crowd = points.select(key, value, *spot, F.first(key).over(ordered).alias("spot"), F.row_number().over(ordered).alias("n"))
    few, spots = crowd.where(F.col("n") <= k + 1).drop("spot", "n"), crowd.where(F.col("n") == 1).select("spot", *spot)
    levels = F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("level")
    at_levels = few.select("*", levels).select(key, value, *spot, "level", *place(F.col("level")))
    full = at_levels.groupBy(*cell).agg(F.count("*").alias("n")).where(F.col("n") > k).drop("n")
    looking = spots.select("*", levels).select("spot", *alike, "level", *place(F.col("level"))).join(full, cell).groupBy("spot").agg(F.max("level").alias("level"))
    # all neighbours are as near as the farthest corner of the full cell; without one, everything is looked at
    side = F.lit(size) / F.pow(F.lit(2.0), F.col("level"))

    def farther(part: Column) -> Column:
        """From a place within the cell to its farther side, in sides."""
        return F.greatest(part - F.floor(part), 1 - (part - F.floor(part)))

    corner = F.hypot(farther((F.col("latitude") - lat0) / side), farther((F.col("longitude") - lon0) / (side * lon_scale)) * wide / narrow)
    reach = F.coalesce(corner * side / metre + 1, F.lit(float("inf")))
    looking = spots.join(looking, "spot", "left").select(
        "spot", *spot, reach.alias("reach"), F.greatest(F.coalesce("level", F.lit(0)) - up, F.lit(0)).alias("level"))
    step = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    around = (looking.select("spot", *spot, "reach", "level", *place(F.col("level"))).withColumn("dx", step).withColumn("dy", step)
              .select("spot", *alike, F.col("latitude").alias("from_lat"), F.col("longitude").alias("from_lon"), "reach", "level",
                      (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")))
    distance = great_circle_m(F.col("from_lat"), F.col("from_lon"), F.col("latitude"), F.col("longitude"))
    found = around.join(at_levels, cell).where(distance <= F.col("reach")).select("spot", distance.alias("distance"), key, value)
    best = F.row_number().over(Window.partitionBy("spot").orderBy("distance", key))
    lists = (found.withColumn("n", best).where(F.col("n") <= k + 1).groupBy("spot")
             .agg(F.sort_array(F.collect_list(F.struct("distance", key, value))).alias("near")))
    others = F.slice(F.filter("near", lambda p: p[key] != F.col(key)), 1, k)
    return points.join(spots.join(lists, "spot").drop("spot"), spot).withColumn("near", others)
