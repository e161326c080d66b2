"""The nearest points of one table for every point of another, by distance on the Earth."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.operators.query import EARTH_RADIUS_M
from tagspark.sources.state import write_state


def _on_sphere() -> list[Column]:
    lon, lat = F.radians("lon"), F.radians("lat")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _distance_m() -> Column:
    """Great-circle distance between the points (lon, lat) and (to_lon, to_lat), in metres."""
    lat, to_lat = F.radians("lat"), F.radians("to_lat")
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    a = half("lat", "to_lat") + F.cos(lat) * F.cos(to_lat) * half("lon", "to_lon")
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest(points: DataFrame, targets: DataFrame, count: int = 3, key: str = "_id") -> DataFrame:
    """``(key, rank, target, distance_m)``: the ``count`` nearest ``targets`` of every point, but itself.

    Both tables have ``key``, ``lon`` and ``lat`` in degrees; rows without a place take no part.
    Equal distances are ranked by the target's key.

    Places are points on a sphere in space, cut into cubes, so neither the date line nor the poles
    are edges. A point meets the targets of its own cube and of those around it. It is done if enough
    of them are within a cube's width, as nothing nearer can be elsewhere; the others go on with
    cubes four times as wide, until these hold the whole sphere.
    """
    placed = lambda df: df.select(F.col(key).alias("key"), F.col("lon").cast("double"), F.col("lat").cast("double")).where("NOT isnan(lon) AND NOT isnan(lat)").select("*", *_on_sphere())
    left, goals = placed(points), write_state(placed(targets), "targets").withColumnRenamed("key", "target")
    width = math.sqrt(4 * math.pi / max(goals.count(), 1)) / 16
    around = F.array(*[F.struct(*[F.lit(d).cast("bigint").alias(n) for n, d in zip("ijk", (a, b, c))]) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    done = []
    while True:
        cube = [F.floor(F.col(axis) / width).alias(n) for axis, n in zip("xyz", "ijk")]
        cells = goals.select("target", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), *cube)
        near = left.select("key", "lon", "lat", *cube, F.explode(around).alias("d"))
        near = near.select("key", "lon", "lat", *[(F.col(n) + F.col(f"d.{n}")).alias(n) for n in "ijk"]).join(cells, ["i", "j", "k"]).where("key <> target")
        ranked = near.select("key", "target", _distance_m().alias("distance_m"))
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("distance_m", "target"))).where(F.col("rank") <= count)
        if width >= 2:
            done.append(write_state(ranked, "nearest"))
            break
        # A cube's width in a straight line is this far on the surface; a little less is safe.
        reach = 2 * EARTH_RADIUS_M * math.asin(min(1.0, width / 2)) * (1 - 1e-9)
        found = write_state(ranked.where(F.col("distance_m") < reach), "nearest")
        full = found.where(F.col("rank") == count).select("key")
        done.append(found.join(full, "key", "left_semi"))
        left = write_state(left.join(full, "key", "left_anti"), "places-left")
        width *= 4
    rows = reduce(DataFrame.unionByName, done)
    return rows.select(F.col("key").alias(key), F.col("rank").cast("bigint").alias("rank"), "target", "distance_m")
