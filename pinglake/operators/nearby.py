"""Vehicles that are close to each other now.

Current positions are put into a grid of cubes around the globe, each as wide as the
search radius, so that all pairs within it lie in the same cube or in neighbouring ones.
Cubes, unlike squares of latitude and longitude, need no special care at the poles and
the 180th meridian.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.functions.geo import EARTH_RADIUS_KM, distance_km, located
from pinglake.operators.pings import plausible_pings
from pinglake.operators.runs import known_pings, survivor_order
from pinglake.operators.sizes import small
from pinglake.session import land

RADIUS_M = 1000.0
#: Vehicles of one cube that are compared in one task.
CROWD = 1000
CUBE = ("x", "y", "z")
#: A cube itself and half of its 26 neighbours: each pair of cubes then meets once.
AHEAD = [step for step in itertools.product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]


def last_places(bronze: DataFrame) -> DataFrame:
    """The ``place`` of every known vehicle's newest ping; vehicles whose newest one has none are left out.

    One aggregate with a partial step, so repeats need no shuffle of their own.
    """
    newest = F.struct((-F.col("timestamp")).alias("age"), survivor_order().alias("ping"))
    last = known_pings(plausible_pings(bronze)).groupBy("vehicle_id").agg(F.min(newest)["ping"].alias("ping"))
    return last.select("vehicle_id", "ping.latitude", "ping.longitude").select("vehicle_id", located().alias("place")).where("place IS NOT NULL")


def _cubes(place: Column, width: float) -> list[Column]:
    lat, lon = F.radians(place["latitude"]), F.radians(place["longitude"])
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / width).alias(name) for axis, name in zip(axes, CUBE, strict=True)]


def vehicles_nearby(bronze: DataFrame, radius_m: float = RADIUS_M, crowd: int = CROWD) -> DataFrame:
    """All pairs of vehicles whose current positions are at most ``radius_m`` apart.

    ``vehicle_a`` comes before ``vehicle_b``; each pair appears once, with its great-circle
    ``distance_m``.  Cubes with more than ``crowd`` vehicles are compared in several tasks.
    """
    # The straight line through the globe, with room for rounding.
    width = 2 * math.sin(min(radius_m / 1000 / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-6) + 1e-9
    placed = land(last_places(bronze).select("vehicle_id", "place", *_cubes(F.col("place"), width)), "last-places")
    crowded = land(placed.groupBy(*CUBE).count().where(F.col("count") > crowd), "crowded-cubes")
    parts = small(crowded.select(*CUBE, F.ceil(F.col("count") / crowd).cast("int").alias("parts")))

    one = placed.join(parts, [*CUBE], "left").withColumn("part", F.pmod(F.xxhash64("vehicle_id"), F.coalesce("parts", F.lit(1))))
    one = one.select(*CUBE, "part", F.col("vehicle_id").alias("one"), F.col("place").alias("one_place"))
    steps = F.array(*[F.struct(*[F.lit(s).alias(f"d{c}") for c, s in zip(CUBE, step, strict=True)]) for step in AHEAD])
    other = placed.withColumn("step", F.explode(steps)).select(
        *[(F.col(c) + F.col(f"step.d{c}")).alias(c) for c in CUBE], F.expr("step.dx = 0 AND step.dy = 0 AND step.dz = 0").alias("home"),
        F.col("vehicle_id").alias("other"), F.col("place").alias("other_place"),
    )
    other = other.join(parts, [*CUBE], "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    metres = (distance_km(F.col("one_place"), F.col("other_place")) * 1000).alias("distance_m")
    pairs = one.join(other.drop("parts"), [*CUBE, "part"]).where("NOT home OR one < other")
    return pairs.select(F.least("one", "other").alias("vehicle_a"), F.greatest("one", "other").alias("vehicle_b"), metres).where(F.col("distance_m") <= radius_m)
