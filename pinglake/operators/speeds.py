"""Speed percentiles from small stored summaries, and speeding figures with subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from pinglake.functions.keys import DEFAULT_MODULUS, driver_key
from pinglake.operators.reports import DEFAULT_SPEED_LIMIT, reachable_drivers
from pinglake.operators.runs import settled_pings

#: Size of a KLL sketch; at 400 a rank is off by about 0.7 percent at most.
SKETCH_SIZE = 400
PERCENTILES = {"p50_kmh": 0.50, "p85_kmh": 0.85, "p95_kmh": 0.95}


def hourly_speeds(bronze: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per vehicle and UTC hour of its silver pings: their number and a sketch of their speeds.

    Pings without an event time are in no hour.  Store it partitioned by ``day``.
    """
    timed = settled_pings(bronze).where("event_time IS NOT NULL")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    sums = timed.groupBy("vehicle_id", hour.alias("hour")).agg(
        F.count("*").alias("pings"), F.kll_sketch_agg_bigint(F.col("speed").cast("long"), F.lit(sketch_size)).alias("speeds")
    )
    return sums.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int")))


def speed_percentiles(summaries: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Each vehicle's pings and 50th, 85th and 95th percentile of speed from ``start`` up to ``end``.

    Both are whole UTC hours; without them the span is open.  Only the stored summaries
    are read, and of those only the days of the span.
    """
    for limit, name in ((start, "start"), (end, "end")):
        if limit is not None and (limit.tzinfo is None or limit.timestamp() % 3600):
            raise ValueError(f"{name} must be a whole hour with a time zone")
    if start is not None:
        summaries = summaries.where((F.col("day") >= F.lit(start.astimezone(dt.timezone.utc).date())) & (F.col("hour") >= F.lit(start)))
    if end is not None:
        summaries = summaries.where((F.col("day") <= F.lit(end.astimezone(dt.timezone.utc).date())) & (F.col("hour") < F.lit(end)))
    merged = summaries.groupBy("vehicle_id").agg(F.sum("pings").alias("pings"), F.kll_merge_agg_bigint("speeds", F.lit(sketch_size)).alias("speeds"))
    return merged.select("vehicle_id", "pings", *[F.kll_sketch_get_quantile_bigint("speeds", F.lit(q)).cast("int").alias(n) for n, q in PERCENTILES.items()])


def speeding_subtotals(bronze: DataFrame, users: DataFrame, speed_limit: int = DEFAULT_SPEED_LIMIT, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Speeding pings by driver, UTC hour of day and speed band, with all subtotals and the grand total.

    ``users`` is one registry extract; vehicles whose driver it lacks are left out.  ``level``
    tells what a row is totalled over: 4 for the driver, 2 for the hour, 1 for the band,
    added up.  A null hour at a level that is not totalled over it means an unknown time.
    """
    # Speeds repeat little more than vehicles do, so the cube starts from few rows.
    fast = settled_pings(bronze).where(F.col("speed") > speed_limit).select(
        driver_key("vehicle_id", modulus).cast("long").alias("user_id"), F.pmod(F.floor(F.unix_seconds("event_time") / 3600), F.lit(24)).cast("int").alias("hour"),
        (F.floor(F.col("speed") / 10) * 10).cast("int").alias("speed_band"), "vehicle_id", "speed",
    )
    sums = fast.groupBy("user_id", "hour", "speed_band", "vehicle_id").agg(F.count("*").alias("pings"), F.max("speed").alias("top"))
    # At most 2 * modulus - 1 drivers can be reached, whatever the registry's size.
    known = sums.join(F.broadcast(reachable_drivers(users, modulus).select("user_id").distinct()), "user_id", "left_semi")
    cube = known.cube("user_id", "hour", "speed_band").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("pings").alias("pings"), F.count_distinct("vehicle_id").alias("vehicles"), F.max("top").alias("max_speed_kmh")
    )
    # Without any row, the grand total would stand alone.
    return cube.where("pings > 0").select("level", "user_id", "hour", "speed_band", "pings", "vehicles", "max_speed_kmh")
