"""Unbroken runs of a vehicle's pings: trips, and stretches of speeding.

A run is a longest possible series of pings, in timestamp order, of the same kind and
with no long gap.  One vehicle may hold a third of all pings, so no task reads a whole
vehicle: its pings are cut into slices of time, each slice is cut into pieces of runs,
and only the first and last piece of each slice are then joined across slices.  What one
task reads of a vehicle there grows with the time covered, not with its pings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pinglake.functions.geo import distance_km, located
from pinglake.functions.keys import DEFAULT_MODULUS, driver_key
from pinglake.operators.pings import DEFAULT_MAX_SPEED, plausible_pings, timed_key, with_event_time
from pinglake.operators.reports import DEFAULT_SPEED_LIMIT, join_drivers, reachable_drivers

TRIP_GAP = 300
SPEEDING_GAP = 60
SLICE_SECONDS = 900


def survivor_order() -> Column:
    """The order in which the first of several pings survives: lowest speed, then latitude, then
    longitude (NaN after all numbers, null last)."""
    return F.struct("speed", F.isnull("latitude").alias("no_lat"), "latitude", F.isnull("longitude").alias("no_lon"), "longitude")


def settled_pings(bronze: DataFrame, max_speed: int = DEFAULT_MAX_SPEED) -> DataFrame:
    """Silver with its raw timestamp and a fixed survivor among pings that share vehicle and timestamp."""
    kept = plausible_pings(bronze, max_speed).groupBy("vehicle_id", timed_key("timestamp").alias("timestamp")).agg(F.min(survivor_order()).alias("p"))
    return with_event_time(kept.select("vehicle_id", "timestamp", "p.speed", "p.latitude", "p.longitude"))


def known_pings(bronze: DataFrame) -> DataFrame:
    """The rows with a vehicle and an event time."""
    return with_event_time(bronze).where("vehicle_id IS NOT NULL AND event_time IS NOT NULL")


def slowest_pings(bronze: DataFrame, max_speed: int = DEFAULT_MAX_SPEED) -> DataFrame:
    """``settled_pings`` of a known vehicle and time only."""
    return settled_pings(known_pings(bronze), max_speed)


def sliced_pings(pings: DataFrame, kind: Column, max_gap: int, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``pings`` with their ``slice`` of time and the ``piece`` of a run within it, from 1."""
    second = F.unix_seconds("event_time")
    rows = pings.select("vehicle_id", "timestamp", "speed", second.alias("at"), kind.alias("kind"), located().alias("place"))
    rows = rows.withColumn("slice", F.floor(F.col("at") / slice_seconds))
    in_slice = Window.partitionBy("vehicle_id", "slice").orderBy("timestamp")
    before = F.lag(F.struct("at", "kind")).over(in_slice)
    breaks = before.isNull() | (F.col("at") - before["at"] > max_gap) | (F.col("kind") != before["kind"])
    return rows.withColumn("breaks", breaks.cast("int")).withColumn("piece", F.sum("breaks").over(in_slice))


def run_pieces(sliced: DataFrame, max_gap: int) -> DataFrame:
    """The pieces of ``sliced_pings``, numbered by the ``run`` they belong to.

    ``alone`` names a piece that is a whole run by itself; ``run`` counts the others.
    """
    in_slice = Window.partitionBy("vehicle_id", "slice").orderBy("timestamp")
    seen = F.when(F.col("place").isNotNull(), F.struct("piece", "place"))
    last_seen = F.last(seen, ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, -1))
    leg = F.when(last_seen["piece"] == F.col("piece"), distance_km(last_seen["place"], F.col("place")))
    placed = F.when(F.col("place").isNotNull(), F.col("timestamp"))
    pieces = sliced.withColumn("leg", leg).groupBy("vehicle_id", "slice", "piece").agg(
        F.first("kind").alias("kind"), F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("pings"),
        F.max("speed").alias("top"), F.sum("leg").alias("km"), F.count("place").alias("places"),
        F.min_by("place", placed).alias("enter"), F.max_by("place", placed).alias("leave"),
    )

    # Pieces inside a slice are whole and stand alone; those at its ends may go on.
    last_piece = F.max("piece").over(Window.partitionBy("vehicle_id", "slice"))
    inner = (F.col("piece") > 1) & (F.col("piece") < last_piece)
    pieces = pieces.withColumn("alone", F.when(inner, F.struct("slice", "piece"))).where(F.col("kind") | F.col("alone").isNull())
    across = Window.partitionBy("vehicle_id", "alone").orderBy("slice", "piece")
    before = F.lag(F.struct("slice", "kind", "end")).over(across)
    breaks = (
        before.isNull() | (before["slice"] == F.col("slice")) | (before["kind"] != F.col("kind"))
        | (F.col("start") - before["end"] > max_gap)
    )
    runs = pieces.withColumn("breaks", breaks.cast("int")).withColumn("run", F.sum("breaks").over(across))
    left = F.when(F.col("leave").isNotNull(), F.struct("run", "leave"))
    last_left = F.last(left, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    link = F.when(last_left["run"] == F.col("run"), distance_km(last_left["leave"], F.col("enter")))
    km = F.coalesce("km", F.lit(0.0)) + F.coalesce(link, F.lit(0.0))
    return runs.withColumn("km", km).where("kind")


def ping_runs(pings: DataFrame, kind: Column, max_gap: int, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per run of ``pings`` (as ``slowest_pings`` gives them) for which ``kind`` holds.

    Within a run each ping comes at most ``max_gap`` seconds after the one before, and
    none for which ``kind`` does not hold lies between.  ``distance_km`` joins successive
    positions and skips pings without a usable one; ``origin`` and ``destination`` are the
    first and last of the ``places`` usable ones.
    """
    placed = F.when(F.col("places") > 0, F.col("slice"))
    pieces = run_pieces(sliced_pings(pings, kind, max_gap, slice_seconds), max_gap)
    return pieces.groupBy("vehicle_id", "alone", "run").agg(
        F.timestamp_seconds(F.min("start")).alias("start_time"), F.timestamp_seconds(F.max("end")).alias("end_time"),
        F.sum("pings").alias("pings"), F.max("top").alias("max_speed_kmh"), F.sum("km").alias("distance_km"),
        F.sum("places").alias("places"), F.min_by("enter", placed).alias("origin"), F.max_by("leave", placed).alias("destination"),
    ).drop("alone", "run")


def vehicle_trips(bronze: DataFrame, max_gap: int = TRIP_GAP) -> DataFrame:
    """Each vehicle's trips: pings at most ``max_gap`` seconds apart, a single one included."""
    return ping_runs(slowest_pings(bronze), F.lit(True), max_gap)


def speeding_episodes(
    bronze: DataFrame,
    extracts: DataFrame,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    max_gap: int = SPEEDING_GAP,
    modulus: int = DEFAULT_MODULUS,
) -> DataFrame:
    """Every stretch of pings above ``speed_limit``, with the driver as registered then.

    The driver comes from the newest registry extract up to the day (UTC) the stretch
    began, or from the first extract if none is that old.  Vehicles whose driver that
    extract does not hold give no row.
    """
    key = driver_key("vehicle_id", modulus)
    runs = ping_runs(slowest_pings(bronze).where(key.isNotNull()), F.col("speed") > speed_limit, max_gap)
    days = extracts.select(F.array_sort(F.collect_set("snapshot_date"))).scalar()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("start_time") / 86400).cast("int"))
    dated = runs.withColumn("days", days).withColumn(
        "extract", F.coalesce(F.array_max(F.filter("days", lambda d: d <= day)), F.array_min("days"))
    )
    drivers = reachable_drivers(extracts, modulus, "snapshot_date")
    joined = join_drivers(dated.withColumnRenamed("start_time", "event_time"), drivers, key)
    return joined.where(F.col("extract") == F.col("snapshot_date")).select(
        "vehicle_id", F.col("name").alias("driver_name"), "address", F.col("event_time").alias("start_time"), "end_time", "max_speed_kmh", "pings"
    )
