"""Traffic and speeding reports: each vehicle's latest ping with its driver.

The driver key of a vehicle is ``n % modulus + 1``, so every vehicle of the
fleet maps to one of at most ``2 * modulus - 1`` keys.  A plain shuffle join on
that key would send the whole fleet to a handful of tasks.  Instead the
registry is first cut to the users those keys can reach (a pushed-down range
filter on ``user_id``); that side holds at most ``2 * modulus - 1`` users per
registry snapshot, a bound that does not grow with the fleet.  Its row count is
checked, and only then is it broadcast; past the limit the join salts the
vehicle side over ``salt_buckets`` tasks and replicates the drivers to match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.functions.keys import DEFAULT_MODULUS, driver_key, driver_key_range
from pinglake.operators.latest import latest_pings

DEFAULT_SPEED_LIMIT = 80
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_SALT_BUCKETS = 64


def reachable_drivers(users: DataFrame, modulus: int = DEFAULT_MODULUS, *keep: str) -> DataFrame:
    """The registry rows whose ``user_id`` some driver key can equal, with the columns ``keep`` besides."""
    low, high = driver_key_range(modulus)
    return users.where(F.col("user_id").between(low, high)).select("user_id", "name", "address", *keep)


def join_drivers(
    vehicles: DataFrame,
    drivers: DataFrame,
    key: Column,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Inner join of ``vehicles`` to ``drivers`` on ``key == user_id``.

    ``drivers`` is broadcast when it has at most ``broadcast_rows`` rows
    (counted, not estimated); otherwise both sides are salted so that a hot key
    spreads over ``salt_buckets`` tasks.  Null keys and keys without a driver
    give no row; a vehicle meets every registry row of its driver.
    """
    keyed = vehicles.withColumn("_driver_key", key.cast("long"))
    small = drivers.limit(broadcast_rows + 1).count() <= broadcast_rows
    if small:
        return keyed.join(F.broadcast(drivers), keyed["_driver_key"] == drivers["user_id"], "inner")
    salted = keyed.withColumn(
        "_salt", F.pmod(F.xxhash64("vehicle_id", "event_time"), F.lit(salt_buckets))
    )
    spread = drivers.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(
        spread,
        (salted["_driver_key"] == spread["user_id"]) & (salted["_salt"] == spread["_salt"]),
        "inner",
    )


def with_drivers(
    pings: DataFrame,
    users: DataFrame,
    modulus: int = DEFAULT_MODULUS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Report rows: every ping with each registry row of its vehicle's driver."""
    drivers = reachable_drivers(users, modulus)
    joined = join_drivers(pings, drivers, driver_key("vehicle_id", modulus), broadcast_rows)
    return joined.select(
        "vehicle_id",
        F.col("name").alias("driver_name"),
        F.col("speed").alias("current_speed_kmh"),
        "address",
        "event_time",
    )


def traffic_report(
    silver: DataFrame,
    users: DataFrame,
    modulus: int = DEFAULT_MODULUS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Each vehicle's latest ping joined to its driver, newest first.

    ``users`` is any set of registry rows (one snapshot, or every snapshot
    stacked, in which case a vehicle appears once per snapshot of its driver).
    Vehicles may share a driver; vehicles without a number or without a
    matching driver are absent.
    """
    rows = with_drivers(latest_pings(silver), users, modulus, broadcast_rows)
    return rows.orderBy(F.desc_nulls_last("event_time"), F.asc("vehicle_id"))


def speeding_report(
    silver: DataFrame,
    users: DataFrame,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    modulus: int = DEFAULT_MODULUS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of the traffic report whose latest speed is strictly above ``speed_limit``.

    The limit is tested on the latest ping only, after it is chosen: a vehicle
    that sped earlier but not in its latest ping is absent.  Fastest first.
    """
    rows = with_drivers(latest_pings(silver), users, modulus, broadcast_rows)
    return rows.where(F.col("current_speed_kmh") > F.lit(speed_limit)).orderBy(
        F.desc("current_speed_kmh"), F.desc_nulls_last("event_time"), F.asc("vehicle_id")
    )


def violation_count(report: DataFrame) -> DataFrame:
    """One row: the number of report rows and whether there are any."""
    return report.agg(F.count(F.lit(1)).alias("violations")).select(
        "violations", (F.col("violations") > 0).alias("has_violations")
    )
