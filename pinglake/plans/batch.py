"""Batch jobs of the lake over a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; nothing runs
until the caller acts on it, except where a job must land a layer first (then
it writes under the session's shared checkpoint folder and returns what it
wrote).  The tables are:

* ``gps_messages``: raw records of the GPS topic (``value`` bytes);
* ``bronze_pings``: pings an earlier ingest landed, with their micro-batch stamp;
* ``users``: the driver registry as it is now;
* ``users_extracts``: the daily full copies of the registry, by ``snapshot_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pinglake import operators as ops
from pinglake.functions.keys import driver_key
from pinglake.functions.text import one_line
from pinglake.functions.time import event_time
from pinglake.plans.tables import Tables
from pinglake.schemas import BRONZE, GOLD, SILVER, USER_SNAPSHOT
from pinglake.session import new_run_dir
from pinglake.sources.erasure import erase_driver as erase
from pinglake.sources.layers import layer_schema as stored_schema, read_layer
from pinglake.sources.registry import newest_snapshot, snapshot_history, write_snapshot
from pinglake.streaming.lake import LakePaths


# --- bronze -----------------------------------------------------------------


def parse_messages(spark: SparkSession, tables_dir: str, ingestion_time: Column | None = None) -> DataFrame:
    """Raw GPS messages parsed into bronze rows, all stamped with one ingestion time."""
    return ops.parse_pings(Tables(spark, tables_dir).gps_messages(), ingestion_time)


def encode_ping_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze pings encoded back into topic messages, for replay or republishing."""
    return ops.encode_pings(Tables(spark, tables_dir).bronze_pings())


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze ping's raw timestamp with its whole-second event time."""
    return Tables(spark, tables_dir).bronze_pings().select("timestamp", event_time("timestamp").alias("event_time"))


def plausible_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze pings with a present speed below the plausibility limit."""
    return ops.plausible_pings(Tables(spark, tables_dir).bronze_pings())


def driver_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in driver key of every distinct vehicle id seen in bronze."""
    ids = Tables(spark, tables_dir).bronze_pings().select("vehicle_id").where(F.col("vehicle_id").isNotNull())
    return ids.distinct().select("vehicle_id", driver_key("vehicle_id").alias("driver_key"))


# --- silver -----------------------------------------------------------------


def clean_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to silver: event time, plausible speed, one row per vehicle and raw timestamp."""
    return Tables(spark, tables_dir).silver()


def messages_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of silver straight from raw messages: parse, then clean."""
    return ops.clean_pings(parse_messages(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the messages that cleaning throws away, with the reason, for repair and replay."""
    folder = new_run_dir(spark, "quarantine")
    ops.rejected_messages(Tables(spark, tables_dir).gps_messages()).write.parquet(folder)
    return spark.read.parquet(folder)


def latest_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest silver speed and event time of every vehicle."""
    return ops.latest_pings(Tables(spark, tables_dir).latest_source())


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every vehicle, for the fleet map."""
    return ops.latest_positions(Tables(spark, tables_dir).latest_source())


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles ever seen, the newest ping's speed and the number of silver pings."""
    return ops.fleet_kpis(Tables(spark, tables_dir).silver())


def active_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles ever seen in silver.

    Silver holds exactly the vehicle ids of the plausible bronze rows, so the
    sketch is built from those: each task merges one sketch, with no shuffle.
    """
    return ops.active_vehicles_approx(Tables(spark, tables_dir).timed_bronze())


def recent_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest silver pings of the fleet (de-duplicating only the newest slice of bronze)."""
    return ops.recent_pings_from_bronze(Tables(spark, tables_dir).bronze_pings())


def late_pings_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver pings the gold stream leaves out because their window had closed on arrival."""
    return ops.late_pings(Tables(spark, tables_dir).bronze_pings())


# --- gold -------------------------------------------------------------------


def speed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and ping count per vehicle and minute over all of silver."""
    return ops.speed_windows(Tables(spark, tables_dir).silver())


def speed_windows_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold layer as the stream stores it: only windows the watermark has closed."""
    tables = Tables(spark, tables_dir)
    return ops.closed_speed_windows(tables.silver(), watermark_from=tables.timed_bronze())


def recent_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest rows of the stored gold layer."""
    return ops.recent_windows(speed_windows_closed(spark, tables_dir))


def recent_stored_windows(spark: SparkSession, gold_path: str, n: int = 10) -> DataFrame:
    """The ``n`` newest rows of a gold folder; empty when gold has not been written yet."""
    return ops.recent_windows(read_layer(spark, gold_path, GOLD, missing_ok=True), n)


# --- inspection -------------------------------------------------------------


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of bronze, silver and gold."""
    tables = Tables(spark, tables_dir)
    silver = tables.silver()
    return ops.layer_counts(
        {
            "bronze": tables.bronze_pings(),
            "silver": silver,
            "gold": ops.closed_speed_windows(silver, watermark_from=tables.timed_bronze()),
        }
    )


def layer_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any five bronze rows, for a look at what landed."""
    return ops.preview(Tables(spark, tables_dir).bronze_pings())


def layer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze schema as stored in its files, one row per column."""
    return ops.schema_table(spark, stored_schema(spark, Tables(spark, tables_dir).path("bronze_pings")))


# --- registry ---------------------------------------------------------------


def one_line_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry addresses with every line feed replaced by a comma and a space."""
    return Tables(spark, tables_dir).users().select("user_id", one_line("address").alias("address"))


def users_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry extract stacked, a user once per day extracted."""
    return Tables(spark, tables_dir).users_extracts().select(*[f.name for f in USER_SNAPSHOT.fields])


def users_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the newest registry extract."""
    return newest_snapshot(users_all_snapshots(spark, tables_dir))


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was registered how, from when to when, from the daily registry extracts."""
    return snapshot_history(users_all_snapshots(spark, tables_dir))


def users_snapshot_extract(
    spark: SparkSession, tables_dir: str, snapshot_date: dt.date | None = None
) -> DataFrame:
    """Extract the whole registry as the dated snapshot of a fresh bronze users folder."""
    paths = LakePaths(new_run_dir(spark, "users-extract"))
    day = write_snapshot(Tables(spark, tables_dir).users(), paths.users, snapshot_date)
    landed = spark.read.schema(USER_SNAPSHOT).parquet(paths.users)
    return landed.where(F.col("snapshot_date") == F.lit(day))


def erase_driver(spark: SparkSession, tables_dir: str, user_id: int = 3) -> DataFrame:
    """All four layers rewritten without one driver; returns how many rows went and how many stayed."""
    tables, root = Tables(spark, tables_dir), new_run_dir(spark, "erasure")
    layers = {"users": tables.users_extracts(), "bronze": tables.bronze_pings(), "silver": tables.silver(), "gold": speed_windows_closed(spark, tables_dir)}
    return erase(spark, layers, {name: f"{root}/{name}" for name in layers}, user_id)


# --- reports ----------------------------------------------------------------


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's latest ping with its driver from every registry extract, newest first."""
    tables = Tables(spark, tables_dir)
    return ops.traffic_report(tables.latest_source(), tables.users_extracts())


def speeding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose latest ping is above the limit, with drivers from every extract."""
    tables = Tables(spark, tables_dir)
    return ops.speeding_report(tables.latest_source(), tables.users_extracts())


def traffic_report_latest_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic report against the newest registry extract only."""
    tables = Tables(spark, tables_dir)
    return ops.traffic_report(tables.latest_source(), newest_snapshot(tables.users_extracts()))


def speeding_report_latest_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding report against the newest registry extract only."""
    tables = Tables(spark, tables_dir)
    return ops.speeding_report(tables.latest_source(), newest_snapshot(tables.users_extracts()))


def speeding_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of speeding in the landed history, with the driver as registered then."""
    tables = Tables(spark, tables_dir)
    return ops.speeding_episodes(tables.bronze_pings(), tables.users_extracts())


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips, with time span, distance driven and top speed."""
    return ops.vehicle_trips(Tables(spark, tables_dir).bronze_pings()).select(
        "vehicle_id", "start_time", "end_time", "pings", "max_speed_kmh", "distance_km"
    )


def trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips go from each area of the city to each other one, how long and how far."""
    return ops.trip_flows(Tables(spark, tables_dir).bronze_pings())


def trip_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's route with as few positions as show it to within 20 metres."""
    return ops.trip_routes(Tables(spark, tables_dir).bronze_pings())


def heat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic heat map with small cells where many pings are."""
    return ops.heat_map(Tables(spark, tables_dir).bronze_pings())


def vehicles_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of vehicles that are within a kilometre of each other now."""
    return ops.vehicles_nearby(Tables(spark, tables_dir).bronze_pings())


def speed_percentiles(spark: SparkSession, tables_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Typical and high speeds of each vehicle over a span of hours, from stored hourly summaries."""
    folder = new_run_dir(spark, "hourly-speeds")
    ops.hourly_speeds(Tables(spark, tables_dir).bronze_pings()).write.partitionBy("day").parquet(folder)
    stored = "vehicle_id string, hour timestamp, pings long, speeds binary, day date"
    return ops.speed_percentiles(spark.read.schema(stored).parquet(folder), start, end)


def speeding_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding figures by driver, hour of day and speed band, with every subtotal."""
    tables = Tables(spark, tables_dir)
    return ops.speeding_subtotals(tables.bronze_pings(), newest_snapshot(tables.users_extracts()))


def violation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the speeding report has, and whether there are any."""
    return ops.violation_count(speeding_report(spark, tables_dir))


def speeding_report_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: land bronze and silver from raw messages, then the speeding report."""
    tables = Tables(spark, tables_dir)
    paths = LakePaths(new_run_dir(spark, "messages-report"))
    ops.parse_pings(tables.gps_messages()).write.parquet(paths.bronze)
    ops.clean_pings(spark.read.schema(BRONZE).parquet(paths.bronze)).write.parquet(paths.silver)
    silver = spark.read.schema(SILVER).parquet(paths.silver)
    return ops.speeding_report(silver, tables.users_extracts())
