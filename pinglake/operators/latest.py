"""Latest ping per vehicle (the fleet's current state)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.schemas import POSITION_FIELDS


# Ranks below every real instant: rows without an event time come last.
NO_TIME = -(1 << 62)


def recency(time_col: str = "event_time") -> Column:
    """A never-null ordering key: epoch microseconds, null times below all others."""
    return F.coalesce(F.unix_micros(time_col), F.lit(NO_TIME))


def latest_per_vehicle(silver: DataFrame, columns: tuple[str, ...] = ("speed", "latitude", "longitude")) -> DataFrame:
    """One row per ``vehicle_id`` (null ids are one group): its latest ping.

    The row with the greatest ``event_time`` wins; null times rank below all
    others, so a vehicle whose times are all null still gives a row.  Among
    rows tied on the time, one is taken whole: every ``max_by`` of the
    aggregate shares one ordering key and sees the rows in the same order, so
    all ``columns`` come from the same row.

    Planned as one hash aggregate with a partial step before the shuffle:
    each input partition sends at most one row per vehicle, so a vehicle
    holding a third of all pings costs no more to shuffle than any other, and
    no task sorts its input.
    """
    order = recency()
    picked = [F.max_by(c, order).alias(c) for c in columns]
    return silver.groupBy("vehicle_id").agg(*picked, F.max("event_time").alias("event_time"))


def latest_positions(silver: DataFrame) -> DataFrame:
    """Current position of every vehicle, with coordinates named ``lat``/``lon`` for maps."""
    return (
        latest_per_vehicle(silver, ("speed", "latitude", "longitude"))
        .withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
        .select(*POSITION_FIELDS)
    )


def latest_pings(silver: DataFrame) -> DataFrame:
    """Latest speed and event time of every vehicle."""
    return latest_per_vehicle(silver, ("speed",)).select("vehicle_id", "speed", "event_time")
