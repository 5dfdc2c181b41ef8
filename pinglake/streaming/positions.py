"""Current fleet positions kept up to date as silver grows.

Instead of rereading all of silver, a streaming aggregate keeps one state row per
vehicle: its ping of the greatest event time, the earliest micro-batch's among equals.
So a late or equally new ping changes nothing.  At each trigger the vehicles whose
position changed are published as one partition of a changelog folder.  At intervals
the changelog is folded into a snapshot; the current positions are the newest snapshot
and the changes after it.

``start_position_changelog`` reads bronze instead and publishes what each ingestion
batch changed, however many of them one trigger takes up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pinglake.operators.latest import NO_TIME, recency
from pinglake.operators.pings import plausible_pings, with_event_time
from pinglake.schemas import POSITION_FIELDS, SILVER
from pinglake.streaming.changelog import SNAPSHOT_EVERY, Changelog
from pinglake.streaming.sinks import AS_SOON_AS_POSSIBLE, last_versions

_TYPES = {"lat": "latitude", "lon": "longitude"}
CHANGE = T.StructType(
    [T.StructField(n, SILVER[_TYPES.get(n, n)].dataType) for n in POSITION_FIELDS]
    + [T.StructField("batch_time", T.TimestampType()), T.StructField("batch_id", T.LongType())]
)


def position_changes(silver: DataFrame) -> DataFrame:
    """From a silver stream, each micro-batch's changed vehicles with their new position (update mode)."""
    earliest = F.struct(recency(), -F.unix_micros("batch_time"))
    picked = {"speed": "speed", "lat": "latitude", "lon": "longitude", "event_time": "event_time"}
    latest = silver.withColumn("batch_time", F.current_timestamp()).groupBy("vehicle_id").agg(
        *[F.max_by(c, earliest).alias(n) for n, c in picked.items()],
        F.max_by("batch_time", earliest).alias("batch_time"),
    )
    return latest.where(F.col("batch_time") == F.current_timestamp()).select(*POSITION_FIELDS, "batch_time")


def _newest(pings: pd.DataFrame) -> pd.DataFrame:
    """The newest ping of each vehicle and ingestion batch."""
    return pings.sort_values("recency", kind="stable").drop_duplicates(["vehicle_id", "batch"], keep="last")


def _combine(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        yield _newest(part)


def _advances(vehicle: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One vehicle's batches that hold a newer ping than all before; its state is the newest recency."""
    newest = None
    for part in parts:
        newest = _newest(part if newest is None else pd.concat([newest, part]))
    newest = newest.sort_values("batch")
    seen = state.get[0] if state.exists else -(1 << 63)
    before = newest["recency"].cummax().shift(fill_value=seen).clip(lower=seen)
    state.update((max(seen, int(newest["recency"].max())),))
    yield newest[newest["recency"] > before]


def batch_position_changes(bronze: DataFrame) -> DataFrame:
    """From a bronze stream, a vehicle's new position for each ingestion batch that changed it.

    A batch (the rows of one ``ingestion_time``) changes a position if it holds a plausible
    ping newer than all of the vehicle's before it, so repeats never do.  Each task first
    combines its pings, so a busy vehicle sends a few rows for each batch to its state.
    """
    # Coordinates travel as text: pandas cannot tell null from NaN.
    pings = with_event_time(plausible_pings(bronze)).select(
        "vehicle_id", "speed", F.col("latitude").cast("string").alias("lat"), F.col("longitude").cast("string").alias("lon"),
        recency().alias("recency"), F.unix_micros("ingestion_time").alias("batch"),
    )
    changes = pings.mapInPandas(_combine, pings.schema).groupBy("vehicle_id").applyInPandasWithState(
        _advances, pings.schema, "newest long", "append", GroupStateTimeout.NoTimeout
    )
    timed = F.when(F.col("recency") != F.lit(NO_TIME), F.timestamp_micros("recency"))
    return changes.select(
        "vehicle_id", "speed", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"),
        timed.alias("event_time"), F.timestamp_micros("batch").alias("batch_time"),
    )


def _changelog(path: str) -> Changelog:
    return Changelog(path, CHANGE, ("vehicle_id",), ("batch_id", "batch_time"))


def start_latest_positions(
    silver: DataFrame,
    changelog_path: str,
    checkpoint: str,
    trigger: dict | None = AS_SOON_AS_POSSIBLE,
    name: str | None = "latest_positions",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Publish each micro-batch's changed vehicles; fold the changelog into a snapshot every ``snapshot_every`` micro-batches."""
    return _changelog(changelog_path).start(position_changes(silver), "update", checkpoint, trigger, name, snapshot_every)


def start_position_changelog(
    bronze: DataFrame,
    changelog_path: str,
    checkpoint: str,
    trigger: dict | None = AS_SOON_AS_POSSIBLE,
    name: str | None = "position_changelog",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Publish the position changes of every ingestion batch, with snapshots as ``start_latest_positions`` makes them.

    Ingestion batches must arrive in order; one may be spread over several triggers.
    """
    return _changelog(changelog_path).start(batch_position_changes(bronze), "append", checkpoint, trigger, name, snapshot_every)


def position_changelog(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Every published change: the vehicle, its new position and the time of the batch that brought it."""
    return last_versions(_changelog(changelog_path).changes(spark), ["vehicle_id", "batch_time"], [*POSITION_FIELDS, "batch_time"])


def current_positions(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The newest published position of every vehicle."""
    return _changelog(changelog_path).newest(spark).select(*POSITION_FIELDS)
