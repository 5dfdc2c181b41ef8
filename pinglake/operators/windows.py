"""Gold: speed per vehicle and event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pinglake.schemas import GOLD_FIELDS

DEFAULT_WINDOW = "1 minute"
DEFAULT_WATERMARK = "10 seconds"


def _windowed(silver: DataFrame, window: str) -> DataFrame:
    # One aggregate: partial (map-side) counts and sums per vehicle-minute
    # before the shuffle, so a hot vehicle ships one row per window and input
    # partition, not one row per ping.
    return (
        silver.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", window).alias("window"), F.col("vehicle_id"))
        .agg(
            F.avg("speed").alias("avg_speed"),
            F.count(F.lit(1)).alias("total_pings"),
        )
        .select(
            F.col("window.start").alias("start"),
            F.col("window.end").alias("end"),
            "vehicle_id",
            "avg_speed",
            "total_pings",
        )
    )


def speed_windows(silver: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Mean reported speed and ping count per vehicle and tumbling window.

    Windows are half-open ``[start, end)`` and aligned to the epoch; empty
    windows and rows without an event time give no row; a null ``vehicle_id`` is
    a vehicle too.  The mean is per ping, unweighted and unrounded.
    """
    return _windowed(silver, window).select(*GOLD_FIELDS)


def closed_speed_windows(
    silver: DataFrame,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    watermark_from: DataFrame | None = None,
) -> DataFrame:
    """The windows that an event-time watermark of ``watermark`` has closed.

    The watermark is the newest event time of the whole fleet less the delay;
    a window is closed when its end is at most the watermark.  This is what the
    gold stream has appended once it has read the same silver rows, so it
    rebuilds the stored gold layer in batch.  The watermark is a scalar
    subquery (one global maximum, partially aggregated per task), so it reaches
    the executors as a literal; the filter on ``end`` is on a grouping
    expression, so Spark applies it before the windows are aggregated and
    open windows are never shuffled.

    ``watermark_from`` is any frame with silver's set of event times (default:
    silver).  The plausible bronze rows before de-duplication have the same set,
    since each kept row's time comes from its de-duplication key; taking the
    maximum there needs no shuffle.
    """
    source = silver if watermark_from is None else watermark_from
    cutoff = source.select((F.max("event_time") - F.expr(f"INTERVAL {watermark}")).alias("cutoff")).scalar()
    return _windowed(silver, window).where(F.col("end") <= cutoff).select(*GOLD_FIELDS)
