"""Late pings: silver rows that the gold stream leaves out.

The gold stream keeps a window open until the watermark (the newest event time
it has seen, less the delay) passes the window's end; a ping that arrives after
that is dropped from gold while it stays in silver.  This batch job replays
that rule over the bronze landing order: each bronze micro-batch (its
``ingestion_time``) that adds silver rows is taken as one gold micro-batch.

A window is closed at the end of the micro-batch whose watermark passes its
end, so a ping is dropped when its window was closed by an earlier micro-batch:
its late-row check uses the watermark of the previous micro-batch, that is the
newest event time of all micro-batches before that one, less the delay.  (A
ping in the very next micro-batch after the one that moved the watermark still
counts, as the stream behaves when micro-batches follow each other without an
empty one in between.)

The running maximum over micro-batches is computed in two levels so that no
task holds the whole history: within each landing day (a window partitioned by
day), and across days (one small row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pinglake.operators.pings import DEFAULT_MAX_SPEED, plausible_pings, timed_key, with_event_time
from pinglake.operators.windows import DEFAULT_WATERMARK, DEFAULT_WINDOW
from pinglake.session import land


def first_arrivals(bronze: DataFrame, max_speed: int = DEFAULT_MAX_SPEED) -> DataFrame:
    """Silver rows as a stream would keep them: the first landed row of each key."""
    keyed = (
        with_event_time(bronze)
        .transform(lambda df: plausible_pings(df, max_speed))
        .withColumn("_dedup_ts", timed_key(F.col("timestamp")))
    )
    # Every min_by shares the landing time as its key, so all columns come
    # from one of the first-landed rows.
    landed = F.unix_micros("ingestion_time")
    return keyed.groupBy("vehicle_id", "_dedup_ts").agg(
        *[F.min_by(c, landed).alias(c) for c in ("speed", "latitude", "longitude", "event_time")],
        F.min("ingestion_time").alias("arrived"),
    ).select("vehicle_id", "speed", "latitude", "longitude", "event_time", "arrived")


def batch_watermarks(arrivals: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Per micro-batch: the watermark its late rows are checked against.

    That is the newest event time of every micro-batch up to the one two before
    it.  Within a landing day this is a window frame ending two rows back; the
    first micro-batch of a day adds every earlier day but the last micro-batch
    of the day before, the second adds every earlier day.
    """
    in_day = Window.partitionBy("day").orderBy("arrived")
    over_days = Window.orderBy("day")
    batches = (
        arrivals.groupBy("arrived")
        .agg(F.max("event_time").alias("batch_max"))
        .withColumn("day", F.date_trunc("day", "arrived"))
        .withColumn("position", F.row_number().over(in_day))
        .withColumn("two_back", F.max("batch_max").over(in_day.rowsBetween(Window.unboundedPreceding, -2)))
        .withColumn("one_back", F.max("batch_max").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    )
    days = (
        batches.groupBy("day")
        .agg(F.max("batch_max").alias("day_max"), F.max_by("one_back", "arrived").alias("day_max_but_last"))
        .withColumn("before_day", F.max("day_max").over(over_days.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn(
            "before_day_but_last",
            F.greatest(
                F.max("day_max").over(over_days.rowsBetween(Window.unboundedPreceding, -2)),
                F.lag("day_max_but_last").over(over_days),
            ),
        )
        .select("day", "before_day", "before_day_but_last")
    )
    earlier_days = F.when(F.col("position") == 1, F.col("before_day_but_last")).otherwise(F.col("before_day"))
    newest = F.greatest("two_back", earlier_days)
    return batches.join(days, "day", "inner").select(
        "arrived", (newest - F.expr(f"INTERVAL {watermark}")).alias("watermark")
    )


def late_pings(
    bronze: DataFrame,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    max_speed: int = DEFAULT_MAX_SPEED,
) -> DataFrame:
    """Silver pings whose window had closed before their micro-batch arrived.

    The first arrivals are landed once, in the shared run folder, and read twice.
    """
    arrivals = land(first_arrivals(bronze, max_speed), "first-arrivals")
    # One small row per micro-batch: AQE measures it after its stage and
    # broadcasts it when it is under the broadcast threshold.
    marks = batch_watermarks(arrivals, watermark)
    timed = arrivals.where(F.col("event_time").isNotNull())
    windowed = timed.withColumn("window_end", F.window("event_time", window)["end"])
    return (
        windowed.join(marks, "arrived", "inner")
        .where(F.col("window_end") <= F.col("watermark"))
        .select("vehicle_id", "speed", "latitude", "longitude", "event_time", "arrived", "window_end", "watermark")
    )
