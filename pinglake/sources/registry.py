"""The driver registry: database extract and dated snapshots in the lake.

Each extract is a full copy of the registry, landed as the Parquet partition
``snapshot_date=<day>`` of the bronze users folder.  Writing a day again
replaces only that day (dynamic partition overwrite); other days stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pinglake.schemas import USER_FIELDS, USER_SNAPSHOT


class EmptyExtractError(ValueError):
    """An extract with no rows would wipe a day's snapshot; it is refused."""


def read_registry_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "users",
    partition_column: str = "user_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The whole registry table over JDBC.

    With bounds and ``num_partitions`` the read is split into that many range
    queries on ``partition_column`` (a key assigned in sign-up order), so a
    large registry is extracted by several tasks in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if num_partitions and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def stamp_snapshot(users: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """Registry rows, unchanged, labelled with their extract day."""
    return users.select(*USER_FIELDS, F.lit(snapshot_date).cast("date").alias("snapshot_date"))


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write rows that carry a ``snapshot_date``: each day present replaces that day only.

    Rows stay in their tasks (a day's copy of a large registry is written by as
    many tasks as it was read by); sorting each task by day keeps it to one
    open file at a time.
    """
    (
        snapshots.select(*[f.name for f in USER_SNAPSHOT.fields])
        .sortWithinPartitions("snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def write_snapshot(users: DataFrame, path: str, snapshot_date: dt.date | None = None) -> dt.date:
    """Land a full registry extract as the snapshot of ``snapshot_date`` (default: today, UTC).

    Every row is copied as it is.  An empty extract raises
    ``EmptyExtractError`` before anything is written, so an outage of the
    source never replaces a good snapshot with nothing.  Returns the day written.
    """
    day = snapshot_date or utc_today()
    if users.isEmpty():
        raise EmptyExtractError(f"registry extract for {day} has no rows")
    write_snapshots(stamp_snapshot(users, day), path)
    return day


def read_snapshots(spark: SparkSession, path: str, snapshots: str = "latest") -> DataFrame:
    """Registry snapshots from the lake.

    ``"latest"`` gives the rows of the newest day only; ``"all"`` stacks every
    day, a user appearing once per day it was extracted.  Reading the folder
    skips files of writes that never committed.
    """
    if snapshots not in ("latest", "all"):
        raise ValueError(f"snapshots must be 'latest' or 'all', not {snapshots!r}")
    all_days = spark.read.schema(USER_SNAPSHOT).parquet(path)
    return all_days if snapshots == "all" else newest_snapshot(all_days)


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The rows of the greatest ``snapshot_date`` (a scalar subquery, so a
    partitioned folder is pruned to that one day at run time)."""
    newest = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.where(F.col("snapshot_date") == newest)


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Daily full copies of the registry as one row per unbroken run of equal details.

    ``valid_from`` is the run's first extract day, ``valid_to`` the first extract day
    after it (null if it reaches the newest).  A day without any extract breaks no run.
    """
    details = ["user_id", "name", "address", "created_at"]
    by_day = Window.orderBy("snapshot_date")  # one row per extract day
    days = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_day).alias("day"), F.lead("snapshot_date").over(by_day).alias("next_date")
    )
    rows = snapshots.select(*details, "snapshot_date").distinct().join(F.broadcast(days), "snapshot_date")
    run = F.col("day") - F.row_number().over(Window.partitionBy(*details).orderBy("day"))
    return rows.withColumn("run", run).groupBy(*details, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "day").alias("valid_to")
    ).drop("run")
