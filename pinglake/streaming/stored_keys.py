"""Silver without repeats for all time, from state that does not grow.

A ping and its repeats share vehicle and timestamp, so a repeat either comes soon after
the first copy or is old when it arrives.  Streaming state remembers the keys of the last
while only.  What passes it and is old enough to have been forgotten is looked up in silver itself,
which keeps the raw timestamps and is stored by day, so only the days at hand are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from pinglake.operators.pings import DEFAULT_MAX_SPEED, plausible_pings, timed_key, with_event_time
from pinglake.schemas import SILVER, SILVER_FIELDS
from pinglake.sources.layers import is_folder, read_layer
from pinglake.streaming.sinks import AS_SOON_AS_POSSIBLE, start_stream

REMEMBER = "1 hour"
#: ``ahead`` marks pings dated after their arrival: their repeats can arrive late and yet not be old.
PARTITIONS = {"day": T.StringType(), "ahead": T.BooleanType(), "batch_id": T.LongType()}
STORED = T.StructType([*SILVER.fields, T.StructField("timestamp", T.DoubleType()), *[T.StructField(n, t) for n, t in PARTITIONS.items()]])


def _day() -> Column:
    return F.coalesce(F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")).cast("string"), F.lit("unknown"))


def _stored_keys(spark: SparkSession, path: str, days: list[str], before: int) -> DataFrame:
    """The keys that earlier micro-batches stored for some days."""
    folders = [f"{path}/day={day}" for day in days]
    known = [folder for folder in folders if is_folder(spark, folder)]
    if not known:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", path).parquet(*known).where(F.col("batch_id") < before)


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is not among ``keys``, nulls being equal to nulls."""
    own = keys.select(F.col("vehicle_id").alias("of_vehicle"), F.col("timestamp").alias("of_time"))
    return rows.join(own, F.col("vehicle_id").eqNullSafe(F.col("of_vehicle")) & F.col("timestamp").eqNullSafe(F.col("of_time")), "left_anti")


def start_silver_stored_keys(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = AS_SOON_AS_POSSIBLE,
    max_speed: int = DEFAULT_MAX_SPEED,
    remember: str = REMEMBER,
    name: str | None = "silver_stored_keys",
) -> StreamingQuery:
    """Clean bronze into silver like ``clean_pings``, however late a repeat comes.

    State holds the keys that arrived within about twice ``remember``.  A retried micro-batch
    replaces what it wrote before.  Read the result with ``read_stored_silver``.
    """
    arrived = with_event_time(plausible_pings(bronze, max_speed)).withColumn("arrival", F.current_timestamp())
    pings = arrived.withColumn("timestamp", timed_key("timestamp")).withWatermark("arrival", remember)
    recent = pings.dropDuplicatesWithinWatermark(["vehicle_id", "timestamp"])

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("day", _day()).withColumn("ahead", F.coalesce(F.col("event_time") > F.col("arrival"), F.lit(False)))
        dated = dated.withColumn("old", F.coalesce(F.col("event_time") < F.col("arrival") - F.expr(f"INTERVAL '{remember}'"), F.lit(True))).persist()
        try:
            days = [row["day"] for row in dated.select("day").distinct().collect()]
            keys = _stored_keys(spark, path, days, batch_id)
            new = _without(dated.where("old"), keys).union(_without(dated.where("NOT old"), keys.where("ahead")))
            new.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*STORED.names).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(*PARTITIONS).parquet(path)
        finally:
            dated.unpersist()

    writer = recent.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(store)
    return start_stream(writer.queryName(name) if name else writer, bronze.sparkSession, trigger)


def read_stored_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver as ``start_silver_stored_keys`` keeps it."""
    return read_layer(spark, path, STORED, missing_ok=True).select(*SILVER_FIELDS)
