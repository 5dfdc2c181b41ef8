"""The lake's input tables in one folder, one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinglake.operators.pings import clean_pings, plausible_pings, with_event_time
from pinglake.schemas import BRONZE, MESSAGE, USER_SNAPSHOT, USERS
from pinglake.sources.layers import stream_table


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if its scan is narrower.

    On large inputs the scan already has far more tasks than cores and this
    adds nothing; it only rebalances small or single-row-group inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


class Tables:
    """Readers for ``<root>/<name>.parquet``, always with the declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def stream(self, name: str, schema=None) -> DataFrame:
        """The table as a stream; without ``schema``, as its files declare it."""
        return stream_table(self.spark, self.path(name), schema)

    def gps_messages(self) -> DataFrame:
        """The topic dump, spread over the cluster's cores when its files give
        fewer scan tasks than that (parsing JSON is the costly step, and one
        large row group would otherwise be parsed by a single task)."""
        return spread(self.read("gps_messages", MESSAGE))

    def bronze_pings(self) -> DataFrame:
        return self.read("bronze_pings", BRONZE)

    def users(self) -> DataFrame:
        return self.read("users", USERS)

    def users_extracts(self) -> DataFrame:
        return self.read("users_extracts", USER_SNAPSHOT)

    def silver(self) -> DataFrame:
        """Silver as the batch job derives it from the landed bronze pings."""
        return clean_pings(self.bronze_pings())

    def latest_source(self) -> DataFrame:
        """Rows to take each vehicle's latest silver ping from, without silver's shuffle.

        De-duplication only drops repeats of one vehicle and raw timestamp, which
        share their event time; so each vehicle's newest event time is the same
        in the plausible bronze rows as in silver, and the row chosen among those
        at that time is open in both.  The latest-ping jobs therefore aggregate
        the plausible rows directly, one map-side-combined aggregate per vehicle.
        """
        return self.timed_bronze()

    def timed_bronze(self) -> DataFrame:
        """Plausible bronze rows with their event time, before de-duplication:
        the same set of event times as silver, without its shuffle."""
        return plausible_pings(with_event_time(self.bronze_pings()))
