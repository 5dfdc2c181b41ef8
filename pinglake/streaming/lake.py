"""The lake's folders and the three layer streams run end to end."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinglake.schemas import BRONZE, SILVER
from pinglake.sources.layers import stream_layer
from pinglake.streaming.layers import start_bronze_ingest, start_gold_windows, start_silver_clean
from pinglake.streaming.sinks import UNTIL_CAUGHT_UP, announce_sink


@dataclass(frozen=True)
class LakePaths:
    """Folders of one lake: a layer folder and a checkpoint per stream."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/gps_data"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/gps_data"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/vehicle_analytics"

    @property
    def users(self) -> str:
        return f"{self.root}/bronze/users"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"


def start_telemetry_streams(spark: SparkSession, messages: DataFrame, paths: LakePaths) -> dict[str, StreamingQuery]:
    """Start bronze, silver and gold together, with their production triggers.

    Returns the running queries by layer; each takes up what the layer before it
    lands, until it is stopped.  No layer need exist yet, and a later call with the same
    paths resumes all three.
    """
    started = {"bronze": start_bronze_ingest(messages, paths.bronze, paths.checkpoint("bronze"))}
    announce_sink(spark, paths.bronze)
    started["silver"] = start_silver_clean(stream_layer(spark, paths.bronze, BRONZE), paths.silver, paths.checkpoint("silver"))
    announce_sink(spark, paths.silver)
    started["gold"] = start_gold_windows(stream_layer(spark, paths.silver, SILVER), paths.gold, paths.checkpoint("gold"))
    return started


def run_telemetry_streams(spark: SparkSession, messages: DataFrame, paths: LakePaths, parse_tasks: int | None = None) -> None:
    """Run bronze, then silver, then gold, each to the end of its input.

    Running each layer to the end before the next starts keeps the gold
    watermark independent of how the upstream micro-batches happened to be cut.
    """
    start_bronze_ingest(messages, paths.bronze, paths.checkpoint("bronze"), UNTIL_CAUGHT_UP, parse_tasks=parse_tasks).awaitTermination()
    start_silver_clean(stream_layer(spark, paths.bronze, BRONZE), paths.silver, paths.checkpoint("silver"), UNTIL_CAUGHT_UP).awaitTermination()
    start_gold_windows(stream_layer(spark, paths.silver, SILVER), paths.gold, paths.checkpoint("gold"), UNTIL_CAUGHT_UP).awaitTermination()
