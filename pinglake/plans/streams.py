"""Streaming jobs over a folder of input tables, each run until it has caught up.

The topic dump ``gps_messages.parquet`` and the landed ``bronze_pings.parquet``
are read as file streams (the same code reads Kafka in production, see
``pinglake.sources.messages``).  Each job writes its layers and checkpoints
to a fresh folder under the session's shared checkpoint folder, runs with an
``availableNow`` trigger so that it stops once every input row is processed,
and returns what its sink holds.  The long-running form of each stream is the
``start_*`` function it calls, whose default trigger is the production one.
State partitions follow the session's ``spark.sql.shuffle.partitions``; where nobody
has set it, the cores stand in.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, types as T

from pinglake.operators.pings import clean_pings, parse_pings
from pinglake.operators.windows import DEFAULT_WATERMARK
from pinglake.plans.tables import Tables
from pinglake.schemas import GOLD, GOLD_FIELDS, LANDING, MESSAGE, REPORT, SILVER
from pinglake.session import new_run_dir
from pinglake.sources.compaction import compact, read_compacted
from pinglake.sources.layers import read_layer, stream_layer
from pinglake.sources.registry import newest_snapshot
from pinglake.streaming.layers import (
    start_bronze_ingest,
    start_gold_console,
    start_gold_windows,
    start_silver_clean,
    start_speeding_alerts,
)
from pinglake.streaming.landings import REPORTED, start_landing_watch
from pinglake.streaming.lake import LakePaths, run_telemetry_streams, start_telemetry_streams
from pinglake.streaming.positions import current_positions, position_changelog, start_latest_positions, start_position_changelog
from pinglake.streaming.silences import start_silence_watch, vehicle_silences
from pinglake.streaming.sinks import UNTIL_CAUGHT_UP, last_versions, state_partitions
from pinglake.streaming.stored_keys import read_stored_silver, start_silver_stored_keys

DEFAULT_DEDUP_BOUND = "1 hour"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).stream("gps_messages", MESSAGE)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Schema taken from the bronze files already there, as a new stream on an
    # existing layer would.
    return Tables(spark, tables_dir).stream("bronze_pings")


def _owns_its_streams(job):
    @functools.wraps(job)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        with state_partitions(spark):
            return job(spark, tables_dir)

    return run


def _run(query) -> None:
    query.awaitTermination()


def land_silver(spark: SparkSession, tables_dir: str, paths: LakePaths, dedup_within: str | None = None) -> None:
    """Run the silver stream over the landed bronze pings into ``paths.silver``."""
    _run(
        start_silver_clean(
            _bronze(spark, tables_dir), paths.silver, paths.checkpoint("silver"), UNTIL_CAUGHT_UP,
            dedup_within=dedup_within,
        )
    )


@_owns_its_streams
def bronze_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every GPS message as one parsed bronze row; returns the bronze folder."""
    paths = LakePaths(new_run_dir(spark, "bronze-ingest"))
    _run(
        start_bronze_ingest(
            _messages(spark, tables_dir), paths.bronze, paths.checkpoint("bronze"), UNTIL_CAUGHT_UP,
        )
    )
    return spark.read.parquet(paths.bronze)


@_owns_its_streams
def silver_clean_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the bronze files into silver as a stream; returns the silver folder."""
    paths = LakePaths(new_run_dir(spark, "silver-clean"))
    land_silver(spark, tables_dir, paths)
    return spark.read.parquet(paths.silver)


@_owns_its_streams
def silver_clean_stream_bounded_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stream whose repeat state is bounded to one hour of event time."""
    paths = LakePaths(new_run_dir(spark, "silver-bounded"))
    land_silver(spark, tables_dir, paths, dedup_within=DEFAULT_DEDUP_BOUND)
    return spark.read.parquet(paths.silver)


@_owns_its_streams
def silver_clean_stream_stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver without repeats for all time: recent keys in bounded state, older ones looked up in silver; returns silver."""
    paths = LakePaths(new_run_dir(spark, "silver-stored-keys"))
    _run(start_silver_stored_keys(_bronze(spark, tables_dir), paths.silver, paths.checkpoint("silver"), UNTIL_CAUGHT_UP))
    return read_stored_silver(spark, paths.silver)


@_owns_its_streams
def silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver stream's files rewritten into few large ones by day; returns the compacted layer."""
    paths = LakePaths(new_run_dir(spark, "silver-compaction"))
    land_silver(spark, tables_dir, paths)
    compacted = f"{paths.root}/silver/compacted"
    compact(spark, paths.silver, compacted)
    return read_compacted(spark, paths.silver, compacted)


@_owns_its_streams
def vehicle_silences_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a vehicle sent no ping for more than ten minutes; returns the silences once caught up."""
    paths = LakePaths(new_run_dir(spark, "silences"))
    changelog = f"{paths.root}/gold/silences"
    _run(start_silence_watch(_bronze(spark, tables_dir), changelog, paths.checkpoint("silences"), UNTIL_CAUGHT_UP))
    return vehicle_silences(spark, changelog)


@_owns_its_streams
def unlanded_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that did not land in bronze within a minute of reaching the topic; returns the reports."""
    paths = LakePaths(new_run_dir(spark, "unlanded"))
    reports = f"{paths.root}/bronze/unlanded"
    landings = Tables(spark, tables_dir).stream("landing_log", LANDING)
    _run(start_landing_watch(_messages(spark, tables_dir), landings, reports, paths.checkpoint("unlanded"), UNTIL_CAUGHT_UP))
    return read_layer(spark, reports, REPORTED, missing_ok=True).select(*REPORTED.names)


@_owns_its_streams
def gold_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream silver into gold, appending each window once closed; returns the gold folder."""
    paths = LakePaths(new_run_dir(spark, "gold-windows"))
    land_silver(spark, tables_dir, paths)
    silver = stream_layer(spark, paths.silver, SILVER)
    _run(start_gold_windows(silver, paths.gold, paths.checkpoint("gold"), UNTIL_CAUGHT_UP))
    return spark.read.parquet(paths.gold)


@_owns_its_streams
def gold_console_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live gold view; returns the last printed version of every window row."""
    paths = LakePaths(new_run_dir(spark, "gold-console"))
    land_silver(spark, tables_dir, paths)
    capture = f"{paths.root}/console/gold"
    silver = stream_layer(spark, paths.silver, SILVER)
    _run(
        start_gold_console(
            silver, paths.checkpoint("gold_console"), UNTIL_CAUGHT_UP, watermark=DEFAULT_WATERMARK,
            capture_path=capture,
        )
    )
    schema = T.StructType([*GOLD.fields, T.StructField("batch_id", T.LongType())])
    return last_versions(read_layer(spark, capture, schema, missing_ok=True), ["start", "vehicle_id"], GOLD_FIELDS)


@_owns_its_streams
def telemetry_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages to bronze to silver to gold, each stream to its end; returns the gold folder."""
    paths = LakePaths(new_run_dir(spark, "telemetry"))
    run_telemetry_streams(spark, _messages(spark, tables_dir), paths)
    return spark.read.parquet(paths.gold)


@_owns_its_streams
def latest_positions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions kept by a stream over silver; returns them once caught up."""
    paths = LakePaths(new_run_dir(spark, "positions"))
    land_silver(spark, tables_dir, paths)
    changelog = f"{paths.root}/gold/positions_changelog"
    silver = stream_layer(spark, paths.silver, SILVER)
    _run(start_latest_positions(silver, changelog, paths.checkpoint("positions"), UNTIL_CAUGHT_UP))
    return current_positions(spark, changelog)


@_owns_its_streams
def latest_positions_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position changes that each ingestion batch of bronze brought; returns them all once caught up."""
    paths = LakePaths(new_run_dir(spark, "positions-changelog"))
    changelog = f"{paths.root}/gold/positions_changelog"
    _run(start_position_changelog(_bronze(spark, tables_dir), changelog, paths.checkpoint("positions"), UNTIL_CAUGHT_UP))
    return position_changelog(spark, changelog)


@_owns_its_streams
def speeding_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping above the speed limit with its driver in the newest extract; returns the alerts folder."""
    paths = LakePaths(new_run_dir(spark, "speeding-alerts"))
    alerts = f"{paths.root}/gold/speeding_alerts"
    silver = clean_pings(parse_pings(_messages(spark, tables_dir)))
    drivers = newest_snapshot(Tables(spark, tables_dir).users_extracts())
    _run(start_speeding_alerts(silver, drivers, alerts, paths.checkpoint("speeding_alerts"), UNTIL_CAUGHT_UP))
    return read_layer(spark, alerts, REPORT, missing_ok=True)


@_owns_its_streams
def telemetry_live_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three streams running at once until every message has passed; returns the silver folder."""
    paths = LakePaths(new_run_dir(spark, "telemetry-live"))
    running = start_telemetry_streams(spark, _messages(spark, tables_dir), paths)
    try:
        for query in running.values():
            query.processAllAvailable()
    finally:
        for query in running.values():
            query.stop()
    return read_layer(spark, paths.silver, SILVER, missing_ok=True)
