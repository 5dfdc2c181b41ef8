"""The live fleet dashboard: KPIs, current positions and the newest pings.

One refresh is one Spark query that returns all three panels in one long frame
(``panel`` says which panel a row belongs to).  Over bronze, only the fleet figures
need all of it de-duplicated: positions come from the plausible rows as they are, and
the newest pings from a small slice.
``run_dashboard`` repeats the refresh every few seconds and hands each result
to a callback (a web page, a log, a table writer).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pinglake import operators as ops
from pinglake.plans.tables import Tables
from pinglake.schemas import SILVER
from pinglake.sources.layers import read_layer

DEFAULT_REFRESH_SECONDS = 2.0

PANEL = T.StructType(
    [
        T.StructField("panel", T.StringType(), False),
        T.StructField("metric", T.StringType(), True),
        T.StructField("value", T.LongType(), True),
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("speed", T.IntegerType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)


def _rows(df: DataFrame, panel: str) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        F.lit(None).cast("string").alias("metric"),
        F.lit(None).cast("long").alias("value"),
        "vehicle_id",
        "speed",
        F.col("latitude").alias("lat") if "latitude" in df.columns else "lat",
        F.col("longitude").alias("lon") if "longitude" in df.columns else "lon",
        "event_time",
    )


def dashboard_panels(
    silver: DataFrame,
    feed_rows: int = ops.fleet.DEFAULT_FEED_ROWS,
    latest_from: DataFrame | None = None,
    newest: DataFrame | None = None,
) -> DataFrame:
    """All panels of one refresh: three ``fleet`` metric rows, one ``position``
    row per vehicle and the ``feed_rows`` newest pings as ``recent`` rows.

    ``latest_from`` optionally gives rows with silver's vehicles and newest times
    to take the positions from (see ``Tables.latest_source``), and ``newest`` the
    newest pings themselves (see ``recent_pings_from_bronze``)."""
    kpis = ops.fleet_kpis(silver)
    metrics = kpis.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(name).cast("long").alias("value"))
                    for name in ("active_vehicles", "latest_speed", "total_records")
                ]
            )
        ).alias("m")
    ).select(
        F.lit("fleet").alias("panel"),
        "m.metric",
        "m.value",
        F.lit(None).cast("string").alias("vehicle_id"),
        F.lit(None).cast("int").alias("speed"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("timestamp").alias("event_time"),
    )
    positions = _rows(ops.latest_positions(silver if latest_from is None else latest_from), "position")
    recent = _rows(ops.recent_pings(silver, feed_rows) if newest is None else newest, "recent")
    return metrics.unionByName(positions).unionByName(recent)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard refresh over the silver pings derived from bronze."""
    tables = Tables(spark, tables_dir)
    newest = ops.recent_pings_from_bronze(tables.bronze_pings())
    return dashboard_panels(tables.silver(), latest_from=tables.latest_source(), newest=newest)


def run_dashboard(
    spark: SparkSession,
    silver_path: str,
    on_refresh: Callable[[DataFrame], None],
    every_seconds: float = DEFAULT_REFRESH_SECONDS,
    refreshes: int | None = None,
) -> int:
    """Recompute the dashboard from the silver folder every ``every_seconds``.

    Silver is reread by folder at each refresh, so only committed files are
    seen; a silver layer that does not exist yet shows an empty fleet.  Runs
    ``refreshes`` times (forever when None) and returns the number run.
    """
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        on_refresh(dashboard_panels(read_layer(spark, silver_path, SILVER, missing_ok=True)))
        done += 1
        if refreshes is None or done < refreshes:
            time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))
    return done
