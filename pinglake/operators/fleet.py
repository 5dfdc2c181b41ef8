"""Fleet figures, feeds and layer inspection for the control-room dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pinglake.functions.time import event_time
from pinglake.operators.pings import DEFAULT_MAX_SPEED, clean_pings, plausible_pings

DEFAULT_FEED_ROWS = 10
DEFAULT_PREVIEW_ROWS = 5
DEFAULT_APPROX_RSD = 0.02


def fleet_kpis(silver: DataFrame) -> DataFrame:
    """One row of headline figures, also for empty silver.

    ``active_vehicles`` counts distinct non-null ids over all history (exact,
    case and spaces matter); ``latest_speed`` is the speed of a newest ping of the
    whole fleet (null times rank last); ``total_records`` counts silver rows.
    Empty silver gives ``(0, null, 0)``.  All three come from one aggregate,
    with partial aggregation per vehicle before the shuffle.
    """
    newest = F.max_by("speed", "event_time")
    return silver.agg(
        F.count_distinct("vehicle_id").alias("active_vehicles"),
        F.coalesce(newest, F.max("speed")).alias("latest_speed"),
        F.count(F.lit(1)).alias("total_records"),
    )


def active_vehicles_approx(silver: DataFrame, rsd: float = DEFAULT_APPROX_RSD) -> DataFrame:
    """Distinct vehicles ever seen, estimated with HyperLogLog++.

    For fleets too large for an exact count: each task keeps a fixed-size
    sketch, so memory does not grow with the fleet.  ``rsd`` is the relative
    standard deviation of the estimate; the default keeps it well within 10%.
    """
    return silver.agg(
        F.approx_count_distinct("vehicle_id", rsd).cast("long").alias("active_vehicles")
    )


def recent_pings(silver: DataFrame, n: int = DEFAULT_FEED_ROWS) -> DataFrame:
    """The ``n`` newest pings of the whole fleet, newest first (a top-k, not a sort)."""
    return silver.orderBy(
        F.desc_nulls_last("event_time"),
        F.asc("vehicle_id"),
        F.desc("speed"),
        F.desc("latitude"),
        F.desc("longitude"),
    ).limit(n)


def recent_pings_from_bronze(
    bronze: DataFrame, n: int = DEFAULT_FEED_ROWS, max_speed: int = DEFAULT_MAX_SPEED
) -> DataFrame:
    """The ``n`` newest silver pings, without de-duplicating all of bronze.

    Each event second of the plausible bronze rows holds at least one silver
    ping, so silver's ``n`` newest pings lie within the ``n`` newest distinct
    seconds.  The smallest of those is a threshold that reaches the Parquet
    scan, and only rows from it on are de-duplicated.  With fewer distinct
    seconds, all of bronze is.
    """
    second = F.unix_seconds(event_time("timestamp")).alias("second")
    seconds = plausible_pings(bronze, max_speed).select(second).where(F.col("second").isNotNull()).distinct()
    newest = seconds.orderBy(F.desc("second")).limit(n).collect()
    if len(newest) == n > 0:
        bronze = bronze.where(F.col("timestamp") >= F.lit(float(newest[-1]["second"])))
    return recent_pings(clean_pings(bronze, max_speed), n)


def recent_windows(gold: DataFrame, n: int = DEFAULT_FEED_ROWS) -> DataFrame:
    """The ``n`` newest gold rows by window start; rows, not distinct windows."""
    return gold.orderBy(F.desc_nulls_last("start"), F.asc("vehicle_id")).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per named layer with its row count; an empty layer counts 0."""
    parts = [row_count(df).select(F.lit(name).alias("layer"), "row_count") for name, df in layers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview(df: DataFrame, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` rows of a layer, to inspect what landed."""
    return df.limit(n)


def show_layer(df: DataFrame, n: int = DEFAULT_PREVIEW_ROWS) -> None:
    """Print the layer's schema and ``n`` rows, long text untruncated."""
    df.printSchema()
    df.show(n, truncate=False)


def inspect_layer(df: DataFrame, n: int = DEFAULT_PREVIEW_ROWS) -> tuple[int, list, T.StructType]:
    """Row count, ``n`` sample rows and schema of a layer, printed and returned.

    Only ``n`` rows reach the driver; the count is one aggregate.
    """
    total = df.count()
    sample = df.limit(n).collect()
    print(f"rows: {total}")
    show_layer(df, n)
    return total, sample, df.schema


SCHEMA_TABLE = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows: position from 1, name, Spark SQL type name, nullability.

    Built from literals on the JVM side (no Python workers for a handful of rows).
    """
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.lit(bool(f.nullable)).alias("nullable"),
        )
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.range(1).select(F.inline(F.array(*rows))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMA_TABLE.fields]
    )
