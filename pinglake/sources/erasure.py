"""Erasing a driver who asks for it, from every layer of the lake.

Parquet files cannot lose single rows, so each layer is written anew without the driver's.
Once the readers have moved to the new folders, whoever owns the old ones deletes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from pinglake.functions.keys import DEFAULT_MODULUS, driver_key


def belongs_to(df: DataFrame, user_id: int, modulus: int = DEFAULT_MODULUS) -> Column:
    """Whether a row is the driver's: by ``user_id`` in the registry, elsewhere by the vehicle's driver key."""
    key = F.col("user_id") if "user_id" in df.columns else driver_key("vehicle_id", modulus)
    return F.coalesce(key == user_id, F.lit(False))


def erase_driver(spark: SparkSession, layers: dict[str, DataFrame], paths: dict[str, str], user_id: int) -> DataFrame:
    """Write every layer to its new path without the driver's rows; one row per ``layer`` with the rows ``erased`` and ``kept``.

    The rows are counted as they are written, so each layer is read once.
    """
    counts = []
    for name, layer in layers.items():
        theirs, seen = belongs_to(layer, user_id), Observation(name)
        watched = layer.observe(seen, F.count_if(theirs).alias("erased"), F.count_if(~theirs).alias("kept"))
        watched.where(~theirs).write.parquet(paths[name])
        counts.append((name, seen.get["erased"], seen.get["kept"]))
    return spark.createDataFrame(counts, "layer string, erased long, kept long")
