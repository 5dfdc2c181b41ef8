"""Compacting the silver stream's files, and erasing a driver."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.plans import batch, streams
from pinglake.schemas import BRONZE, SILVER
from pinglake.sources.compaction import compact, newest_version, read_compacted
from pinglake.sources.erasure import erase_driver
from pinglake.sources.layers import stream_layer
from pinglake.streaming import UNTIL_CAUGHT_UP, start_silver_clean
from tests.fixtures import snapshots_df
from tests.test_runs import made_up_pings


def rows_of(df) -> Counter:
    return Counter(map(str, df.select(*SILVER.names).collect()))


def test_compaction_beside_the_running_stream(spark, scratch):
    bronze, silver, compacted = (f"{scratch}/{n}" for n in ("bronze", "silver", "compacted"))

    def arrive(seed: int) -> None:
        spark.createDataFrame(made_up_pings(seed, 400), BRONZE).repartition(5).write.mode("append").parquet(bronze)
        start_silver_clean(stream_layer(spark, bronze, BRONZE), silver, f"{scratch}/check", UNTIL_CAUGHT_UP).awaitTermination()

    assert newest_version(spark, compacted) == 0
    arrive(1)
    assert rows_of(read_compacted(spark, silver, compacted)) == rows_of(spark.read.parquet(silver))
    assert compact(spark, silver, compacted) == 1
    before = read_compacted(spark, silver, compacted)
    arrive(2)
    # New rows show at once, and neither the next version nor a second run changes any.
    whole = rows_of(spark.read.parquet(silver))
    assert rows_of(read_compacted(spark, silver, compacted)) == whole
    assert compact(spark, silver, compacted) == compact(spark, silver, compacted) == 2
    assert rows_of(read_compacted(spark, silver, compacted)) == whole
    assert sum(rows_of(before).values()) < sum(whole.values())  # the old version can still be read

    found = read_compacted(spark, silver, compacted)
    assert found.where("event_date is distinct from to_date(event_time)").isEmpty()
    files = [f.split("event_date=")[1].split("/")[0] for f in found.inputFiles()]
    assert len(files) == len(set(files)) == found.select("event_date").distinct().count()


def test_a_failed_compaction_is_passed_over(spark, scratch):
    silver, compacted = f"{scratch}/silver", f"{scratch}/compacted"
    spark.createDataFrame([("V-1", 5, 1.0, 1.0, None)] * 3, SILVER).write.parquet(silver)
    spark.range(1).write.parquet(f"{compacted}/files-1")  # its data were never completed
    assert compact(spark, silver, compacted) == 2
    assert read_compacted(spark, silver, compacted).where("event_date is null").count() == 3


def test_large_days_get_several_files(spark, scratch):
    silver = spark.range(20_000).select(F.lit("V-1").alias("vehicle_id"), F.col("id").cast("int").alias("speed"), F.rand(1).alias("latitude"), F.rand(2).alias("longitude"), F.timestamp_seconds(F.col("id") % 99).alias("event_time"))
    silver.write.parquet(f"{scratch}/silver")
    compact(spark, f"{scratch}/silver", f"{scratch}/compacted", file_bytes=100_000)
    found = read_compacted(spark, f"{scratch}/silver", f"{scratch}/compacted")
    assert found.count() == 20_000 and len(found.inputFiles()) > 2


def test_compaction_equals_the_batch_job(spark, data_root):
    tables = f"{data_root}/sf0.001"
    key = lambda df: Counter(df.select("vehicle_id", F.col("event_time").cast("long")).collect())
    assert key(streams.silver_compaction(spark, tables)) == key(batch.clean_pings(spark, tables))


def test_erase_driver(spark, scratch):
    bronze = spark.createDataFrame(made_up_pings(5), BRONZE)
    silver = ops.clean_pings(bronze).persist()
    layers = {"users": snapshots_df(spark), "bronze": bronze, "silver": silver, "gold": ops.speed_windows(silver)}
    paths = {name: f"{scratch}/{name}" for name in layers}
    found = {r.layer: (r.erased, r.kept) for r in erase_driver(spark, layers, paths, 3).collect()}
    # V-12 is the only vehicle of driver 3.
    theirs = {name: df.where("user_id = 3" if name == "users" else "vehicle_id = 'V-12'").count() for name, df in layers.items()}
    assert found == {name: (theirs[name], df.count() - theirs[name]) for name, df in layers.items()} and min(theirs.values()) > 0
    left = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert left["bronze"].where("vehicle_id is null").count() == bronze.where("vehicle_id is null").count()
    again = erase_driver(spark, left, {name: f"{path}-again" for name, path in paths.items()}, 3).collect()
    assert [(r.erased, r.kept) for r in again] == [(0, found[r.layer][1]) for r in again]
    silver.unpersist()
