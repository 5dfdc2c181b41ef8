"""Session settings and the shared folder that jobs write under."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from pinglake.session import bounded_tasks, new_run_dir, shared_dir


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"


def test_run_folders_are_fresh_and_shared(spark):
    root = shared_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert configured.rstrip("/") in root
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_only_own_run_folders_are_removed(spark):
    from pinglake.session import land, remove_run_dirs

    frame, other = land(spark.range(3), "mine"), f"{shared_dir(spark)}/other"
    spark.range(2).write.parquet(other)
    folder = frame.inputFiles()[0].rsplit("/", 1)[0]
    assert frame.count() == 3 and remove_run_dirs(spark) >= 1 and remove_run_dirs(spark) == 0
    with pytest.raises(AnalysisException):
        spark.read.parquet(folder)
    assert spark.read.parquet(other).count() == 2


def test_stream_state_follows_the_session(spark, sf001):
    """A number of partitions that someone has set is kept; only Spark's default gives way to the cores."""
    from pinglake.plans import streams
    from pinglake.streaming.sinks import state_partitions

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "13")
        with state_partitions(spark) as chosen:
            assert chosen == 13 and spark.conf.get(key) == "13"
        assert streams.silver_clean_stream(spark, sf001).count() > 0
        assert spark.conf.get(key) == "13"
        other = spark.newSession()
        other.conf.unset(key)
        with state_partitions(other) as chosen:
            assert chosen == (int(before) if key in other.conf.getAll else spark.sparkContext.defaultParallelism)
    finally:
        spark.conf.set(key, before)


def test_large_tables_get_more_tasks(spark):
    shuffle, split = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(shuffle), spark.conf.get(split)
    with bounded_tasks(spark.range(1000), task_rows=10):
        assert spark.conf.get(shuffle) == "101" and spark.conf.get(split) == str(32 << 20)
    assert (spark.conf.get(shuffle), spark.conf.get(split)) == before
    with bounded_tasks(spark.range(1000)):
        assert (spark.conf.get(shuffle), spark.conf.get(split)) == before
