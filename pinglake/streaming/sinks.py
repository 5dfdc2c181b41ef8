"""Shared pieces of the lake's streams: triggers, sink guards, batch capture."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pinglake.session import ROCKSDB_STATE

FIVE_SECONDS = {"processingTime": "5 seconds"}
AS_SOON_AS_POSSIBLE: dict = {}
UNTIL_CAUGHT_UP = {"availableNow": True}


class SinkCheckpointMismatch(RuntimeError):
    """A sink that already holds committed batches was given a fresh checkpoint.

    Spark would then silently skip the batch ids the sink has already
    committed and lose their rows, so the stream is refused before it starts.
    """


def _entries(spark: SparkSession, path: str) -> int:
    """Number of entries in a folder; 0 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.listStatus(folder)) if fs.exists(folder) else 0


def check_sink_checkpoint(spark: SparkSession, sink_path: str, checkpoint: str, log: str = "/_spark_metadata") -> None:
    """Refuse a sink that has entries in its ``log`` folder when its checkpoint has no offsets."""
    if _entries(spark, f"{sink_path}{log}") and not _entries(spark, f"{checkpoint}/offsets"):
        raise SinkCheckpointMismatch(
            f"{sink_path} already holds a stream's output but {checkpoint} is a new checkpoint; "
            "resume with the original checkpoint or write to a new folder"
        )


def announce_sink(spark: SparkSession, path: str) -> None:
    """Create a stream sink's empty folder and commit log, so that a stream can read
    from it before its first micro-batch, and sees committed files only."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata")
    log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(log)


@contextmanager
def _defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Inside the block, ``settings`` hold where the session has none of its own."""
    own = spark.conf.getAll
    missing = {k: v for k, v in settings.items() if k not in own}
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[int]:
    """Streams started inside get the session's ``spark.sql.shuffle.partitions`` as state partitions.

    Only where nobody has set it do the cores stand in for Spark's default.  A
    stream fixes the number when its checkpoint is created, and keeps it for life;
    AQE does not resize streaming state.
    """
    key = "spark.sql.shuffle.partitions"
    with _defaults(spark, {key: str(spark.sparkContext.defaultParallelism)}):
        yield int(spark.conf.get(key))


def start_stream(
    writer: DataStreamWriter, spark: SparkSession, trigger: dict | None, settings: dict[str, str] | None = None
) -> StreamingQuery:
    """Start a stream with a trigger given as keyword arguments of ``DataStreamWriter.trigger``.

    Its state is kept in RocksDB unless the session names another state store.  Further
    ``settings`` hold for it, too, where the session has none of its own.
    """
    with _defaults(spark, ROCKSDB_STATE | (settings or {})):
        return (writer.trigger(**trigger) if trigger else writer).start()


def capture_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as the partition ``batch_id=<id>`` of ``path``.

    A retried micro-batch overwrites its own partition, so the capture holds
    each batch exactly once.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def last_versions(captured: DataFrame, keys: list[str], columns: list[str], order: Column | None = None) -> DataFrame:
    """From a capture of changed rows, the newest version of each key.

    One hash aggregate with a partial step before the shuffle, so a key changed
    in many batches ships one row per input partition.  ``order`` (``batch_id`` if
    not given) must tell a key's rows apart, so that every column comes from one row.
    """
    order = F.col("batch_id") if order is None else order
    values = [c for c in columns if c not in keys]
    newest = captured.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in values])
    return newest.select(*columns)
