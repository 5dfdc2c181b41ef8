"""Spark session and shared-folder helpers.

Every job of the lake computes in UTC instants, so results never depend on the
session time zone; the builder still pins UTC so that printed timestamps read
the same everywhere.  Jobs that must write intermediate folders (stream sinks,
their checkpoints, landed layers) place them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

#: Streaming state (de-duplication keys, open windows, positions) off the JVM heap, with
#: only each micro-batch's changes written to the checkpoint.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: For a stream that looks each key up before it writes it: no second look-up, which only keeps
#: the ``numRowsTotal`` of its progress.
UNCOUNTED_STATE = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}

#: Rows that one task of a large shuffle is meant to hold, and bytes of files that it reads.
TASK_ROWS = 1_000_000
TASK_BYTES = 32 << 20

_made: list[str] = []


def build_session(
    app_name: str = "pinglake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = True,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the lake's jobs.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 100-200 MB at the expected input size; AQE then coalesces small
    ones.  ``rocksdb_state`` keeps streaming state off the JVM heap, which a
    long-running stream over a large fleet needs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings.update(ROCKSDB_STATE)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is created and registered as the checkpoint folder.  On a
    cluster an absent setting is an error: a machine-local folder would not be
    visible to the executors and would not survive losing this host.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pinglake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back.

    What is read more than once is then computed once, and a lost executor costs
    only the tasks that were running on it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bounded_tasks(df: DataFrame, task_rows: int = TASK_ROWS) -> Iterator[None]:
    """Inside the block, jobs over ``df`` get more tasks as it grows, not larger ones.

    A task sorts its whole share in memory before it groups it.  The session's own settings
    hold where they give smaller tasks, and are restored afterwards.
    """
    conf, tasks = df.sparkSession.conf, 1 + df.count() // task_rows
    own, settings = conf.getAll, {}
    if tasks > int(conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.shuffle.partitions"] = str(tasks)
    if tasks > 1 and "spark.sql.files.maxPartitionBytes" not in own:
        settings["spark.sql.files.maxPartitionBytes"] = str(TASK_BYTES)
    for key, value in settings.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in own:
                conf.set(key, own[key])
            else:
                conf.unset(key)


def remove_run_dirs(spark: SparkSession) -> int:
    """Delete the run folders this process made, and return their number.

    Jobs that land layers return frames that read from these folders, so call
    it once their results are no longer needed.
    """
    jvm, done = spark.sparkContext._jvm, 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        done += bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True))
    return done
