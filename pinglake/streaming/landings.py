"""Watching the bronze ingest: messages that did not land in time.

Each trigger is one batch join of its own rows with those that still wait from the last
one.  Keeping every row in a stateful join instead takes many times longer when a watch
catches up on a large topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from pinglake.schemas import MESSAGE
from pinglake.session import bounded_tasks
from pinglake.streaming.sinks import AS_SOON_AS_POSSIBLE, check_sink_checkpoint, start_stream

LIMIT = "60 seconds"
REPORTED = T.StructType(MESSAGE.fields[:3])
#: A message has no ``landed``, a landing no ``sent``.  The row without an offset holds the newest of both.
WAITING = "msg_partition long, msg_offset long, sent long, landed long, due boolean"


def _micros(interval: str) -> Column:
    """The length of an interval such as ``60 seconds``."""
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL '{interval}'"))


def _rows(stream: DataFrame, sent: Column, landed: Column) -> DataFrame:
    return stream.select(F.col("msg_partition").cast("long"), F.col("msg_offset").cast("long"), sent.cast("long").alias("sent"), landed.cast("long").alias("landed"), F.lit(False).alias("due"))


def watch_batch(batch: DataFrame, batch_id: int, path: str, waiting: str, limit: str = LIMIT, disorder: str = "0 seconds") -> None:
    """Report what one trigger shows to be missing, and keep what the next one needs; a retry replaces both."""
    spark = batch.sparkSession
    rows, passed = batch, None
    if batch_id:
        before = spark.read.schema(WAITING).parquet(f"{waiting}/{batch_id - 1}").where("NOT due")
        newest = before.where("msg_offset IS NULL").select(F.least("sent", "landed") - _micros(disorder), F.isnull("sent") | F.isnull("landed")).first()
        passed = None if newest[1] else newest[0]
        # A message that runs back further than allowed may have landings that are forgotten.
        rows = before.union(batch if passed is None else batch.where(F.coalesce("sent", "landed") >= passed))
    newest = rows.agg(F.max("sent").alias("sent"), F.max("landed").alias("landed"), (F.least(F.max("sent"), F.max("landed")) - _micros(disorder)).alias("mark")).first()
    mark = F.lit(None if newest.sent is None or newest.landed is None else newest.mark).cast("long")

    known = rows.where("msg_offset IS NOT NULL")
    sent, landed = known.where("sent IS NOT NULL"), known.where("landed IS NOT NULL")
    landings = landed.select(F.col("msg_partition").alias("of_partition"), F.col("msg_offset").alias("of_offset"), F.col("landed").alias("at"))
    in_time = (F.col("at") >= F.col("sent")) & (F.col("at") <= F.col("sent") + _micros(limit))
    missing = sent.join(landings, (F.col("msg_partition") == F.col("of_partition")) & (F.col("msg_offset") == F.col("of_offset")) & in_time, "left_anti")
    missing = missing.withColumn("due", F.coalesce(F.col("sent") + _micros(limit) < mark, F.lit(False)))
    recent = landed.where(mark.isNull() | (F.col("landed") >= mark))
    latest = spark.createDataFrame([(None, None, newest.sent, newest.landed, False)], WAITING)
    with bounded_tasks(rows):
        missing.union(recent).union(latest).write.mode("overwrite").parquet(f"{waiting}/{batch_id}")

    found = spark.read.schema(WAITING).parquet(f"{waiting}/{batch_id}").where("due").withColumn("msg_time", F.timestamp_micros("sent"))
    found.select(*[F.col(f.name).cast(f.dataType) for f in REPORTED]).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_landing_watch(
    messages: DataFrame,
    landings: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = AS_SOON_AS_POSSIBLE,
    limit: str = LIMIT,
    disorder: str = "0 seconds",
    name: str | None = "landing_watch",
) -> StreamingQuery:
    """Append every message without a landing from its ``msg_time`` up to ``limit`` later to ``path``, once.

    A message is reported once both streams have passed its limit, and is then forgotten, as is
    a landing once no message can match it.  ``disorder`` is how far times may run back within a
    stream from one trigger to the next; reports wait that much longer.  What still waits is kept
    by trigger beside the offsets in ``checkpoint``.
    """
    spark = messages.sparkSession
    check_sink_checkpoint(spark, path, checkpoint, log="")
    none = F.lit(None)
    both = _rows(messages, F.unix_micros("msg_time"), none).union(_rows(landings, none, F.unix_micros("landed_time")))
    writer = both.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: watch_batch(batch, batch_id, path, f"{checkpoint}/waiting", limit, disorder))
    return start_stream(writer.queryName(name) if name else writer, spark, trigger)
