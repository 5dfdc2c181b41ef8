"""A folder of changed rows, from which the newest version of each is read.

Each micro-batch is one partition.  At intervals everything before is folded into a
snapshot, so a read never goes through the whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from pinglake.sources.layers import read_layer
from pinglake.streaming.sinks import capture_batch, last_versions, start_stream

SNAPSHOT_EVERY = 50


@dataclass(frozen=True)
class Changelog:
    """Rows of ``schema`` (with ``batch_id``), of which the greatest in ``order`` counts for each of ``keys``.

    ``over`` is a condition on rows that say only that their key is gone.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...] = ("batch_id",)
    over: str = "false"

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every published change."""
        return read_layer(spark, f"{self.path}/changes", self.schema, missing_ok=True)

    def newest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Each key's last change, from the newest snapshot (older than batch ``before`` if given) and the changes after it."""
        folded = T.StructType([*self.schema.fields, T.StructField("up_to", T.LongType())])
        snapshots = read_layer(spark, f"{self.path}/snapshots", folded, missing_ok=True)
        if before is not None:
            snapshots = snapshots.where(F.col("up_to") < before)
        newest = snapshots.agg(F.max("up_to")).first()[0]
        changes = self.changes(spark)
        if newest is not None:
            old = snapshots.where(F.col("up_to") == newest).select(*self.schema.names)
            changes = changes.where(F.col("batch_id") > newest).select(*self.schema.names).union(old)
        return last_versions(changes, [*self.keys], self.schema.names, F.struct(*self.order)).where(f"NOT ({self.over})")

    def publish(self, batch: DataFrame, batch_id: int, snapshot_every: int) -> None:
        """Add one micro-batch's changes; a retry replaces them."""
        capture_batch(batch, batch_id, f"{self.path}/changes")
        if (batch_id + 1) % snapshot_every == 0:
            folded = self.newest(batch.sparkSession, before=batch_id)
            folded.withColumn("up_to", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("up_to").parquet(f"{self.path}/snapshots")

    def start(
        self, changes: DataFrame, mode: str, checkpoint: str, trigger: dict | None, name: str | None, snapshot_every: int = SNAPSHOT_EVERY
    ) -> StreamingQuery:
        """Publish a stream of changes, one micro-batch after the other."""
        writer = changes.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        writer = writer.foreachBatch(lambda batch, batch_id: self.publish(batch, batch_id, snapshot_every))
        return start_stream(writer.queryName(name) if name else writer, changes.sparkSession, trigger)
