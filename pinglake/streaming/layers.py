"""The three layer streams: topic to bronze, bronze to silver, silver to gold.

Each is one query with its own checkpoint, so a restart resumes source
progress and state (de-duplication keys, open windows) where it stopped.  The
transforms are the batch ones of ``pinglake.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.operators.pings import DEFAULT_MAX_SPEED, clean_pings, parse_pings
from pinglake.operators.reports import DEFAULT_SPEED_LIMIT, with_drivers
from pinglake.operators.windows import DEFAULT_WATERMARK, DEFAULT_WINDOW, speed_windows
from pinglake.session import UNCOUNTED_STATE
from pinglake.streaming.sinks import (
    AS_SOON_AS_POSSIBLE,
    FIVE_SECONDS,
    capture_batch,
    check_sink_checkpoint,
    start_stream,
)


def start_parquet(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None, name: str | None, settings: dict[str, str] | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder, each micro-batch once."""
    check_sink_checkpoint(stream.sparkSession, path, checkpoint)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return start_stream(writer, stream.sparkSession, trigger, settings)


def start_bronze_ingest(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = FIVE_SECONDS,
    name: str | None = "bronze_ingest",
    parse_tasks: int | None = None,
) -> StreamingQuery:
    """Land every message of the topic as one parsed bronze row.

    ``ingestion_time`` is the start of the micro-batch that read the message.
    Offsets are kept in ``checkpoint``; Parquet files are appended to ``path``
    and committed per micro-batch, so a restart neither loses nor repeats a
    message, and files of an uncommitted micro-batch are never read.
    ``parse_tasks`` spreads each micro-batch over that many tasks before
    parsing, for sources with fewer partitions than cores (with Kafka, the
    source option ``minPartitions`` does the same without a shuffle).
    """
    if parse_tasks:
        messages = messages.repartition(parse_tasks)
    return start_parquet(parse_pings(messages), path, checkpoint, trigger, name)


def start_silver_clean(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = AS_SOON_AS_POSSIBLE,
    max_speed: int = DEFAULT_MAX_SPEED,
    dedup_within: str | None = None,
    name: str | None = "silver_clean",
) -> StreamingQuery:
    """Clean new bronze files into silver: filter first, then drop repeats.

    Without ``dedup_within`` the repeat state keeps every key ever seen, so a
    replay of old bronze rows adds nothing however late it comes; with it the
    state is bounded by that event-time delay and older repeats and late rows
    are dropped.
    """
    silver = clean_pings(bronze, max_speed=max_speed, dedup_within=dedup_within)
    return start_parquet(silver, path, checkpoint, trigger, name)


def gold_stream(silver: DataFrame, window: str = DEFAULT_WINDOW, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Watermarked speed windows over a silver stream."""
    return speed_windows(silver.withWatermark("event_time", watermark), window)


def start_gold_windows(
    silver: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = FIVE_SECONDS,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    name: str | None = "gold_windows",
) -> StreamingQuery:
    """Append each vehicle-minute window to gold once the watermark closes it.

    Open windows live in the checkpointed state; a window is written once, when
    its end is at most the newest event time seen less ``watermark``.  Pings
    arriving for a window already written are dropped from gold.
    """
    return start_parquet(gold_stream(silver, window, watermark), path, checkpoint, trigger, name)


def start_speeding_alerts(
    silver: DataFrame,
    users: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = AS_SOON_AS_POSSIBLE,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    name: str | None = "speeding_alerts",
) -> StreamingQuery:
    """Append every silver ping above ``speed_limit`` with its driver, as soon as it is cleaned.

    ``silver`` is the stream of the silver folder, or ``clean_pings`` over a stream of
    bronze rows; either way a ping sent twice alerts once.  ``users`` is one registry
    snapshot, read when the stream starts: restart on the same checkpoint for a newer one.
    The stream's progress does not count the pings it remembers (``numRowsTotal``).
    """
    alerts = with_drivers(silver.where(F.col("speed") > F.lit(speed_limit)), users)
    return start_parquet(alerts, path, checkpoint, trigger, name, UNCOUNTED_STATE)


def print_batch(batch: DataFrame, batch_id: int, num_rows: int | None = None) -> None:
    """Print the rows of one micro-batch, untruncated: all, or ``num_rows`` if given.

    The driver holds one partition's rows at a time.
    """
    print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
    print(" | ".join(batch.columns))
    for row in (batch if num_rows is None else batch.limit(num_rows)).toLocalIterator():
        print(" | ".join("NULL" if value is None else str(value) for value in row))


def start_gold_console(
    silver: DataFrame,
    checkpoint: str | None = None,
    trigger: dict | None = FIVE_SECONDS,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    num_rows: int | None = None,
    capture_path: str | None = None,
    name: str | None = "gold_console",
) -> StreamingQuery:
    """Live debug view of gold: print every changed window row at every trigger.

    Update mode, so open windows are shown as they change.  ``num_rows`` limits
    what is printed.  With ``capture_path`` the changed rows are also kept by batch
    id, so the last printed version of each window can be read back
    (``pinglake.streaming.sinks.last_versions``).
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            print_batch(batch, batch_id, num_rows)
            if capture_path is not None:
                capture_batch(batch, batch_id, capture_path)
        finally:
            batch.unpersist()

    writer = gold_stream(silver, window, watermark).writeStream.outputMode("update").foreachBatch(emit)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return start_stream(writer, silver.sparkSession, trigger)
