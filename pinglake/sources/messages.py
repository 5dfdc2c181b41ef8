"""The GPS topic: one unkeyed UTF-8 JSON message per ping.

In production the topic is a Kafka topic read with Spark's Kafka source (the
Spark 4.1 / Scala 2.13 connector must be on the classpath).  A dump of the same
topic, with the same ``value`` column, can be read from Parquet files as a
batch or a stream; the parsing code does not know the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinglake.schemas import MESSAGE

DEFAULT_TOPIC = "vehicle_gps"


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic as a stream of records, from ``starting_offsets`` on first start.

    Later starts resume from the offsets in the query's checkpoint.  Extra
    source ``options`` (for example ``maxOffsetsPerTrigger`` to cap a
    micro-batch, or security settings) are passed through unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def message_file_stream(
    spark: SparkSession,
    path: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic dump in Parquet files as a stream: each new file once.

    Progress is kept in the query's checkpoint, like Kafka offsets, so a
    restarted query reads only files it has not read before.
    """
    reader = spark.readStream.schema(MESSAGE)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump in Parquet as a batch frame."""
    return spark.read.schema(MESSAGE).parquet(path)
