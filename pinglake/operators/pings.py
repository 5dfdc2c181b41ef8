"""The ping layers: messages to bronze, bronze to silver.

Every transform here takes and returns a DataFrame and works unchanged on a
batch frame and on a streaming one, so the backfill jobs and the streams share
one definition of each layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.functions.messages import decode_ping_value, encode_ping_value, plain_fields
from pinglake.functions.time import event_time
from pinglake.functions.util import as_col
from pinglake.schemas import PING_FIELDS, SILVER_FIELDS

DEFAULT_MAX_SPEED = 200


def parse_pings(
    messages: DataFrame, ingestion_time: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Messages (a ``value`` column of bytes) to bronze rows.

    One row per message, repeats and bad messages included: a payload that is
    not a ping gives a row whose five ping fields are all null.  The topic's
    key, offsets and raw text are dropped.  ``ingestion_time`` defaults to the
    start time of the query, which in a stream is the start of each
    micro-batch, so all rows of one micro-batch share it.  ``keep`` names
    source columns to carry along after the ping fields (for example the
    topic partition and offset, to trace a row back to its message).
    """
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    # The struct is unpacked by a generator (one row per message; a null
    # struct gives a row of nulls).  The JSON parser then runs once per
    # message, and filters on ping fields (the silver speed filter) stay above
    # the parse instead of being pushed below it with the parser inlined.
    # The steps before it are columns of their own, so that Spark compiles them.
    return (
        messages.withColumn("_fields", plain_fields("value"))
        .withColumn("_ping", decode_ping_value("value", "_fields"))
        .select(F.inline(F.array("_ping")), stamp.cast("timestamp").alias("ingestion_time"), *keep)
    )


def encode_pings(pings: DataFrame) -> DataFrame:
    """Ping rows to topic messages (``value`` bytes), for replay or republishing."""
    return pings.select(encode_ping_value().alias("value"))


def with_event_time(pings: DataFrame) -> DataFrame:
    """Add ``event_time``: the raw ``timestamp`` cut to whole UTC seconds."""
    return pings.withColumn("event_time", event_time("timestamp"))


def plausible_pings(pings: DataFrame, max_speed: int = DEFAULT_MAX_SPEED) -> DataFrame:
    """Keep pings whose speed is present and below ``max_speed`` (exclusive).

    Nothing else is checked: negative speeds, null ids and impossible
    coordinates pass.  The predicate is a plain comparison, so it is pushed into
    the Parquet scan.
    """
    return pings.where(F.col("speed") < F.lit(max_speed))


def rejected_messages(messages: DataFrame, max_speed: int = DEFAULT_MAX_SPEED) -> DataFrame:
    """The messages whose ping fails the silver filter, unchanged, with the ``reason``.

    ``unreadable``: no field could be read; ``no_speed``: none that fits; ``implausible_speed``:
    ``max_speed`` or more.  Repeats of a good ping are not rejected.
    """
    own = ("msg_partition", "msg_offset", "msg_time", "value")
    unread = F.coalesce(*[F.col(n).cast("string") for n in PING_FIELDS]).isNull()
    reason = F.when(unread, "unreadable").when(F.col("speed").isNull(), "no_speed").when(F.col("speed") >= max_speed, "implausible_speed")
    return parse_pings(messages, keep=own).withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*own, "reason")


def timed_key(timestamp: Column | str) -> Column:
    """A raw timestamp as a key: all NaN payloads are one value and -0.0 equals 0.0, on
    batch and on streaming state alike (the stream compares key bytes)."""
    ts = as_col(timestamp)
    return F.when(F.isnan(ts), F.lit(float("nan"))).otherwise(ts + F.lit(0.0))


def clean_pings(
    bronze: DataFrame,
    max_speed: int = DEFAULT_MAX_SPEED,
    dedup_within: str | None = None,
) -> DataFrame:
    """Bronze to silver.

    In this order: derive ``event_time``, keep plausible speeds, then keep one
    row per (``vehicle_id``, raw ``timestamp``) pair, nulls equal to nulls and
    NaN to NaN.  The filter runs first, so an implausible repeat never
    displaces a plausible ping.  Among differing rows of one pair any one
    survives.  Because the raw fraction is part of the key and is then dropped,
    (``vehicle_id``, ``event_time``) may repeat in silver.

    On a stream, de-duplication state is kept for all time unless
    ``dedup_within`` (an event-time delay such as ``"10 minutes"``) bounds it;
    the bound also drops rows that arrive later than the delay.  It needs a
    stream, as Spark defines the bound only there.
    """
    keyed = (
        with_event_time(bronze)
        .transform(lambda df: plausible_pings(df, max_speed))
        .withColumn("_dedup_ts", timed_key("timestamp"))
    )
    if dedup_within is None:
        kept = keyed.dropDuplicates(["vehicle_id", "_dedup_ts"])
    else:
        # A ping without an event time is remembered by its landing time.
        seen = keyed.withColumn("_seen", F.coalesce("event_time", "ingestion_time"))
        kept = seen.withWatermark("_seen", dedup_within).dropDuplicatesWithinWatermark(["vehicle_id", "_dedup_ts"])
    return kept.select(*SILVER_FIELDS)
