"""Declared schemas of every dataset in the telemetry lake.

Streams are always declared with these schemas, never inferred per micro-batch,
so that a stream can start on an empty folder and a schema change in the files
fails loudly instead of silently dropping columns.
"""

from pyspark.sql import types as T

# One GPS ping as the trackers send it: the five fields of the JSON payload.
PING = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("speed", T.IntegerType(), True),
        T.StructField("timestamp", T.DoubleType(), True),
    ]
)

PING_FIELDS = [f.name for f in PING.fields]

# A record of the GPS topic, as a log source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_time", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One landing of a message in bronze, as the ingest logs it.
LANDING = T.StructType(
    [
        T.StructField("msg_partition", T.LongType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("landed_time", T.TimestampType(), True),
    ]
)

# Bronze: the parsed ping plus the start time of the micro-batch that landed it.
BRONZE = T.StructType(PING.fields + [T.StructField("ingestion_time", T.TimestampType(), True)])

# Silver: plausible, de-duplicated pings with a whole-second event time.
SILVER = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("speed", T.IntegerType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

SILVER_FIELDS = [f.name for f in SILVER.fields]

# Gold: one row per vehicle and one-minute event-time window.
GOLD = T.StructType(
    [
        T.StructField("start", T.TimestampType(), True),
        T.StructField("end", T.TimestampType(), True),
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("avg_speed", T.DoubleType(), True),
        T.StructField("total_pings", T.LongType(), True),
    ]
)

GOLD_FIELDS = [f.name for f in GOLD.fields]

# The driver registry as the operational database holds it.
USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

USER_FIELDS = [f.name for f in USERS.fields]

# A registry snapshot row in the lake: the registry row plus its extract day.
USER_SNAPSHOT = T.StructType(USERS.fields + [T.StructField("snapshot_date", T.DateType(), True)])

# Traffic and speeding reports.
REPORT = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("driver_name", T.StringType(), True),
        T.StructField("current_speed_kmh", T.IntegerType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

REPORT_FIELDS = [f.name for f in REPORT.fields]

# Current position of a vehicle, with coordinates named the way map widgets expect.
POSITION = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("speed", T.IntegerType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

POSITION_FIELDS = [f.name for f in POSITION.fields]
