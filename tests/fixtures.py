"""Small hand-made pings and registry rows with the boundary cases of each rule.

All times are UTC; ``T0`` is 2024-01-01 00:00:00.  The vehicles, drivers and
addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from pinglake.schemas import BRONZE, MESSAGE, SILVER, USER_SNAPSHOT

T0 = 1704067200
T0_DT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# vehicle_id, latitude, longitude, speed, offset from T0 in seconds
PINGS = [
    ("V-101", 10.0, 20.0, 50, 5.25),  # ordinary ping
    ("V-101", 10.0, 20.0, 50, 5.25),  # exact repeat
    ("V-101", 10.1, 20.1, 90, 5.75),  # same second, not a repeat
    ("V-101", 10.2, 20.2, 100, 59.999),  # cut to second 59, not rounded
    ("V-101", 10.3, 20.3, 81, 60.0),  # opens the next window; just over the limit
    ("V-102", 11.0, 21.0, 120, 10.0),  # speeding, but not the latest
    ("V-102", 11.1, 21.1, 80, 20.0),  # at the limit
    ("V-103", 12.0, 22.0, 199, 30.0),  # highest plausible speed
    ("V-103", 12.1, 22.1, 200, 40.0),  # filtered, so never the latest
    ("V-104", 95.0, 23.0, -5, 15.0),  # negative speed and bad latitude pass
    ("V-104", 13.1, 23.1, None, 25.0),  # null speed
    ("V-105", 14.0, 24.0, 110, 45.0),  # maps to user 1, who is missing
    ("V-106", 15.0, 25.0, 95, 35.0),  # shares user 2 with V-101
    ("V-102", 11.2, 21.2, 85.5, 50.0),  # a fractional speed parses as null
]


def ping_messages() -> list[bytes]:
    out = []
    for vid, lat, lon, speed, offset in PINGS:
        body = {"vehicle_id": vid, "latitude": lat, "longitude": lon, "timestamp": T0 + offset}
        if speed is not None:
            body["speed"] = speed
        out.append(json.dumps(body).encode())
    out.append(b"junk")
    return out


def messages_df(spark: SparkSession, values: list[bytes | None]) -> DataFrame:
    rows = [(0, i, T0_DT, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def bronze_df(spark: SparkSession, rows: list[tuple], stamp: dt.datetime = T0_DT) -> DataFrame:
    """Bronze rows from (vehicle_id, latitude, longitude, speed, offset) tuples."""
    data = [
        (vid, lat, lon, speed if speed is None or isinstance(speed, int) else None,
         None if offset is None else float(T0 + offset) if not isinstance(offset, str) else float(offset), stamp)
        for vid, lat, lon, speed, offset in rows
    ]
    return spark.createDataFrame(data, BRONZE)


def silver_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Silver rows from (vehicle_id, speed, offset) tuples with made-up coordinates."""
    data = [
        (vid, speed, 1.0, 2.0, None if off is None else dt.datetime.fromtimestamp(T0 + off, dt.timezone.utc))
        for vid, speed, off in rows
    ]
    return spark.createDataFrame(data, SILVER)


# snapshot_date, user_id, name, address
USER_SNAPSHOTS = [
    (dt.date(2024, 1, 1), 2, "Driver Two", "2 Old Road"),
    (dt.date(2024, 1, 1), 3, "Driver Three", "3 Mill Lane"),
    (dt.date(2024, 1, 1), 4, "Driver Four", "4 Quay Street"),
    (dt.date(2024, 1, 2), 2, "Driver Two", "2 New Road"),
    (dt.date(2024, 1, 2), 3, "Driver Three", "3 Mill Lane"),
    (dt.date(2024, 1, 2), 4, "Driver Four", "4 Quay Street"),
    (dt.date(2024, 1, 2), 5, "Driver Five", "5 Hill Way"),
]


def snapshots_df(spark: SparkSession) -> DataFrame:
    created = dt.datetime(2024, 1, 1)
    rows = [(uid, name, addr, created, day) for day, uid, name, addr in USER_SNAPSHOTS]
    return spark.createDataFrame(rows, USER_SNAPSHOT)


def newest_users(spark: SparkSession) -> DataFrame:
    return snapshots_df(spark).where(F.col("snapshot_date") == dt.date(2024, 1, 2))
