"""Silences, messages that did not land, and silver with bounded state, over many micro-batches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pinglake.operators import clean_pings
from pinglake.plans import batch, streams
from pinglake.schemas import BRONZE, LANDING, MESSAGE
from pinglake.sources.layers import stream_layer
from pinglake.streaming.landings import start_landing_watch
from pinglake.streaming.silences import start_silence_watch, vehicle_silences
from pinglake.streaming.sinks import UNTIL_CAUGHT_UP
from pinglake.streaming.stored_keys import read_stored_silver, start_silver_stored_keys
from tests.test_runs import T0, made_up_pings, survivors

UTC = dt.timezone.utc


def plain_silences(rows: list[tuple]) -> set[tuple]:
    times = {v: sorted({int(p[0]) for p in pings}) for v, pings in survivors(rows).items()}
    newest = max(t[-1] for t in times.values())
    found = {(v, a, b) for v, t in times.items() for a, b in zip(t, t[1:]) if b - a > 600}
    return found | {(v, t[-1], None) for v, t in times.items() if newest - t[-1] > 600}


def seconds(at: dt.datetime | None) -> int | None:
    return at and int(at.timestamp())


def test_silences_change_with_late_pings(spark, scratch):
    rows = made_up_pings(31, 900) + [("V-8", 1.0, 1.0, 5, float(T0 + 700 * n), None) for n in (0, 2, 4, 1)] + [("V-9", 1.0, 1.0, 5, float(T0 + 600 * n), None) for n in (0, 1)]
    random.Random(1).shuffle(rows)
    parts = [rows[n::5] for n in range(5)]
    for n, part in enumerate(parts, 1):
        spark.createDataFrame(part, BRONZE).coalesce(1).write.mode("append").parquet(f"{scratch}/bronze")
        # One trigger for each part, with a restart between, and a snapshot every other time.
        start_silence_watch(stream_layer(spark, f"{scratch}/bronze", BRONZE), f"{scratch}/log", f"{scratch}/check", UNTIL_CAUGHT_UP, snapshot_every=2).awaitTermination()
        found = [(r.vehicle_id, seconds(r.silent_from), seconds(r.silent_until)) for r in vehicle_silences(spark, f"{scratch}/log").collect()]
        assert len(found) == len(set(found)) and set(found) == plain_silences([r for p in parts[:n] for r in p])


def test_silences_of_the_given_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/bronze_pings.parquet").select(*BRONZE.names).collect()]
    found = {(r.vehicle_id, seconds(r.silent_from), seconds(r.silent_until)) for r in streams.vehicle_silences_stream(spark, tables).collect()}
    assert found == plain_silences(rows)


def plain_unlanded(messages: list[tuple], landings: list[tuple]) -> set[tuple]:
    landed = defaultdict(list)
    for part, offset, at in landings:
        landed[part, offset].append(at)
    limit = dt.timedelta(seconds=60)
    if not messages or not landings:
        return set()
    end = min(max(m[2] for m in messages), max(x[2] for x in landings))
    return {m[:3] for m in messages if m[2] + limit < end and not any(m[2] <= at <= m[2] + limit for at in landed[m[:2]])}


def test_unlanded_messages_of_the_given_tables(spark, data_root):
    tables = f"{data_root}/sf0.01"
    messages, landings = ([tuple(r) for r in spark.read.parquet(f"{tables}/{t}.parquet").select(*cols).collect()] for t, cols in (("gps_messages", MESSAGE.names[:3]), ("landing_log", LANDING.names)))
    found = [tuple(r) for r in streams.unlanded_messages_stream(spark, tables).collect()]
    wanted = plain_unlanded(messages, landings)
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_unlanded_messages_are_reported_once_and_while_running(spark, scratch):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    at = lambda s: start + dt.timedelta(seconds=s)
    # Made-up message times and landings: (offset, seconds), in three rounds.
    rounds = [
        ([(0, 0), (1, 10), (2, 20), (3, 30)], [(0, 5), (0, 5), (2, 81), (3, 90)]),  # 1 never lands, 2 a second late, 3 just in time
        ([(4, 100), (5, 200)], [(4, 120), (1, 170), (99, 200)]),
        ([(6, 400), (7, 500)], [(5, 201), (6, 500)]),
    ]
    reported = []
    for sent, landed in rounds:
        spark.createDataFrame([(0, o, at(s), None) for o, s in sent], MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/sent")
        spark.createDataFrame([(0, o, at(s)) for o, s in landed], LANDING).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        both = (stream_layer(spark, f"{scratch}/{name}", schema) for name, schema in (("sent", MESSAGE), ("landed", LANDING)))
        start_landing_watch(*both, f"{scratch}/reports", f"{scratch}/check", UNTIL_CAUGHT_UP).awaitTermination()
        reported.append(sorted(r.msg_offset for r in spark.read.parquet(f"{scratch}/reports").collect()))
    assert reported == [[], [1, 2], [1, 2, 6]]


def test_stored_keys_stop_repeats_of_any_age(spark, scratch):
    now = dt.datetime.now(UTC).timestamp()
    made = dt.datetime(2024, 1, 2)
    old = made_up_pings(41, 600)
    # Recent pings, some dated ahead of their arrival, and all of them again in every later batch.
    fresh = [(f"V-{n % 9}", 1.0, 1.0, 30, now + 40 * n - 400, made) for n in range(60)]
    sizes, batches = [], 6
    for n in range(batches):
        rows = old[n * 100 : n * 100 + 100] + old[: n * 100 : 3] + fresh[: 10 * n + 10]
        spark.createDataFrame(rows, BRONZE).coalesce(1).write.mode("append").parquet(f"{scratch}/bronze")
        query = start_silver_stored_keys(stream_layer(spark, f"{scratch}/bronze", BRONZE), f"{scratch}/silver", f"{scratch}/check", UNTIL_CAUGHT_UP, remember="1 second")
        query.awaitTermination()
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    found = Counter((r.vehicle_id, r.event_time) for r in read_stored_silver(spark, f"{scratch}/silver").collect())
    everything = spark.createDataFrame(old + fresh, BRONZE)
    assert found == Counter((r.vehicle_id, r.event_time) for r in clean_pings(everything).collect())
    # State holds the last batches' keys, not all 660.
    assert max(sizes) < 450


def test_stored_keys_equal_the_batch_job(spark, data_root):
    tables = f"{data_root}/sf0.001"
    key = lambda df: Counter(df.select("vehicle_id", F.col("event_time").cast("long")).collect())
    assert key(streams.silver_clean_stream_stored_keys(spark, tables)) == key(batch.clean_pings(spark, tables))


@pytest.mark.parametrize("empty", ["gps_messages", "landing_log"])
def test_no_reports_without_both_streams(spark, scratch, data_root, empty):
    for name in ("gps_messages", "landing_log"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (rows.limit(0) if name == empty else rows).write.parquet(f"{scratch}/{name}.parquet")
    assert streams.unlanded_messages_stream(spark, scratch).count() == 0


def test_the_landing_watch_keeps_no_state_of_matched_messages(spark, scratch):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    spark.createDataFrame([(0, n, at + dt.timedelta(seconds=n), None) for n in range(500)], MESSAGE).write.parquet(f"{scratch}/sent")
    spark.createDataFrame([(0, n, at + dt.timedelta(seconds=n)) for n in range(500)], LANDING).write.parquet(f"{scratch}/landed")
    both = (stream_layer(spark, f"{scratch}/{name}", schema) for name, schema in (("sent", MESSAGE), ("landed", LANDING)))
    query = start_landing_watch(*both, f"{scratch}/reports", f"{scratch}/check", UNTIL_CAUGHT_UP)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    # What waits: the newest landing, and the row of the newest times.
    assert spark.read.parquet(f"{scratch}/check/waiting/0").count() == 2
