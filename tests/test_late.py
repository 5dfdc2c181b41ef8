"""Late pings: the batch replay of the gold watermark against a plain-Python replay."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pinglake import operators as ops
from pinglake.plans import batch
from pinglake.plans.tables import Tables
from tests.fixtures import bronze_df

DELAY = dt.timedelta(seconds=10)


def python_late(bronze_rows) -> set[tuple]:
    first = {}
    for r in bronze_rows:
        if r.speed is None or r.speed >= 200:
            continue
        ts = "NaN" if r.timestamp is not None and math.isnan(r.timestamp) else r.timestamp
        key = (r.vehicle_id, ts)
        if key not in first or r.ingestion_time < first[key].ingestion_time:
            first[key] = r
    batch_max = {}
    for r in first.values():
        batch_max.setdefault(r.ingestion_time, None)
    timed = []
    for r in first.values():
        t = r.timestamp
        if t is not None and not math.isnan(t) and 0 <= t < 253402300800:
            timed.append((r.vehicle_id, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(t)), r.ingestion_time))
    for _, et, arrived in timed:
        batch_max[arrived] = et if batch_max[arrived] is None else max(batch_max[arrived], et)
    # The late check of micro-batch i uses the newest time of micro-batches 0..i-2.
    order = sorted(batch_max)
    mark, newest = {}, None
    for i, arrived in enumerate(order):
        mark[arrived] = None if newest is None else newest - DELAY
        if i >= 1 and batch_max[order[i - 1]] is not None:
            prev = batch_max[order[i - 1]]
            newest = prev if newest is None else max(newest, prev)
    late = set()
    for vid, et, arrived in timed:
        end = et.replace(second=0) + dt.timedelta(minutes=1)
        if mark[arrived] is not None and end <= mark[arrived]:
            late.add((vid, et, arrived))
    return late


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_late_pings_equal_python_replay(spark, data_root, table_set):
    tables = f"{data_root}/{table_set}"
    expected = python_late(Tables(spark, tables).bronze_pings().collect())
    got = {(r.vehicle_id, r.event_time, r.arrived) for r in batch.late_pings_dropped(spark, tables).collect()}
    assert got == expected


def test_late_ping_of_a_closed_window(spark):
    t0 = dt.datetime(2024, 1, 1)
    first = bronze_df(spark, [("V-1", 1.0, 1.0, 10, 5.0), ("V-1", 1.0, 1.0, 20, 90.0)], t0)
    # Right after the batch that moved the watermark, the window [0, 60) is still open.
    next_batch = bronze_df(spark, [("V-1", 1.0, 1.0, 30, 30.0)], t0 + dt.timedelta(seconds=5))
    assert ops.late_pings(first.unionByName(next_batch)).count() == 0
    # One batch later it has been closed.
    later = bronze_df(spark, [("V-1", 1.0, 1.0, 40, 31.0)], t0 + dt.timedelta(seconds=10))
    result = ops.late_pings(first.unionByName(next_batch).unionByName(later)).collect()
    assert [(r.speed, r.window_end) for r in result] == [(40, t0 + dt.timedelta(minutes=1))]


def test_watermark_trace(spark):
    # One vehicle's pings, one landing micro-batch each, as (offset, speed); the
    # stream drops only the ping of the fifth batch (offset 40).
    trace = [[(5, 10), (50, 20)], [(20, 30)], [(75, 40)], [(30, 60)], [(40, 99)], [(130, 50)]]
    t0 = dt.datetime(2024, 1, 1)
    bronze = None
    for i, pings in enumerate(trace):
        part = bronze_df(spark, [("V-1", 1.0, 1.0, s, float(o)) for o, s in pings], t0 + dt.timedelta(seconds=5 * i))
        bronze = part if bronze is None else bronze.unionByName(part)
    assert [r.speed for r in ops.late_pings(bronze).collect()] == [99]
