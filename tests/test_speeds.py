"""Speed percentiles from stored summaries, and speeding subtotals."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pytest

from pinglake import operators as ops
from pinglake.functions.time import MAX_EPOCH_SECONDS
from pinglake.plans import batch
from pinglake.schemas import BRONZE
from tests.fixtures import newest_users
from tests.test_runs import T0, made_up_pings

HOUR = dt.datetime.fromtimestamp(T0 // 3600 * 3600, dt.timezone.utc)


def slowest(rows: list[tuple]) -> dict[tuple, int]:
    """Speed by vehicle and raw timestamp."""
    best: dict[tuple, int] = {}
    for vehicle, _, _, speed, time, _ in rows:
        if speed is not None and speed < 200:
            key = (vehicle, str(time))
            best[key] = min(speed, best.get(key, speed))
    return best


@pytest.mark.parametrize("start, end", [(None, None), (2, 5), (None, 3), (4, None)])
def test_speed_percentiles(spark, scratch, start, end):
    rows = made_up_pings(21, 3000) + [("V-7", 1.0, 1.0, n * 7919 % 199, T0 + n / 3, None) for n in range(20_000)]
    ops.hourly_speeds(spark.createDataFrame(rows, BRONZE)).write.partitionBy("day").parquet(scratch)
    span = [None if h is None else HOUR + dt.timedelta(hours=h) for h in (start, end)]
    found = ops.speed_percentiles(spark.read.parquet(scratch), *span).collect()
    speeds = defaultdict(list)
    low, high = (HOUR.timestamp() + 3600 * h if h is not None else other for h, other in ((start, 0), (end, MAX_EPOCH_SECONDS)))
    for (vehicle, time), speed in slowest(rows).items():
        if time != "None" and low <= float(time) < high:
            speeds[vehicle].append(speed)
    assert {r.vehicle_id: r.pings for r in found} == {v: len(s) for v, s in speeds.items()}
    for r in found:
        own = speeds[r.vehicle_id]
        assert r.p50_kmh <= r.p85_kmh <= r.p95_kmh
        for q, value in ((0.5, r.p50_kmh), (0.85, r.p85_kmh), (0.95, r.p95_kmh)):
            assert value in own
            assert sum(s < value for s in own) / len(own) <= q + 0.02 and sum(s <= value for s in own) / len(own) >= q - 0.02


def test_spans_are_whole_hours(spark, sf001):
    with pytest.raises(ValueError):
        batch.speed_percentiles(spark, sf001, start=HOUR + dt.timedelta(minutes=5))


def test_speeding_subtotals(spark):
    rows = made_up_pings(22) + [("V-3", 1.0, 1.0, 90, None, None), ("V-13", 1.0, 1.0, 181, -5.0, None)]
    found = ops.speeding_subtotals(spark.createDataFrame(rows, BRONZE), newest_users(spark)).collect()
    keys = {"V-0": 1, "V-1": 2, "V-12": 3, "v-3": 4, "V-3": 4, "V-13": 4}
    groups = defaultdict(list)
    for (vehicle, time), speed in slowest(rows).items():
        if speed > 80 and keys.get(vehicle, 1) != 1:  # the newest extract has drivers 2 to 5
            hour = int(float(time) // 3600 % 24) if time not in ("None", "nan") and 0 <= float(time) < MAX_EPOCH_SECONDS else None
            whole = (keys[vehicle], hour, speed // 10 * 10)
            for kept in itertools.product((True, False), repeat=3):
                level = sum(4 >> i for i, keep in enumerate(kept) if not keep)
                groups[level, *(v if keep else None for v, keep in zip(whole, kept))].append((vehicle, speed))
    wanted = {k: (len(g), len({v for v, _ in g}), max(s for _, s in g)) for k, g in groups.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == wanted and len(found) == len(wanted)


def test_no_speeding(spark):
    slow = spark.createDataFrame([("V-1", 1.0, 1.0, 80, float(T0), None)], BRONZE)
    assert ops.speeding_subtotals(slow, newest_users(spark)).count() == 0
