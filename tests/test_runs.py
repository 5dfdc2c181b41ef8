"""Trips and speeding episodes against a plain loop over each vehicle's pings."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.operators.runs import ping_runs, slowest_pings
from pinglake.schemas import BRONZE, USER_SNAPSHOT

T0 = 1704067200 - 3000  # before midnight, so that episodes begin on two days
NAN = float("nan")


def made_up_pings(seed: int, rows: int = 1500) -> list[tuple]:
    """Bronze rows with repeats, gaps of every length and unusable values."""
    rng = random.Random(seed)
    out, now = [], defaultdict(lambda: float(T0))
    for _ in range(rows):
        vehicle = rng.choice(["V-0", "V-0", "V-1", "V-12", "v-3", "V-abc", None])
        now[vehicle] += rng.choice([0.0, 0.25, 1.5, 30.0, 59.9, 60.0, 61.0, 299.0, 300.5, 302.0, 2000.0])
        time = rng.choice([now[vehicle]] * 20 + [None, NAN, -5.0, 1.7e12])
        lat, lon = rng.choice([(52 + rng.random(), 13 + rng.random())] * 8 + [(0.0, 0.0), (95.0, 1.0), (NAN, 1.0), (None, 2.0), (1.0, None), (0.0, 5.0)])
        out.append((vehicle, lat, lon, rng.choice([None, -1, 20, 80, 81, 95, 120, 199, 200]), time, dt.datetime(2024, 1, 2)))
    rng.shuffle(out)
    return out


def survivors(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Per vehicle (timestamp, speed, lat, lon) in order, the lowest of equal timestamps only."""
    def rank(v):
        return (v is None, v is not None and math.isnan(v), 0 if v is None or math.isnan(v) else v)

    best = {}
    for vehicle, lat, lon, speed, time, _ in rows:
        if vehicle is None or speed is None or speed >= 200 or time is None or not 0 <= time < 253402300800:
            continue
        order = (speed, rank(lat), rank(lon))
        if (vehicle, time) not in best or order < best[vehicle, time][0]:
            best[vehicle, time] = (order, (time, speed, lat, lon))
    by_vehicle = defaultdict(list)
    for (vehicle, _), (_, ping) in sorted(best.items(), key=lambda item: item[0]):
        by_vehicle[vehicle].append(ping)
    return by_vehicle


def km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    cos = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon2 - lon1)
    return 6371 * math.acos(max(-1.0, min(1.0, cos)))


def plain_runs(pings: list[tuple], holds, max_gap: int) -> list[tuple]:
    runs, run = [], []
    for ping in pings:
        if run and (not holds(ping) or math.floor(ping[0]) - math.floor(run[-1][0]) > max_gap):
            runs.append(run)
            run = []
        if holds(ping):
            run.append(ping)
    out = []
    for run in [*runs, run] if run else runs:
        places = [(la, lo) for _, _, la, lo in run if la is not None and lo is not None and abs(la) <= 90 and abs(lo) <= 180 and (la, lo) != (0, 0)]
        length = sum(km(a, b) for a, b in zip(places, places[1:]))
        out.append((math.floor(run[0][0]), math.floor(run[-1][0]), len(run), max(p[1] for p in run), round(length, 2)))
    return out


@pytest.mark.parametrize("slice_seconds", [7, 400, 100_000])
def test_runs_equal_a_plain_loop(spark, slice_seconds):
    rows = made_up_pings(slice_seconds)
    pings = slowest_pings(spark.createDataFrame(rows, BRONZE)).persist()
    for kind, holds, gap in ((F.lit(True), lambda p: True, 300), (F.col("speed") > 80, lambda p: p[1] > 80, 60)):
        got = [
            (r.vehicle_id, int(r.start_time.timestamp()), int(r.end_time.timestamp()), r.pings, r.max_speed_kmh, round(r.distance_km, 2))
            for r in ping_runs(pings, kind, gap, slice_seconds).collect()
        ]
        want = [(v, *run) for v, own in survivors(rows).items() for run in plain_runs(own, holds, gap)]
        assert [g[:5] for g in sorted(got)] == [w[:5] for w in sorted(want)]
        assert all(abs(g[5] - w[5]) < 0.02 for g, w in zip(sorted(got), sorted(want)))
    pings.unpersist()


def test_episodes_name_the_driver_of_their_day(spark):
    rows = made_up_pings(5)
    # Driver 1 moves between the extracts; 3 is only in the later one; 2 is in none.
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    users = [(1, "One", "old", None, days[0]), (1, "One", "new", None, days[1]), (3, None, "late", None, days[1])]
    got = ops.speeding_episodes(spark.createDataFrame(rows, BRONZE), spark.createDataFrame(users, USER_SNAPSHOT)).collect()
    keys = {"V-0": 1, "V-1": 2, "V-12": 3, "v-3": 4}
    want = []
    for vehicle, own in survivors(rows).items():
        for start, end, pings, top, _ in plain_runs(own, lambda p: p[1] > 80, 60):
            day = max(days[0], min(days[1], dt.datetime.fromtimestamp(start, dt.timezone.utc).date()))
            want += [(vehicle, u[2], start, end, top, pings) for u in users if u[0] == keys.get(vehicle) and u[4] == day]
    assert {w[1] for w in want} == {"old", "new", "late"}
    assert sorted(want) == sorted(
        (r.vehicle_id, r.address, int(r.start_time.timestamp()), int(r.end_time.timestamp()), r.max_speed_kmh, r.pings) for r in got
    )


def test_no_pings_no_runs(spark):
    empty = spark.createDataFrame([], BRONZE)
    assert ops.vehicle_trips(empty).count() == 0
    assert ops.speeding_episodes(empty, spark.createDataFrame([], USER_SNAPSHOT)).count() == 0
