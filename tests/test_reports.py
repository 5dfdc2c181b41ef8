"""Latest pings, driver keys, and the traffic and speeding reports."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.functions.keys import driver_key
from pinglake.plans import batch
from pinglake.plans.tables import Tables
from pinglake.sources.registry import newest_snapshot
from tests.fixtures import messages_df, newest_users, ping_messages, silver_df, snapshots_df


def fixture_silver(spark):
    return ops.clean_pings(ops.parse_pings(messages_df(spark, ping_messages())))


@pytest.mark.parametrize(
    "vehicle_id, key",
    [
        ("V-101", 2), ("V-0", 1), ("v-0", 1), ("V-1006", 2), ("V-7 ", 3), ("V- 7", 3), ("V--7", -1), ("V-+4", 5),
        ("V-", None), ("V-abc", None), ("V-1.5", None), ("V-１２", None), ("V-99999999999", None),
        ("V-2147483647", 3), ("V-2147483648", None), ("X", None), (None, None), ("AB12", 3),
    ],
)
def test_driver_key(spark, vehicle_id, key):
    df = spark.createDataFrame([(vehicle_id,)], "vehicle_id string")
    assert df.select(driver_key("vehicle_id").alias("k")).first().k == key


def test_fixture_traffic_report_newest_snapshot(spark):
    rows = ops.traffic_report(fixture_silver(spark), newest_users(spark)).collect()
    assert [(r.vehicle_id, r.current_speed_kmh, r.driver_name) for r in rows] == [
        ("V-101", 81, "Driver Two"),
        ("V-106", 95, "Driver Two"),
        ("V-103", 199, "Driver Four"),
        ("V-102", 80, "Driver Three"),
        ("V-104", -5, "Driver Five"),
    ]


def test_fixture_speeding_report(spark):
    rows = ops.speeding_report(fixture_silver(spark), newest_users(spark)).collect()
    assert [(r.vehicle_id, r.current_speed_kmh) for r in rows] == [("V-103", 199), ("V-106", 95), ("V-101", 81)]
    assert [r.address for r in rows if r.vehicle_id == "V-101"] == ["2 New Road"]


def test_fixture_reports_with_every_snapshot(spark):
    silver = fixture_silver(spark)
    assert ops.traffic_report(silver, snapshots_df(spark)).count() == 9
    speeding = ops.speeding_report(silver, snapshots_df(spark))
    assert speeding.count() == 6
    assert ops.violation_count(speeding).collect()[0].asDict() == {"violations": 6, "has_violations": True}
    none = ops.speeding_report(silver, snapshots_df(spark), speed_limit=500)
    assert ops.violation_count(none).collect()[0].asDict() == {"violations": 0, "has_violations": False}


def test_salted_join_equals_broadcast_join(spark):
    silver = fixture_silver(spark)
    broadcast = ops.traffic_report(silver, snapshots_df(spark)).collect()
    salted = ops.traffic_report(silver, snapshots_df(spark), broadcast_rows=0).collect()
    assert Counter(broadcast) == Counter(salted)


def test_limit_is_tested_on_the_latest_ping_only(spark):
    silver = silver_df(spark, [("V-101", 150, 10), ("V-101", 40, 20), ("V-abc", 150, 30), (None, 150, 30)])
    assert ops.speeding_report(silver, newest_users(spark)).count() == 0
    latest = {r.vehicle_id: r.speed for r in ops.latest_pings(silver).collect()}
    assert latest == {"V-101": 40, "V-abc": 150, None: 150}


def test_latest_with_only_null_times(spark):
    silver = silver_df(spark, [("V-1", 10, None), ("V-1", 20, None), ("V-2", 5, 1)])
    rows = {r.vehicle_id: (r.speed, r.event_time) for r in ops.latest_pings(silver).collect()}
    assert rows["V-1"][1] is None and rows["V-1"][0] in (10, 20)


def test_latest_positions_take_one_whole_row(spark):
    silver = fixture_silver(spark).where(F.col("speed").isin(50, 90))  # rows 1 and 3: one second, two pings
    rows = ops.latest_positions(silver).collect()
    assert len(rows) == 1 and (rows[0].speed, rows[0].lat, rows[0].lon) in {(50, 10.0, 20.0), (90, 10.1, 20.1)}


def _silver_by_vehicle(rows):
    by_vehicle = defaultdict(list)
    for r in rows:
        by_vehicle[r.vehicle_id].append(r)
    return by_vehicle


def test_reports_follow_the_rules_on_tables(spark, sf001):
    tables = Tables(spark, sf001)
    silver_rows = tables.silver().collect()
    silver = spark.createDataFrame(silver_rows, tables.silver().schema)
    by_vehicle = _silver_by_vehicle(silver_rows)
    extracts = tables.users_extracts().collect()
    per_user = Counter(u.user_id for u in extracts)

    latest = ops.latest_positions(silver).collect()
    assert len(latest) == len(by_vehicle)
    for r in latest:
        times = [p.event_time for p in by_vehicle[r.vehicle_id] if p.event_time is not None]
        assert r.event_time == (max(times) if times else None)
        assert any((p.speed, p.latitude, p.longitude, p.event_time) == (r.speed, r.lat, r.lon, r.event_time)
                   for p in by_vehicle[r.vehicle_id])

    keys = {r.vehicle_id: r.driver_key for r in batch.driver_keys(spark, sf001).collect()}
    traffic = ops.traffic_report(silver, tables.users_extracts()).collect()
    expected_rows = sum(per_user.get(keys.get(r.vehicle_id), 0) for r in latest if r.vehicle_id is not None)
    assert len(traffic) == expected_rows
    times = [r.event_time for r in traffic]
    assert times == sorted(times, reverse=True)
    speeding = ops.speeding_report(silver, tables.users_extracts()).collect()
    assert Counter(speeding) <= Counter(traffic)
    assert Counter(speeding) == Counter(r for r in traffic if r.current_speed_kmh > 80)
    assert [r.current_speed_kmh for r in speeding] == sorted((r.current_speed_kmh for r in speeding), reverse=True)

    newest = ops.traffic_report(silver, newest_snapshot(tables.users_extracts())).collect()
    assert len({r.vehicle_id for r in newest}) == len(newest)


def test_report_jobs_have_report_columns(spark, sf001):
    cols = ["vehicle_id", "driver_name", "current_speed_kmh", "address", "event_time"]
    for job in ("traffic_report", "speeding_report", "traffic_report_latest_drivers", "speeding_report_latest_drivers"):
        assert getattr(batch, job)(spark, sf001).columns == cols
    assert batch.violation_count(spark, sf001).columns == ["violations", "has_violations"]


def test_report_plan_broadcasts_the_drivers(spark, sf001):
    plan = batch.speeding_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "partial_max_by" in plan  # latest ping chosen map-side before the shuffle
    assert "SortAggregate" not in plan
