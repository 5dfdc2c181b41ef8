"""Fleet KPIs, feeds, layer inspection and the dashboard refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.plans import batch, dashboard
from pinglake.plans.tables import Tables
from pinglake.schemas import GOLD, SILVER
from pinglake.sources.layers import read_layer
from tests.fixtures import messages_df, ping_messages, silver_df


def fixture_silver(spark):
    return ops.clean_pings(ops.parse_pings(messages_df(spark, ping_messages())))


def test_fixture_kpis(spark):
    row = ops.fleet_kpis(fixture_silver(spark)).collect()[0]
    assert row.asDict() == {"active_vehicles": 6, "latest_speed": 81, "total_records": 10}


def test_kpis_of_empty_silver(spark):
    empty = spark.createDataFrame([], SILVER)
    assert ops.fleet_kpis(empty).collect()[0].asDict() == {"active_vehicles": 0, "latest_speed": None, "total_records": 0}
    assert ops.active_vehicles_approx(empty).collect()[0].active_vehicles == 0


def test_kpis_count_ids_exactly(spark):
    silver = silver_df(spark, [("V-0", 1, 1), ("v-0", 2, 2), ("V-0 ", 3, 3), (None, 4, None), ("V-abc", 5, 4)])
    row = ops.fleet_kpis(silver).collect()[0]
    assert (row.active_vehicles, row.latest_speed, row.total_records) == (4, 5, 5)
    only_null_times = silver_df(spark, [("V-1", 7, None)])
    assert ops.fleet_kpis(only_null_times).collect()[0].latest_speed == 7


def test_approximate_count_is_close(spark, data_root):
    for table_set in ("sf0.01", "sf0.1", "odd"):
        tables = f"{data_root}/{table_set}"
        exact = batch.fleet_kpis(spark, tables).collect()[0].active_vehicles
        approx = batch.active_vehicles_approx(spark, tables).collect()[0].active_vehicles
        assert abs(approx - exact) <= 0.1 * exact


def test_approximate_count_ignores_order_and_repeats(spark, sf001):
    silver = Tables(spark, sf001).silver()
    a = ops.active_vehicles_approx(silver).collect()[0][0]
    b = ops.active_vehicles_approx(silver.unionAll(silver).repartition(3)).collect()[0][0]
    assert a == b


def test_recent_pings(spark, sf001):
    silver_rows = Tables(spark, sf001).silver().collect()
    silver = spark.createDataFrame(silver_rows, SILVER)
    recent = ops.recent_pings(silver).collect()
    newest = sorted((r.event_time for r in silver_rows if r.event_time is not None), reverse=True)[:10]
    assert [r.event_time for r in recent] == newest
    assert all(r in silver_rows for r in recent)
    few = silver_df(spark, [("V-1", 1, None), ("V-1", 2, 5)])
    assert [r.speed for r in ops.recent_pings(few).collect()] == [2, 1]


def test_recent_windows(spark, sf001):
    gold = batch.speed_windows_closed(spark, sf001).collect()
    recent = batch.recent_windows(spark, sf001).collect()
    starts = sorted((r.start for r in gold), reverse=True)[:10]
    assert [r.start for r in recent] == starts


def test_recent_windows_of_missing_gold(spark, scratch):
    assert batch.recent_stored_windows(spark, f"{scratch}/gold").collect() == []
    assert read_layer(spark, f"{scratch}/gold", GOLD, missing_ok=True).schema == GOLD


def test_layer_counts_and_preview(spark, sf001):
    counts = {r.layer: r.row_count for r in batch.layer_counts(spark, sf001).collect()}
    tables = Tables(spark, sf001)
    assert counts == {
        "bronze": tables.bronze_pings().count(),
        "silver": tables.silver().count(),
        "gold": batch.speed_windows_closed(spark, sf001).count(),
    }
    assert counts["silver"] <= counts["bronze"]
    preview = batch.layer_preview(spark, sf001).collect()
    assert len(preview) == 5
    assert all(r in tables.bronze_pings().collect() for r in preview)


def test_layer_schema(spark, sf001):
    rows = [tuple(r) for r in batch.layer_schema(spark, sf001).collect()]
    assert rows == [
        (1, "vehicle_id", "string", True),
        (2, "latitude", "double", True),
        (3, "longitude", "double", True),
        (4, "speed", "int", True),
        (5, "timestamp", "double", True),
        (6, "ingestion_time", "timestamp", True),
    ]


def test_dashboard_refresh(spark, sf001, scratch):
    panels = dashboard.dashboard_refresh(spark, sf001).collect()
    fleet = {r.metric: r.value for r in panels if r.panel == "fleet"}
    kpis = batch.fleet_kpis(spark, sf001).collect()[0]
    assert fleet == {"active_vehicles": kpis.active_vehicles, "latest_speed": kpis.latest_speed, "total_records": kpis.total_records}
    assert sum(r.panel == "position" for r in panels) == kpis.active_vehicles + 1  # the null id is a vehicle too
    assert sum(r.panel == "recent" for r in panels) == 10

    seen = []
    done = dashboard.run_dashboard(spark, f"{scratch}/silver", lambda df: seen.append(df.collect()), every_seconds=0.01, refreshes=2)
    assert done == 2 and [len(s) for s in seen] == [3, 3]  # a missing silver layer shows an empty fleet


def test_one_line_addresses(spark):
    from pinglake.functions.text import one_line

    # Made-up addresses for the test.
    df = spark.createDataFrame([("1 Road\nTown",), (" a \n b\r\n",), (None,), ("plain",)], "address string")
    assert [r.a for r in df.select(one_line("address").alias("a")).collect()] == ["1 Road, Town", " a ,  b\r, ", None, "plain"]


def test_no_python_evaluation_in_batch_plans(spark, sf001):
    for job in ("fleet_kpis", "latest_positions", "speed_windows_closed", "traffic_report", "parse_messages", "driver_keys"):
        plan = getattr(batch, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job


def test_top_k_plans(spark, sf001):
    plan = batch.recent_pings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_event_time_column_is_utc_instant(spark, sf001):
    row = batch.event_times(spark, sf001).where(F.col("event_time").isNotNull()).first()
    assert row.event_time == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(row.timestamp))


def test_inspect_layer(spark, sf001, capsys):
    bronze = Tables(spark, sf001).bronze_pings()
    total, sample, schema = ops.inspect_layer(bronze)
    assert total == bronze.count() and len(sample) == 5 and schema == bronze.schema
    assert f"rows: {total}" in capsys.readouterr().out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_recent_pings_from_bronze_equal_full_path(spark, data_root, table_set):
    bronze = Tables(spark, f"{data_root}/{table_set}").bronze_pings()
    sliced = ops.recent_pings_from_bronze(bronze).collect()
    full = ops.recent_pings(ops.clean_pings(bronze)).collect()
    assert [r.event_time for r in sliced] == [r.event_time for r in full]
    candidates = {
        (r.vehicle_id, r.speed, r.latitude, r.longitude, r.event_time)
        for r in ops.with_event_time(ops.plausible_pings(bronze)).collect()
    }
    assert all(tuple(r) in candidates for r in sliced)


@pytest.mark.parametrize(
    "rows",
    [
        # The newest ping sent 300 times and three others: fewer than ten timed rows in all.
        [("V-1", 1.0, 1.0, 50, 100.0)] * 300 + [("V-2", 1.0, 1.0, 40, 10.0), ("V-3", 1.0, 1.0, 30, None), ("V-4", 1.0, 1.0, 20, 5.0)],
        # A hot copy group at the newest time above many ordinary pings.
        [("V-9", 1.0, 1.0, 70, 5000.0)] * 400 + [(f"V-{i}", 1.0, 1.0, i % 150, float(i)) for i in range(200)],
        # Only null and unusable times.
        [("V-1", 1.0, 1.0, 10, None), ("V-2", 1.0, 1.0, 10, "NaN"), ("V-3", 1.0, 1.0, 10, "1704067200000")],
    ],
)
def test_recent_pings_from_bronze_edge_cases(spark, rows):
    from tests.fixtures import bronze_df

    bronze = bronze_df(spark, rows)
    sliced = ops.recent_pings_from_bronze(bronze).collect()
    full = ops.recent_pings(ops.clean_pings(bronze)).collect()
    assert [r.event_time for r in sliced] == [r.event_time for r in full]
    assert len(sliced) == len(full)
