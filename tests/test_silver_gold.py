"""Bronze to silver to gold on hand-made pings, and against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.functions.time import event_time
from pinglake.plans import batch
from pinglake.plans.reference import SQL_JOBS, reference_sql
from pinglake.plans.tables import Tables
from tests.fixtures import PINGS, T0, bronze_df, messages_df, ping_messages, silver_df

UTC = dt.timezone.utc


def at(offset: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(T0 + offset, UTC).replace(tzinfo=None)


def fixture_silver(spark):
    return ops.clean_pings(ops.parse_pings(messages_df(spark, ping_messages())))


def test_fixture_silver_rows(spark):
    silver = fixture_silver(spark)
    assert silver.columns == ["vehicle_id", "speed", "latitude", "longitude", "event_time"]
    rows = silver.collect()
    assert len(rows) == 10
    assert Counter(r.vehicle_id for r in rows) == {"V-101": 4, "V-102": 2, "V-103": 1, "V-104": 1, "V-105": 1, "V-106": 1}
    times = sorted(r.event_time for r in rows if r.vehicle_id == "V-101")
    assert times == [at(5), at(5), at(59), at(60)]  # 59.999 is cut, never rounded up
    assert min(r.speed for r in rows) == -5 and max(r.speed for r in rows) == 199


def test_filter_runs_before_dedup(spark):
    bronze = bronze_df(spark, [("V-1", 1.0, 1.0, 250, 1.0), ("V-1", 1.0, 1.0, 70, 1.0)])
    assert [r.speed for r in ops.clean_pings(bronze).collect()] == [70]


def test_differing_repeats_leave_one(spark):
    bronze = bronze_df(spark, [("V-1", 1.0, 1.0, 60, 1.0), ("V-1", 2.0, 2.0, 70, 1.0)])
    assert ops.clean_pings(bronze).count() == 1


def test_nulls_and_nan_are_one_key_each(spark):
    rows = [
        (None, 1.0, 1.0, 10, 1.0), (None, 1.0, 1.0, 10, 1.0),
        ("V-1", 1.0, 1.0, 10, None), ("V-1", 2.0, 1.0, 11, None),
        ("V-1", 1.0, 1.0, 10, "NaN"), ("V-1", 1.0, 1.0, 12, "NaN"),
        ("V-1", 1.0, 1.0, 10, "1704067200000"),
    ]
    silver = ops.clean_pings(bronze_df(spark, rows)).collect()
    assert len(silver) == 4
    assert sum(r.event_time is None for r in silver) == 3  # null, NaN and a millisecond epoch


@pytest.mark.parametrize(
    "seconds, expected",
    [
        (1717804859.999, dt.datetime(2024, 6, 8, 0, 0, 59)),
        (0.0, dt.datetime(1970, 1, 1)),
        (253402300799.5, dt.datetime(9999, 12, 31, 23, 59, 59)),
        (253402300800.0, None),
        (-0.5, None),
        (float("nan"), None),
        (1717804859999.0, None),
        (None, None),
    ],
)
def test_event_time(spark, seconds, expected):
    df = spark.createDataFrame([(seconds,)], "s double")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        value = df.select(F.unix_micros(event_time("s")).alias("u")).first().u
        got = None if value is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=value)
        assert got == expected
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fixture_gold(spark):
    gold = {(r.start, r.vehicle_id): (r.avg_speed, r.total_pings) for r in ops.speed_windows(fixture_silver(spark)).collect()}
    expected = {
        (at(0), "V-101"): (80.0, 3), (at(0), "V-102"): (100.0, 2), (at(0), "V-103"): (199.0, 1),
        (at(0), "V-104"): (-5.0, 1), (at(0), "V-105"): (110.0, 1), (at(0), "V-106"): (95.0, 1),
        (at(60), "V-101"): (81.0, 1),
    }
    assert gold == expected
    closed = ops.closed_speed_windows(fixture_silver(spark)).collect()
    assert closed == []  # the newest ping is at 60 s, so the watermark (50 s) closes nothing


def test_closed_windows_follow_the_newest_ping(spark):
    silver = silver_df(spark, [("V-1", 10, 5), ("V-1", 20, 50), ("V-2", 30, 75), ("V-2", 40, 130), (None, 5, 1), ("V-3", 1, None)])
    closed = {(r.start, r.vehicle_id, r.total_pings) for r in ops.closed_speed_windows(silver).collect()}
    assert closed == {(at(0), "V-1", 2), (at(60), "V-2", 1), (at(0), None, 1)}
    empty = silver_df(spark, [("V-3", 1, None)])
    assert ops.closed_speed_windows(empty).count() == 0 and ops.speed_windows(empty).count() == 0


def test_gold_against_plain_python(spark, sf001):
    silver = Tables(spark, sf001).silver().collect()
    groups = defaultdict(list)
    for r in silver:
        if r.event_time is not None:
            minute = r.event_time.replace(second=0)
            groups[(minute, r.vehicle_id)].append(r.speed)
    gold = ops.speed_windows(spark.createDataFrame(silver, ops.clean_pings(Tables(spark, sf001).bronze_pings()).schema)).collect()
    assert len(gold) == len(groups)
    for r in gold:
        speeds = groups[(r.start, r.vehicle_id)]
        assert r.end - r.start == dt.timedelta(minutes=1)
        assert r.total_pings == len(speeds) and math.isclose(r.avg_speed, sum(speeds) / len(speeds))
    assert sum(r.total_pings for r in gold) == sum(r.event_time is not None for r in silver)
    newest = max(r.event_time for r in silver if r.event_time is not None)
    closed = batch.speed_windows_closed(spark, sf001).collect()
    assert {(r.start, r.vehicle_id) for r in closed} == {
        k for k in groups if k[0] + dt.timedelta(minutes=1) <= newest - dt.timedelta(seconds=10)
    }


def test_silver_against_plain_python(spark, data_root):
    tables = f"{data_root}/odd"
    bronze = Tables(spark, tables).bronze_pings().collect()
    keys = set()
    for r in bronze:
        if r.speed is not None and r.speed < 200:
            ts = "NaN" if r.timestamp is not None and math.isnan(r.timestamp) else r.timestamp
            keys.add((r.vehicle_id, ts))
    silver = batch.clean_pings(spark, tables).collect()
    assert len(silver) == len(keys)
    assert batch.messages_to_silver(spark, tables).columns == batch.clean_pings(spark, tables).columns


def _duck(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("bronze_pings", "users", "users_extracts", "gps_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            v = "NaN"
        elif isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("job", SQL_JOBS)
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_jobs_equal_reference_sql(spark, data_root, job, table_set):
    tables = f"{data_root}/{table_set}"
    got = Counter(_norm(r) for r in getattr(batch, job)(spark, tables).collect())
    want = Counter(_norm(r) for r in _duck(reference_sql(job), tables))
    assert got == want


def test_plausible_filter_reaches_the_scan(spark, sf001):
    plan = batch.plausible_pings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(speed), LessThan(speed,200)]" in plan


def test_fixture_rows_cover_every_case():
    assert len(PINGS) == 14


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_watermark_from_bronze_equals_silver(spark, data_root, table_set):
    tables = Tables(spark, f"{data_root}/{table_set}")
    newest = lambda df: df.agg(F.max("event_time")).first()[0]
    assert newest(tables.silver()) == newest(tables.timed_bronze())
    plan = batch.speed_windows_closed(spark, f"{data_root}/{table_set}")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # de-duplication and windows; the cut-off adds none
