"""Registry snapshots: dated extracts, reruns, and reading them back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pinglake.plans import batch
from pinglake.plans.tables import Tables
from pinglake.schemas import USERS
from pinglake.sources.registry import EmptyExtractError, read_snapshots, write_snapshot, write_snapshots
from tests.fixtures import snapshots_df


def _users(spark, rows):
    created = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(uid, name, addr, created) for uid, name, addr in rows], USERS)


def test_snapshot_rerun_replaces_only_that_day(spark, scratch):
    folder = f"{scratch}/users"
    write_snapshots(snapshots_df(spark), folder)
    # Made-up drivers for the test.
    rerun = _users(spark, [(2, "Driver Two", "2 Third Road"), (9, " NEW  name ", "a\nb")])
    write_snapshot(rerun, folder, dt.date(2024, 1, 1))
    rows = read_snapshots(spark, folder, "all").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.snapshot_date, set()).add((r.user_id, r.name, r.address))
    assert by_day[dt.date(2024, 1, 1)] == {(2, "Driver Two", "2 Third Road"), (9, " NEW  name ", "a\nb")}
    assert len(by_day[dt.date(2024, 1, 2)]) == 4
    latest = read_snapshots(spark, folder, "latest").collect()
    assert {r.snapshot_date for r in latest} == {dt.date(2024, 1, 2)} and len(latest) == 4


def test_empty_extract_is_refused(spark, scratch):
    folder = f"{scratch}/users"
    write_snapshots(snapshots_df(spark), folder)
    with pytest.raises(EmptyExtractError):
        write_snapshot(spark.createDataFrame([], USERS), folder, dt.date(2024, 1, 2))
    assert read_snapshots(spark, folder, "all").count() == 7


def test_snapshot_extract_job(spark, sf001):
    users = Tables(spark, sf001).users()
    landed = batch.users_snapshot_extract(spark, sf001, dt.date(2024, 6, 9))
    assert landed.columns == ["user_id", "name", "address", "created_at", "snapshot_date"]
    assert landed.drop("snapshot_date").exceptAll(users).count() == 0
    assert landed.count() == users.count()
    assert {r.snapshot_date for r in landed.select("snapshot_date").distinct().collect()} == {dt.date(2024, 6, 9)}
    today = batch.users_snapshot_extract(spark, sf001)
    assert today.select(F.max("snapshot_date")).first()[0] == dt.datetime.now(dt.timezone.utc).date()


def test_uncommitted_files_are_not_read(spark, scratch):
    folder = f"{scratch}/users"
    write_snapshots(snapshots_df(spark), folder)
    # A write that never committed leaves its files under _temporary.
    snapshots_df(spark).write.parquet(f"{folder}/_temporary/0/task_0")
    assert read_snapshots(spark, folder, "all").count() == 7


def test_read_snapshots_rejects_unknown_mode(spark, scratch):
    with pytest.raises(ValueError):
        read_snapshots(spark, scratch, "some")
