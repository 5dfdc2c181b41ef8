"""Jobs that de-duplicate bronze once, and a report from made-up messages to its last value."""

from __future__ import annotations

import datetime as dt
import json

from pinglake.plans import batch, dashboard
from pinglake.schemas import MESSAGE, USER_SNAPSHOT


def _deduplications(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Aggregate [vehicle_id#" in line and "_dedup_ts#" in line.split("]")[0] for line in plan.splitlines())


def test_bronze_is_deduplicated_once(spark, sf001):
    assert _deduplications(batch.clean_pings(spark, sf001)) == 1
    assert _deduplications(dashboard.dashboard_refresh(spark, sf001)) == 2  # all of it, and the newest slice
    assert _deduplications(batch.late_pings_dropped(spark, sf001)) == 0  # landed before


def test_speeding_report_from_messages(spark, scratch):
    t0 = 1_717_804_800
    pings = [("V-12", 120, 5.5), ("V-12", 90, 7.25), ("V-12", 90, 7.25), ("V-12", 250, 9.0), ("V-3", 81, 1.0), ("V-5", 80, 1.0), ("V-x", 130, 1.0), ("V-4", 100, 1.0), ("V-4", 20, 2.0)]
    texts = [json.dumps({"vehicle_id": v, "speed": s, "timestamp": t0 + t}) for v, s, t in pings] + ['{"vehicle_id":"V-3","speed":99} noise']
    now = dt.datetime(2024, 6, 8)
    spark.createDataFrame([(0, i, now, t.encode()) for i, t in enumerate(texts)], MESSAGE).write.parquet(f"{scratch}/gps_messages.parquet")
    users = [(n, f"Driver {n}", f"{n} First Road", now, dt.date(2024, 6, 7)) for n in range(1, 6)]
    by_name = [dict(zip(("user_id", "name", "address", "created_at", "snapshot_date"), u, strict=True)) for u in users]
    spark.createDataFrame([tuple(u[f.name] for f in USER_SNAPSHOT.fields) for u in by_name], USER_SNAPSHOT).write.parquet(f"{scratch}/users_extracts.parquet")
    rows = [tuple(r) for r in batch.speeding_report_from_messages(spark, scratch).collect()]
    at = lambda seconds: dt.datetime(2024, 6, 8, 0, 0, seconds)
    assert rows == [("V-12", "Driver 3", 90, "3 First Road", at(7)), ("V-3", "Driver 4", 81, "4 First Road", at(1))]
