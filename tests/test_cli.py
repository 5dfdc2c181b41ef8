"""The command-line runner."""

from __future__ import annotations

from pinglake.__main__ import jobs, main


def test_job_listing(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "speeding_report" in listed and "telemetry_streams" in listed and "land_silver" not in listed
    assert set(jobs()) >= {"traffic_report", "fleet_kpis", "dashboard_refresh", "gold_windows_stream"}


def test_job_written_as_parquet(spark, sf001, scratch):
    out = f"{scratch}/violations"
    assert main(["violation_count", sf001, "--out", out]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row.has_violations == (row.violations > 0)
