"""pinglake: a vehicle-telemetry lake on Spark.

GPS pings flow from a topic into bronze (parsed), silver (plausible,
de-duplicated, with event time) and gold (speed per vehicle and minute), in
batch or as Structured Streaming queries that share the same transforms.  A
driver registry is snapshotted daily and joined to each vehicle's latest ping
for traffic and speeding reports, next to fleet KPIs and current positions.
"""

from pinglake.session import build_session, new_run_dir, shared_dir

__all__ = ["build_session", "new_run_dir", "shared_dir"]
