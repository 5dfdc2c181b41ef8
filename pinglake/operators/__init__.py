"""DataFrame operators of the lake: each takes and returns a DataFrame."""

from pinglake.operators.fleet import (
    active_vehicles_approx,
    fleet_kpis,
    inspect_layer,
    layer_counts,
    preview,
    recent_pings,
    recent_pings_from_bronze,
    recent_windows,
    schema_table,
    show_layer,
)
from pinglake.operators.heat import heat_map
from pinglake.operators.late import late_pings
from pinglake.operators.latest import latest_per_vehicle, latest_pings, latest_positions
from pinglake.operators.nearby import vehicles_nearby
from pinglake.operators.pings import clean_pings, encode_pings, parse_pings, plausible_pings, rejected_messages, with_event_time
from pinglake.operators.reports import speeding_report, traffic_report, violation_count
from pinglake.operators.routes import trip_flows, trip_routes
from pinglake.operators.runs import speeding_episodes, vehicle_trips
from pinglake.operators.speeds import hourly_speeds, speed_percentiles, speeding_subtotals
from pinglake.operators.windows import closed_speed_windows, speed_windows

__all__ = [
    "active_vehicles_approx",
    "clean_pings",
    "closed_speed_windows",
    "encode_pings",
    "fleet_kpis",
    "heat_map",
    "hourly_speeds",
    "inspect_layer",
    "late_pings",
    "latest_per_vehicle",
    "latest_pings",
    "latest_positions",
    "layer_counts",
    "parse_pings",
    "plausible_pings",
    "rejected_messages",
    "preview",
    "recent_pings",
    "recent_pings_from_bronze",
    "recent_windows",
    "schema_table",
    "show_layer",
    "speed_percentiles",
    "speed_windows",
    "speeding_episodes",
    "speeding_report",
    "speeding_subtotals",
    "traffic_report",
    "trip_flows",
    "trip_routes",
    "vehicle_trips",
    "vehicles_nearby",
    "violation_count",
    "with_event_time",
]
