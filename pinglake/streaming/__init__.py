"""Structured Streaming jobs of the lake."""

from pinglake.streaming.layers import (
    gold_stream,
    start_bronze_ingest,
    start_gold_console,
    start_gold_windows,
    start_silver_clean,
    start_speeding_alerts,
)
from pinglake.streaming.lake import LakePaths, run_telemetry_streams, start_telemetry_streams
from pinglake.streaming.positions import current_positions, position_changelog, start_latest_positions, start_position_changelog
from pinglake.streaming.sinks import (
    AS_SOON_AS_POSSIBLE,
    FIVE_SECONDS,
    UNTIL_CAUGHT_UP,
    SinkCheckpointMismatch,
    check_sink_checkpoint,
    last_versions,
)

__all__ = [
    "AS_SOON_AS_POSSIBLE",
    "FIVE_SECONDS",
    "LakePaths",
    "SinkCheckpointMismatch",
    "UNTIL_CAUGHT_UP",
    "check_sink_checkpoint",
    "current_positions",
    "gold_stream",
    "last_versions",
    "position_changelog",
    "run_telemetry_streams",
    "start_bronze_ingest",
    "start_gold_console",
    "start_gold_windows",
    "start_latest_positions",
    "start_position_changelog",
    "start_silver_clean",
    "start_speeding_alerts",
    "start_telemetry_streams",
]
