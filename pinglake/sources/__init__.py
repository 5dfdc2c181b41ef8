"""Sources and sinks of the lake: the GPS topic, Parquet layers, the driver registry."""

from pinglake.sources.layers import layer_schema, read_layer, stream_layer
from pinglake.sources.messages import kafka_message_stream, message_file_stream, read_messages
from pinglake.sources.registry import (
    EmptyExtractError,
    newest_snapshot,
    read_registry_jdbc,
    read_snapshots,
    stamp_snapshot,
    write_snapshot,
    write_snapshots,
)

__all__ = [
    "EmptyExtractError",
    "kafka_message_stream",
    "layer_schema",
    "message_file_stream",
    "newest_snapshot",
    "read_layer",
    "read_messages",
    "read_registry_jdbc",
    "read_snapshots",
    "stamp_snapshot",
    "stream_layer",
    "write_snapshot",
    "write_snapshots",
]
