"""Column functions of the lake: built-in Spark expressions only, so they stay
inside whole-stage code generation and work on batch and streaming frames."""

from pinglake.functions.keys import driver_key, numeric_suffix
from pinglake.functions.messages import decode_ping_value, encode_ping_value
from pinglake.functions.text import one_line
from pinglake.functions.time import MAX_EPOCH_SECONDS, event_time

__all__ = [
    "MAX_EPOCH_SECONDS",
    "decode_ping_value",
    "driver_key",
    "encode_ping_value",
    "event_time",
    "numeric_suffix",
    "one_line",
]
