"""Broadcasting only what has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BROADCAST_ROWS = 200_000


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows, else as it is, for a
    shuffle join.  The rows are counted, so ``df`` should be a landed table."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
