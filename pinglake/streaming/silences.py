"""Vehicles gone silent: every stretch of time in which a vehicle sent no ping.

A vehicle's state is the list of its stretches of pings with no long gap.  A late ping
lengthens a stretch, joins two or begins one of its own, so the silences between them
change; each trigger publishes the changed ones, and those that are none any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pinglake.operators.pings import plausible_pings
from pinglake.operators.runs import known_pings
from pinglake.streaming.changelog import SNAPSHOT_EVERY, Changelog
from pinglake.streaming.sinks import AS_SOON_AS_POSSIBLE

MAX_SILENCE = 600
SILENCE_FIELDS = ["vehicle_id", "silent_from", "silent_until"]
CHANGE = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("silent_from", T.TimestampType()),
        T.StructField("silent_until", T.TimestampType()),
        T.StructField("filled", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def merged(starts: np.ndarray, ends: np.ndarray, max_silence: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in any order, joined where at most ``max_silence`` seconds lie between them."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    breaks = np.flatnonzero(starts[1:] - ends[:-1] > max_silence)
    return starts[np.append(0, breaks + 1)], ends[np.append(breaks, len(ends) - 1)]


def silences(starts: np.ndarray, ends: np.ndarray) -> dict[int, int | None]:
    """When each silence begins and ends; the one after the last ping has no end yet."""
    return dict(zip(ends.tolist(), [*starts[1:].tolist(), None], strict=True))


def silence_changes(bronze: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """From a bronze stream, each trigger's new, changed and ``filled`` silences.

    Each task first joins its pings to stretches, so a busy vehicle sends few rows to its state.
    """
    pings = known_pings(plausible_pings(bronze)).select("vehicle_id", F.unix_seconds("event_time").alias("first"), F.unix_seconds("event_time").alias("last"))

    def combine(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part = part.sort_values(["vehicle_id", "first"])
            new = (part["vehicle_id"] != part["vehicle_id"].shift()) | (part["first"].diff() > max_silence)
            yield part.groupby(new.cumsum()).agg({"vehicle_id": "first", "first": "min", "last": "max"})

    def update(vehicle: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(own, np.int64) for own in (state.get if state.exists else ([], [])))
        before = silences(starts, ends) if len(starts) else {}
        for part in parts:
            starts, ends = merged(np.append(starts, part["first"]), np.append(ends, part["last"]), max_silence)
        state.update((starts.tolist(), ends.tolist()))
        after = silences(starts, ends)
        rows = [(vehicle[0], at, until, False) for at, until in after.items() if at not in before or before[at] != until]
        rows += [(vehicle[0], at, None, True) for at in before if at not in after]
        yield pd.DataFrame(rows, columns=["vehicle_id", "at", "until", "filled"]).astype({"until": "Int64"})

    changes = pings.mapInPandas(combine, pings.schema).groupBy("vehicle_id").applyInPandasWithState(
        update, "vehicle_id string, at long, until long, filled boolean", "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )
    return changes.select("vehicle_id", F.timestamp_seconds("at").alias("silent_from"), F.timestamp_seconds("until").alias("silent_until"), "filled")


def _changelog(path: str) -> Changelog:
    return Changelog(path, CHANGE, ("vehicle_id", "silent_from"), over="filled")


def start_silence_watch(
    bronze: DataFrame,
    changelog_path: str,
    checkpoint: str,
    trigger: dict | None = AS_SOON_AS_POSSIBLE,
    max_silence: int = MAX_SILENCE,
    name: str | None = "vehicle_silences",
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Publish at each trigger what its pings change in the silences of more than ``max_silence`` seconds."""
    return _changelog(changelog_path).start(silence_changes(bronze, max_silence), "append", checkpoint, trigger, name, snapshot_every)


def vehicle_silences(spark: SparkSession, changelog_path: str, max_silence: int = MAX_SILENCE) -> DataFrame:
    """All silences as published so far.

    One that still lasts has no ``silent_until``; it counts once the newest ping of the whole
    fleet is more than ``max_silence`` seconds later.
    """
    found = _changelog(changelog_path).newest(spark)
    # Every vehicle's last ping begins an open silence, so the fleet's newest is among them.
    newest = found.select(F.max("silent_from")).scalar()
    lasting = F.unix_seconds(newest) - F.unix_seconds("silent_from") > max_silence
    return found.where(F.col("silent_until").isNotNull() | lasting).select(*SILENCE_FIELDS)
