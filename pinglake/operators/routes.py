"""Where trips go: their routes with few points, and the flows between areas.

A route is simplified by Douglas-Peucker.  Pieces of a route are independent of each
other once their ends are known, so a very long one is first split at its farthest
points by Spark, until every piece is short enough for one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pinglake.functions.geo import EARTH_RADIUS_KM
from pinglake.operators.runs import TRIP_GAP, run_pieces, sliced_pings, slowest_pings, vehicle_trips
from pinglake.session import land

TOLERANCE_M = 20.0
#: Positions that one task simplifies at once.
LONGEST_PIECE = 20_000
AREAS_PER_DEGREE = 32
PIECE = ("vehicle_id", "start_time", "hour")
POINT = ("timestamp", "lat", "lon")


def trip_flows(bronze: DataFrame, max_gap: int = TRIP_GAP, areas: int = AREAS_PER_DEGREE) -> DataFrame:
    """Number, mean duration and mean length of the trips from each area to each other one.

    Areas are squares of one ``areas``-th of a degree.  Trips need two usable positions;
    those that end where they began count too.
    """
    def area(place: str, at: str, name: str) -> Column:
        return F.floor(F.col(f"{place}.{at}") * areas).cast("int").alias(name)

    trips = vehicle_trips(bronze, max_gap).where("places >= 2").withColumn("seconds", F.unix_seconds("end_time") - F.unix_seconds("start_time"))
    ends = [area(p, at, f"{name}_{axis}") for p, name in (("origin", "from"), ("destination", "to")) for at, axis in (("latitude", "y"), ("longitude", "x"))]
    return trips.groupBy(*ends).agg(F.count("*").alias("trips"), (F.avg("seconds") / 60).alias("avg_minutes"), F.avg("distance_km").alias("avg_km"))


def trip_positions(bronze: DataFrame, max_gap: int = TRIP_GAP) -> DataFrame:
    """Every usable position of a trip, with the trip's ``start_time`` and the UTC ``hour`` it falls in."""
    sliced = land(sliced_pings(slowest_pings(bronze), F.lit(True), max_gap), "sliced-pings")
    pieces = run_pieces(sliced, max_gap)
    starts = pieces.groupBy("vehicle_id", "alone", "run").agg(F.min("start").alias("began"), F.collect_list(F.struct("slice", "piece")).alias("pieces"))
    starts = starts.select("vehicle_id", F.timestamp_seconds("began").alias("start_time"), F.inline("pieces"))
    located = sliced.where("place IS NOT NULL").join(starts, ["vehicle_id", "slice", "piece"])
    hour = F.floor(F.col("at") / 3600).alias("hour")
    return located.select("vehicle_id", "start_time", hour, "timestamp", F.col("place.latitude").alias("lat"), F.col("place.longitude").alias("lon"))


def _offset(point: Column, start: Column, end: Column, shrink: Column) -> Column:
    """Metres from a point to the segment between two others, on a plane."""
    metres = EARTH_RADIUS_KM * 1000
    x, y = (F.radians(point["lon"] - start["lon"]) * shrink * metres, F.radians(point["lat"] - start["lat"]) * metres)
    dx, dy = (F.radians(end["lon"] - start["lon"]) * shrink * metres, F.radians(end["lat"] - start["lat"]) * metres)
    along = F.coalesce(F.least(F.greatest((x * dx + y * dy) / F.nullif(dx * dx + dy * dy, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    return F.sqrt((x - along * dx) ** 2 + (y - along * dy) ** 2)


def split_long_pieces(pieces: DataFrame, positions: DataFrame, tolerance_m: float, longest: int) -> DataFrame:
    """The positions of the given pieces, dealt to segments of at most ``longest``.

    A segment runs from ``start`` up to but without ``end``.  Each round splits those that are
    still too long at their farthest position, or keeps nothing but their start.
    """
    long = pieces.select(*PIECE, F.col("first").alias("start"), F.col("last").alias("end"), F.cos(F.radians("first.lat")).alias("shrink"))
    rows = positions.join(F.broadcast(long), [*PIECE]).select(*PIECE, F.struct(*POINT).alias("point"), "start", "end", "shrink").where("point.timestamp < end.timestamp")
    key, done = [*PIECE, F.col("start.timestamp").alias("from")], None
    while True:
        rows = land(rows, "long-pieces")
        away = _offset(F.col("point"), F.col("start"), F.col("end"), F.col("shrink"))
        farthest = F.struct(away.alias("away"), (-F.col("point.timestamp")).alias("early"), F.col("point").alias("at"))
        segments = land(rows.groupBy(*key).agg(F.count("*").alias("points"), F.max(farthest).alias("far")), "long-segments")
        long = segments.where(F.col("points") > longest)
        own = rows.withColumn("from", F.col("start.timestamp"))
        short = own.join(segments.where(F.col("points") <= longest), [*PIECE, "from"], "left_semi").drop("from")
        done = short if done is None else done.union(short)
        if long.isEmpty():
            return done
        # Long segments are few: each has more than ``longest`` positions.
        cut = own.join(F.broadcast(long), [*PIECE, "from"]).where((F.col("far.away") > tolerance_m) | (F.col("point.timestamp") == F.col("from")))
        far = F.col("far.away") > tolerance_m
        later = F.col("point.timestamp") >= F.col("far.at.timestamp")
        rows = cut.select(*PIECE, "point", F.when(far & later, F.col("far.at")).otherwise(F.col("start")).alias("start"), F.when(far & ~later, F.col("far.at")).otherwise(F.col("end")).alias("end"), "shrink")


def kept_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Douglas-Peucker: which points of a line stay."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    open_parts = [(0, len(x) - 1)]
    while open_parts:
        start, end = open_parts.pop()
        if end - start < 2:
            continue
        px, py = x[start + 1 : end] - x[start], y[start + 1 : end] - y[start]
        dx, dy = x[end] - x[start], y[end] - y[start]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        far = int(np.argmax(away))
        if away[far] > tolerance:
            keep[start + 1 + far] = True
            open_parts += [(start, start + 1 + far), (start + 1 + far, end)]
    return keep


def trip_routes(bronze: DataFrame, tolerance_m: float = TOLERANCE_M, max_gap: int = TRIP_GAP, longest: int = LONGEST_PIECE) -> DataFrame:
    """The positions that draw every trip's route to within ``tolerance_m`` metres.

    Trips are those of ``vehicle_trips``, cut at every full UTC hour; each piece keeps its
    first and last position, and every other one that lies too far from the line without it.
    """
    positions = land(trip_positions(bronze, max_gap), "trip-positions")
    point = F.struct(*POINT)
    pieces = positions.groupBy(*PIECE).agg(F.count("*").alias("points"), F.min_by(point, "timestamp").alias("first"), F.max_by(point, "timestamp").alias("last"))
    pieces = land(pieces, "route-pieces")
    long = pieces.where(F.col("points") > longest)
    short = positions.join(long, [*PIECE], "left_anti").groupBy(*PIECE).agg(F.collect_list(point).alias("points"))
    parts = short.select("vehicle_id", "start_time", "points", F.lit(None).cast("double").alias("shrink"), F.lit(True).alias("whole"))
    if not long.isEmpty():
        segments = split_long_pieces(long, positions, tolerance_m, longest).groupBy(*PIECE, "start", "end", "shrink").agg(F.collect_list("point").alias("points"))
        parts = parts.union(segments.select("vehicle_id", "start_time", F.concat("points", F.array("end")), "shrink", F.lit(False)))

    def simplify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("points")
            own, sizes = lists.flatten(), lists.value_lengths().to_numpy()
            time, lat, lon = (own.field(POINT.index(name)).to_numpy() for name in POINT)
            trip = np.repeat(np.arange(len(batch)), sizes)
            order = np.lexsort((time, trip))
            picked, start = [], 0
            for size, shrink, whole in zip(sizes.tolist(), batch.column("shrink").to_pylist(), batch.column("whole").to_pylist(), strict=True):
                part = order[start : start + size]
                start += size
                scale = np.cos(np.radians(lat[part[0]])) if shrink is None else shrink
                metres = np.radians(1) * EARTH_RADIUS_KM * 1000
                keep = kept_points(lon[part] * scale * metres, lat[part] * metres, tolerance_m)
                # The end of a segment is the start of the next one.
                keep[-1] &= whole
                picked.append(part[keep])
            rows = np.concatenate(picked) if picked else np.empty(0, int)
            columns = [batch.column(name).take(pa.array(trip[rows])) for name in ("vehicle_id", "start_time")]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(values[rows]) for values in (time, lat, lon)]], names=["vehicle_id", "start_time", *POINT])

    kept = parts.mapInArrow(simplify, "vehicle_id string, start_time timestamp, timestamp double, lat double, lon double")
    return kept.union(long.select("vehicle_id", "start_time", "last.*"))
