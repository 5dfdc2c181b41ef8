"""Hard negatives: for each anchor and positive, the rows of other labels that score nearly as high.

Rows are searched as in LEMP: buckets of similar length keep, for every coordinate, a
list sorted by its value.  A row whose score with an anchor is high enough must point much
the same way, which bounds its value in each coordinate.  The ranges in the anchor's
largest coordinates, its focus, are intersected, and only what lies in all of them is
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.common import column
from pinglake.llm.vectors import Found, best, matrix, search_cells, tie_ids, whole_vectors
from pinglake.session import land

BUCKET = 2048
FOCUS = 4
#: Ranges are rounded, so they get this much room.
ROOM = 1e-9
BANDS = "array<struct<low:double,high:double>>"


class Bucket:
    """Rows of similar length, with their directions in a sorted list for every coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, places: np.ndarray):
        self.vectors, self.places = vectors, places
        self.longest, self.shortest = lengths.max(), lengths.min()
        self.directions = (vectors / np.where(lengths > 0, lengths, 1)[:, None]).T.copy()
        self.lists = np.argsort(self.directions, axis=1)
        self.values = np.take_along_axis(self.directions, self.lists, axis=1)

    def feasible(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """The rows whose inner product with ``anchor`` can be ``least`` or more."""
        reach = length * (self.longest if least > 0 else self.shortest)
        if least > reach * (1 + ROOM):
            return np.empty(0, int)
        if least <= -reach:
            return slice(None)
        angle = np.arccos(np.clip(least / reach, -1, 1))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        lows = np.cos(np.minimum(own + angle, np.pi)) - ROOM
        highs = np.cos(np.maximum(own - angle, 0)) + ROOM
        ends = [(np.searchsorted(self.values[f], low), np.searchsorted(self.values[f], high, side="right")) for f, low, high in zip(focus, lows, highs, strict=True)]
        narrow = min(range(len(focus)), key=lambda i: ends[i][1] - ends[i][0])
        found = self.lists[focus[narrow], slice(*ends[narrow])]
        for i, f in enumerate(focus):
            if i != narrow and ends[i] != (0, len(self.places)):
                value = self.directions[f, found]
                found = found[(value >= lows[i]) & (value <= highs[i])]
        return found


def buckets(vectors: np.ndarray) -> list[Bucket]:
    """The rows in buckets, longest first."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(vectors[own], lengths[own], own) for own in np.split(order, range(BUCKET, len(order), BUCKET)) if len(own)]


def search_bands(anchor: np.ndarray, bands: list[tuple[float, float]], parts: list[Bucket], allowed: np.ndarray, ids: np.ndarray, wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each band of scores, the places and scores of the ``wanted`` best allowed rows within it."""
    length = np.sqrt((anchor**2).sum())
    places, scores = np.empty(0, int), np.empty(0)
    least = [low if low <= high else np.inf for low, high in bands]
    for part in parts:
        near = part.feasible(anchor, length, min(least))
        own = part.places[near]
        fits = allowed[own]
        places = np.concatenate([places, own[fits]])
        scores = np.concatenate([scores, (part.vectors[near] @ anchor)[fits]])
        for i, (low, high) in enumerate(bands):
            inside = scores[(scores >= low) & (scores <= high)]
            if len(inside) >= wanted:
                least[i] = np.partition(inside, -wanted)[-wanted]
        kept = scores >= min(least)
        places, scores = places[kept], scores[kept]
    found = []
    for low, high in bands:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        top = inside[np.lexsort((ids[places[inside]], -scores[inside]))[:wanted]]
        found.append((places[top], scores[top]))
    return found


def best_in_bands(anchors: DataFrame, rows: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """For each anchor and each of its ``bands``, the best rows of its own label, or of all others."""

    def search(asking: pa.Table, others: pa.Table) -> Iterator[Found]:
        parts, ids = buckets(matrix(others)), tie_ids(others)
        labels, number = others.column("label").to_numpy(), others.column("row").to_numpy()
        own = zip(asking.column("row").to_pylist(), asking.column("label").to_pylist(), asking.column("bands").to_pylist(), matrix(asking), strict=True)
        for place, (row, label, bands, anchor) in enumerate(own):
            allowed = (labels == label) & (number != row) if same_label else labels != label
            limits = [(band["low"], band["high"]) for band in bands]
            for part, (places, scores) in enumerate(search_bands(anchor, limits, parts, allowed, ids, wanted)):
                yield place, part, places, scores

    return best(search_cells(anchors, rows, search), wanted)


def hard_negatives(
    df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
    scale: int = 256, vector: str = "embedding", vector_id: str = "vec_id", label: str = "label",
) -> DataFrame:
    """For every row where ``anchors`` holds and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels that score between ``least_percent`` and
    ``most_percent`` of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.
    Scores are inner products; ties go to the smaller id.  Rows without a label are left
    out, vectors rounded or left out as ``whole_vectors`` says.  Rows may repeat an id: each
    is a row of its own.  An anchor without positives, or a positive below zero, has none.
    """
    rows = whole_vectors(df.where(column(label).isNotNull()), scale, vector, vector_id, column(label).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    asking, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))).cast(BANDS)
    positive = best_in_bands(asking.withColumn("bands", everything), rows, True, positives).select("query", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    positive = land(positive, "positives")

    # Whole scores between the two shares: the first rounded up, the second down.
    low = f"{least_percent} * positive_score + pmod(-{least_percent} * positive_score, 100)"
    high = f"{most_percent} * positive_score - pmod({most_percent} * positive_score, 100)"
    band = F.struct("rank", F.expr(f"({low}) div 100").cast("double").alias("low"), F.expr(f"({high}) div 100").cast("double").alias("high"))
    bands = positive.groupBy(F.col("query").alias("row")).agg(F.array_sort(F.collect_list(band)).alias("bands"))
    bands = bands.select("row", F.transform("bands", lambda b: F.struct(b["low"].alias("low"), b["high"].alias("high"))).alias("bands"))
    negative = best_in_bands(asking.join(bands, "row"), rows, False, negatives)
    own = positive.select("query", (F.col("rank") - 1).alias("part"), "positive_id", "positive_score")
    return negative.join(own, ["query", "part"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
