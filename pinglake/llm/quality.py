"""Document quality by co-training two views: what a text says, and its metadata and layout.

Each view has its own classifier.  In every round both score all documents outside the labelled sample;
each labels those it is most sure of, and the other learns from them.  Labels set aside
calibrate both at the end, and the score joins the calibrated views.  Only the rows that the
classifiers are fitted on are bounded; every document is scored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from pinglake.llm.common import add_columns, as_bytes, column, text_slices

#: Labelled documents of each kind (good and bad) that the classifiers learn from, about.
LEARN_FROM = 6_000
ROUNDS = 4
#: Documents of each kind that a view labels for the other in each round, and how sure it must be.
TEACH = 200
SURE = 0.95
PAIRS, TAGS = 512, 32
PART = 1 << 20
UPPER, DIGIT, SPACE, OTHER = (np.array([test(b) for b in range(256)]) for test in (
    lambda b: 65 <= b <= 90, lambda b: 48 <= b <= 57, lambda b: b == 32,
    lambda b: b < 128 and b > 32 and not chr(b).isalnum(),
))


def content(text: bytes) -> np.ndarray:
    """The text view: frequencies of hashed byte pairs, and how varied the words are."""
    counts = np.zeros(PAIRS)
    for i in range(0, len(text) - 1, PART):
        data = np.frombuffer(text[i : i + PART + 1], np.uint8).astype(np.uint16)
        counts += np.bincount((data[:-1] * np.uint16(31) + data[1:] * np.uint16(7)) % PAIRS, minlength=PAIRS)
    words = text.split()
    varied = len(set(words)) / len(words) if words else 0
    return np.concatenate([np.sqrt(counts / max(1, counts.sum())) * 10, [varied * 5, varied * np.log1p(len(words))]])


def layout(text: bytes, tags: list[str | None]) -> np.ndarray:
    """The metadata view: hashed tags (source, language), length, lines, kinds of characters."""
    out = np.zeros(TAGS)
    for i, tag in enumerate(tags):
        out[zlib.crc32(f"{i}:{tag}".encode()) % TAGS] = 1
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) if len(text) <= PART else sum(np.bincount(np.frombuffer(text[i : i + PART], np.uint8), minlength=256) for i in range(0, len(text), PART))
    lines, size = int(counts[10]) + 1, max(1, len(text))
    shares = [float(counts[kind].sum()) / size for kind in (UPPER, DIGIT, SPACE, OTHER)]
    return np.concatenate([out, [np.log1p(size) / 5, np.log1p(lines), np.log1p(size / lines) / 3], np.array(shares) * 10, np.sqrt(shares) * 3])


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression (the last one is the constant), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, keep = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    for _ in range(steps):
        p = chance(x @ weights)
        slope = x.T @ (p - y) + keep * weights
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def logits(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def fit_for(odds: float, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """``fit``, its constant corrected from the share of good rows in ``y`` to log odds of ``odds``."""
    weights = fit(x, y, ridge)
    weights[-1] += odds - np.log(np.count_nonzero(y) / np.count_nonzero(y == 0))
    return weights


def set_aside(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labelled rows to calibrate with, a quarter of each kind, and those to learn from; the only row of a kind is in both."""
    aside, taught = [], []
    for kind in (0, 1):
        rows = np.flatnonzero(labels == kind)
        aside.append(rows[1::4] if len(rows) > 1 else rows)
        taught.append(np.setdiff1d(rows, rows[1::4]))
    return np.sort(np.concatenate(aside)), np.sort(np.concatenate(taught))


#: Finds documents for each view to learn from: given the weights, their features and presumed kinds by pupil.
Exchange = Callable[[list[np.ndarray]], list[tuple[np.ndarray, np.ndarray]]]


def co_train(views: list[np.ndarray], labels: np.ndarray, odds: float, exchange: Exchange, rounds: int = ROUNDS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, its weights and its calibration.

    ``labels``: 1 or 0.  ``odds``: the log odds of a good document, which the labelled rows
    need not have.
    """
    aside, taught = set_aside(labels)
    own = [(view[taught], labels[taught]) for view in views]
    weights = [fit_for(odds, x, y) for x, y in own]
    for _ in range(rounds):
        own = [(np.vstack([x, more]), np.append(y, kinds)) for (x, y), (more, kinds) in zip(own, exchange(weights), strict=True)]
        weights = [fit_for(odds, x, y) for x, y in own]
    return [(w, fit_for(odds, logits(v[aside], w)[:, None], labels[aside], 0.01)) for v, w in zip(views, weights, strict=True)]


def most_sure(docs: DataFrame, weights: list[np.ndarray], known: list[set[int]]) -> DataFrame:
    """The documents that each view can label best for the other, which does not know them yet.

    Each task passes on its best few, so only those are compared in the end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], list[tuple[float, int, bytes]]] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                features = _features(as_bytes(part.column("text")), part.column("tags").to_pylist())
                places = part.column("place").to_pylist()
                for pupil in (0, 1):
                    p = chance(logits(features[1 - pupil], weights[1 - pupil]))
                    for i in np.flatnonzero(np.maximum(p, 1 - p) >= SURE).tolist():
                        if places[i] not in known[pupil]:
                            best.setdefault((pupil, int(p[i] > 0.5)), []).append((abs(p[i] - 0.5), places[i], features[pupil][i].astype("<f4").tobytes()))
                best = {key: heapq.nlargest(TEACH, own) for key, own in best.items()}
        rows = [(pupil, good, *row) for (pupil, good), own in best.items() for row in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.binary()), strict=True)], names=["pupil", "good", "sure", "place", "features"])

    found = docs.mapInArrow(run, "pupil int, good int, sure double, place long, features binary")
    order = Window.partitionBy("pupil", "good").orderBy(F.desc("sure"), F.desc("place"), "features")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TEACH)


def _features(texts: list[bytes], tags: list[list[str | None]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([content(t) for t in texts]), np.array([layout(t, own) for t, own in zip(texts, tags, strict=True)])


def learn_quality(docs: DataFrame, labels: DataFrame, tags: tuple[str, ...] = ("source", "lang"), doc_id: str = "doc_id", text: str = "text", learn_from: int = LEARN_FROM) -> tuple[list, float] | None:
    """The co-trained views and the log odds of a good document, from ``labels`` (``doc_id``, ``good``: 0 or 1).

    Null unless documents of both kinds are labelled.  About ``learn_from`` labelled
    documents of each kind (all, if there are fewer) are chosen by a hash of their ids; the
    views may label any other.  Only the features of the chosen and of the documents that the
    views label reach the driver.
    """
    ids = docs.select(column(doc_id).alias("of")).distinct()
    labels = labels.where("good in (0, 1)").groupBy("doc_id").agg(F.min("good").alias("good")).join(ids, F.col("doc_id") == F.col("of"), "left_semi")
    sizes = {r["good"]: r["n"] for r in labels.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    part = lambda n: F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, learn_from / n) * (1 << 20)
    chosen = F.broadcast(labels.where(F.when(F.col("good") == 1, part(sizes[1])).otherwise(part(sizes[0]))).select(F.col("doc_id").alias("of"), "good"))
    slim = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"), F.array(*[column(t).cast("string") for t in tags]).alias("tags"))
    rows = slim.join(chosen, F.col("doc_id") == F.col("of")).select("doc_id", F.col("good").cast("int").alias("good"), "text", "tags")

    def make():
        def compute(texts: pa.Array, row: pa.StructArray) -> list[pa.Array]:
            found = _features(as_bytes(texts), row.field("tags").to_pylist())
            return [pa.array([x.astype("<f4").tobytes() for x in view], pa.binary()) for view in found]

        return compute

    found = add_columns(rows, make, [StructField("content", BinaryType()), StructField("layout", BinaryType())], keep=["doc_id", "good", "tags"])
    found = found.select(F.xxhash64("row.doc_id").alias("place"), "row.good", "content", "layout").toPandas().sort_values(["place", "good"])
    views = [unpacked(found[v]) for v in ("content", "layout")]
    odds = float(np.log(sizes[1] / sizes[0]))

    others = slim.where("text <> ''").select(F.xxhash64("doc_id").alias("place"), "text", "tags")
    known = [set(found["place"].tolist()) for _ in views]

    def exchange(weights: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        new = most_sure(others, weights, known).toPandas()
        lessons = []
        for pupil, view in enumerate(views):
            own = new[new["pupil"] == pupil].sort_values(["good", "rank"])
            known[pupil].update(own["place"].tolist())
            lessons.append((unpacked(own["features"]).reshape(-1, view.shape[1]), own["good"].to_numpy()))
        return lessons

    return co_train(views, found["good"].to_numpy(), odds, exchange), odds


def unpacked(features: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(features), "<f4").reshape(len(features), -1 if len(features) else 0).astype(float)


def score_quality(docs: DataFrame, learnt: tuple[list, float] | None, tags: tuple[str, ...] = ("source", "lang"), text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the input columns), ``content_score``, ``layout_score`` and ``score`` (0 to 1) for every row.

    ``learnt`` comes from ``learn_quality``.  Both views count the odds of a good document,
    so their sum takes them off once.  Null and empty texts score 0.  If nothing could be
    learnt, all others score 1.
    """
    names = docs.columns if keep is None else keep
    tagged = docs.select(F.struct(*[column(c).alias(c) for c in names]).alias("own"), column(text).alias("text"), F.array(*[column(t).cast("string") for t in tags]).alias("tags"))

    def make():
        def compute(texts: pa.Array, row: pa.StructArray) -> list[pa.Array]:
            filled = as_bytes(texts)
            if learnt is None:
                parts = [np.ones(len(filled))] * 2
                joint = np.ones(len(filled))
            else:
                views, odds = learnt
                found = [logits(logits(x, w)[:, None], c) for x, (w, c) in zip(_features(filled, row.field("tags").to_pylist()), views, strict=True)]
                parts, joint = [chance(x) for x in found], chance(found[0] + found[1] - odds)
            some = np.array([len(t) > 0 for t in filled])
            return [pa.array(np.where(some, x, 0.0)) for x in (*parts, joint)]

        return compute

    fields = [StructField(n, DoubleType()) for n in ("content_score", "layout_score", "score")]
    scored = add_columns(tagged, make, fields, keep=["own", "tags"])
    return scored.select(F.col("row.own").alias("row"), "content_score", "layout_score", "score")
