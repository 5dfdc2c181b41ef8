"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams (one to three letters,
words padded by a space) by rank.  A document's own list is compared with each profile
by the out-of-place distance: the sum over its n-grams of the difference in rank, or the
full length of the profile for an n-gram that is not in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from pinglake.llm.common import add_columns, column, text_slices

#: N-grams in a profile.
RANKS = 300
#: Labelled documents that each language's profile is learnt from, about.
LEARN_FROM = 2_000
UNDETERMINED = "und"
PART = 1 << 20


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def count_grams(text: str, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters (21 bits each, packed) and their counts; empty without letters."""
    codes, counts, text = [], [], text.lower()
    last = np.array([32])  # up to two characters before the part at hand
    for i in range(0, len(text) + 1, PART):
        points = np.frombuffer(text[i : i + PART].encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        points = np.where(letter[points], points, 32)
        if i + PART > len(text):
            points = np.append(points, 32)
        points = points[(points != 32) | (np.append(last[-1], points[:-1]) != 32)]
        # Every n-gram is counted in the part that holds its end.
        joined = np.concatenate([last, points])
        pairs = (joined[:-1] << 21) | joined[1:]
        triples = (pairs[:-1] << 21) | joined[2:]
        grams = np.concatenate([points[points != 32], pairs[len(last) - 1 :], triples[max(0, len(last) - 2) :]])
        last = joined[-2:]
        if not len(grams):
            continue
        grams.sort()
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        codes.append(grams[starts])
        counts.append(np.diff(np.append(starts, len(grams))))
    if len(codes) < 2:
        return (codes[0], counts[0]) if codes else (np.empty(0, np.int64), np.empty(0, np.int64))
    return sum_counts(np.concatenate(codes), np.concatenate(counts))


def sum_counts(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(at, counts).astype(np.int64)


def most_frequent(codes: np.ndarray, counts: np.ndarray, ranks: int = RANKS) -> np.ndarray:
    """The most frequent n-grams, by falling count, equal counts by code."""
    if len(codes) > ranks:
        least = -np.partition(-counts, ranks - 1)[ranks - 1]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:ranks]


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id", learn_from: int = LEARN_FROM) -> dict[str, list[int]]:
    """Each language's profile, from about ``learn_from`` of its labelled documents, chosen by a hash of ``key``."""
    letter_docs = docs.where(column(lang).isNotNull())
    sizes = {r[0]: r[1] for r in letter_docs.groupBy(column(lang)).count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, learn_from / n))])
    chosen = letter_docs.where(F.pmod(F.xxhash64(column(key).cast("string")), F.lit(1 << 20)) < share[column(lang)] * (1 << 20))

    def run(batches):
        letter = letters()
        for batch in batches:
            for part in text_slices(batch, "text"):
                langs = part.column("lang").to_pylist()
                texts = part.column("text").to_pylist()
                for name in sorted(set(langs)):
                    grams = [count_grams(t, letter) for t, own in zip(texts, langs, strict=True) if own == name and t]
                    if grams:
                        codes, counts = sum_counts(*(np.concatenate(x) for x in zip(*grams, strict=True)))
                        yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes)), pa.array(codes), pa.array(counts)], names=["lang", "gram", "n"])

    counts = chosen.select(column(lang).cast("string").alias("lang"), column(text).cast("string").alias("text")).mapInArrow(run, "lang string, gram long, n long")
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= RANKS)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the input columns), ``lang_pred`` and ``score`` for every row.

    ``lang_pred`` is the language of the least distance (the first by name among equals),
    and ``score`` one minus that distance as a share of the largest possible.  Null texts
    and texts without a letter are ``und`` with score 0, as is everything if no
    language was learnt.
    """
    names = sorted(profiles)
    sorted_grams = [np.sort(np.array(profiles[n], np.int64)) for n in names]
    ranks = [np.argsort(np.array(profiles[n], np.int64)) for n in names]

    def one(value: str | None, letter: np.ndarray) -> tuple[str, float]:
        own = most_frequent(*count_grams(value, letter)) if value else ()
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        place = np.arange(len(own))
        far = []
        for grams, rank in zip(sorted_grams, ranks, strict=True):
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            far.append(int(np.where(grams[at] == own, np.abs(rank[at] - place), RANKS).sum()))
        best = int(np.argmin(far))
        return names[best], 1 - far[best] / (RANKS * len(own))

    def make():
        letter = letters()

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [one(t, letter) for t in texts.to_pylist()]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return compute

    return add_columns(docs, make, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], text, keep)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose language can be told; profiles come from their own ``lang`` labels.

    If no profile could be learnt, only null texts and texts without a letter are dropped.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(column("text").rlike(r"\p{L}"))
    return identify(docs, profiles).where(F.col("lang_pred") != UNDETERMINED).select("row.*")
