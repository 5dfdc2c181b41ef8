"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its word
shingles.  Fingerprints at most two bits apart are found by fuzzy hashing with
the binary Golay code:

* A fingerprint is cut into three segments.  Two errors leave at least one segment
  exact, and each other segment within distance two.
* The (23, 12) Golay code puts every 23-bit word within distance three of one
  codeword.  Two words at most two bits apart always share a codeword within
  distance four, and a word has only one or six of those.
* So the keys (exact segment, nearby codeword of the next segment), about sixteen
  for each fingerprint, bring every wanted pair together; each pair is then verified
  by its bit distance.

A key that many fingerprints share is not joined with itself.  Its fingerprints are
linked through the words one flipped bit away instead: two fingerprints are within
two bits exactly when they share such a word (or one is the other's), so each word
needs only links to its smallest member.  Links stay linear in the number of
fingerprints, and none is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from pinglake.llm.common import add_columns, small
from pinglake.llm.components import connected_components
from pinglake.session import land

#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints that may share a key and still be paired directly.
PAIRED = 32
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The unsigned 64-bit SimHash of one text; zero if it has no words."""
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count).astype("<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, count, CHUNK):
        part = hashes[i : i + CHUNK]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the input columns) and ``fingerprint`` (its 64 bits as a signed long) for every row."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = np.array([fingerprint(t, shingle) for t in texts.cast(pa.binary()).fill_null(b"").to_pylist()], np.uint64)
            return [pa.array(found.view(np.int64))]

        return compute

    return add_columns(docs, make, [StructField("fingerprint", LongType())], text, keep)


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    rest = np.array(words, np.int64)
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def nearby_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each of the 2048 syndromes, the error patterns that lead to codewords
    within distance four (one or six of them), and their number."""
    patterns = np.array([sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(23), weight)], np.int64)
    errors, counts = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for pattern, rest in zip(patterns.tolist(), syndrome(patterns).tolist(), strict=True):
        errors[rest, counts[rest]] = pattern
        counts[rest] += 1
    return errors, counts


def golay_keys(prints: np.ndarray, errors: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` (unsigned 64-bit) and their keys: exact segment, codeword near the next one."""
    cut = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i in range(3):
        exact, fuzzy = cut[i], cut[(i + 1) % 3]
        rest = syndrome(fuzzy)
        for k in range(6):
            has = np.flatnonzero(counts[rest] > k)
            codeword = (fuzzy[has] ^ errors[rest[has], k]) >> 11
            rows.append(has)
            keys.append((i << 40) | (exact[has] << 12) | codeword)
    return np.concatenate(rows), np.concatenate(keys)


def keyed(prints: DataFrame) -> DataFrame:
    """``key`` and ``fingerprint`` for every key of every fingerprint."""
    errors, counts = nearby_errors()

    def run(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            rows, keys = golay_keys(own.view(np.uint64), errors, counts)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], names=["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those at most two bits apart.

    Where many fingerprints share a key, the links go through the smallest
    fingerprint around a word, so a link's two ends are within two bits always,
    but not every such pair has a link of its own.
    """
    keys = land(keyed(prints), "simhash-keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = land(keys.join(sizes, "key"), "simhash-shared")
    few = shared.where(F.col("members") <= PAIRED)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where("a < b and bit_count(a ^ b) <= 2")
        .select("a", "b")
    )
    around = shared.where(F.col("members") > PAIRED).select("fingerprint").distinct()
    flips = F.concat(F.array(F.lit(0).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    near = around.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word"))
    centre = near.groupBy("word").agg(F.min("fingerprint").alias("a"), F.count("*").alias("members")).where("members > 1")
    stars = near.join(centre, "word").where("fingerprint <> a").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    ``component_id`` is the smallest doc_id that links of at most two differing
    bits reach, itself included.  Null and wordless texts have fingerprint zero and
    link like any other.  A null doc_id never names a component unless all its
    members have none.  Repeated rows get equal results.
    """
    found = fingerprints(docs, shingle, text, keep=[doc_id]).select(F.col("row").getField(doc_id).alias("doc_id"), "fingerprint")
    prints = land(found, "simhash")
    return prints.join(small(fingerprint_components(prints)), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents, with all their columns, without near duplicates: each group keeps its smallest doc_id.

    Rows of one doc_id are told apart by their texts, and of fully equal ones a single
    row stays.  A null doc_id stays only if its group has no other.
    """
    tie = F.xxhash64("text")
    found = fingerprints(docs.select("doc_id", "text", tie.alias("tie")), shingle, keep=["doc_id", "tie"]).select("row.doc_id", "row.tie", "fingerprint")
    prints = land(found, "simhash")
    grouped = prints.join(small(fingerprint_components(prints)), "fingerprint")
    keys = grouped.groupBy("component_id", "root", "doc_id", "tie").agg(F.count("*").alias("rows"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tie")
    keys = land(keys, "simhash-keys-kept")
    best = keys.groupBy("root").agg(F.min(place).alias("best"))
    marked = land(keys.join(small(best), "root").select("doc_id", "tie", (place == F.col("best")).alias("stays"), "rows"), "simhash-marks")
    same = lambda other: F.col("d.doc_id").eqNullSafe(other["doc_id"]) & (F.xxhash64("d.text") == other["tie"])
    gone, repeated = marked.where("not stays"), marked.where("stays and rows > 1")
    kept = docs.alias("d").join(small(gone), same(gone), "left_anti")
    if repeated.isEmpty():
        return kept
    single = kept.alias("d").join(small(repeated), same(repeated), "left_anti")
    once = kept.alias("d").join(small(repeated), same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(once)


def fingerprint_components(prints: DataFrame) -> DataFrame:
    """``fingerprint``, ``root`` and ``component_id`` for each distinct fingerprint of ``doc_id``, ``fingerprint``."""
    firsts = land(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(close_links(firsts))
    joined = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    return land(joined.join(names, "root").select("fingerprint", "root", "component_id"), "simhash-components")
