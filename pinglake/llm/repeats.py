"""Removal of repeated passages, by ranking the byte strings of a corpus.

A byte goes if it lies in a ``LENGTH``-byte string that also starts earlier.  As in prefix
doubling, strings get names that are built from pairs of names at growing offsets: 1, 2,
4 ... bytes up to ``HALF``, and two halves make a whole string.  Short names are made
inside the task that holds the text; names of half strings and whole strings are sorted
across the cluster, and what is unique at half length is out.

Sorting every position would move the text many times over, so positions are sampled by
content: of the half strings inside a whole string, the one with the smallest name (an
anchor) stands for it.  Equal strings have equal anchors.  A run is the set of
consecutive strings that share an anchor.

1. Runs are sorted by anchor, surroundings and place.  Runs with a unique anchor are out;
   a run whose surroundings all occurred earlier is repeated as a whole.
2. Other runs with the anchor of a different run are compared string by string.
3. Each document gets its repeated runs back, and loses those bytes.

A passage that occurs very often has anchors that no single task could sort.
Such anchors are known beforehand from a sample of the text.  Their runs are dealt out by
surroundings and document, and what does not repeat there is compared string by string
in a join, which Spark can split within a string too.  The sample decides only where runs
are compared, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.common import column, text_slices
from pinglake.session import land

LENGTH = 100
HALF = LENGTH // 2
SEGMENT = 1 << 20
#: Runs of one anchor, about, beyond which it is dealt out; more in corpora of over 40 GB, so that such anchors stay few.
COMMON = 20_000
#: Sampled runs that an anchor at that limit has, about.
SAMPLED = 50
#: Bytes of text that are sampled together.
PIECE = 4096
#: Text that one sorting group stands for, about.
GROUP_BYTES = 8 << 20
LAST = (1 << 63) - 1
RUNS = {"anchor": "<u8", "around": "<u8", "doc": "<i8", "copy": "<i4", "start": "<i8", "ahead": "<u1"}
TEXTS = {"doc": "<i8", "copy": "<i4", "start": "<i8", "ahead": "<u1"}


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, one for one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two strings that follow (or overlap) each other at a fixed offset."""
    return (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right


def half_names(data: np.ndarray) -> np.ndarray:
    """Names of all ``HALF``-byte strings of ``data`` by start."""
    names = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[data]
    reach = 1
    while reach * 2 <= HALF:
        names, reach = paired(names[:-reach], names[reach:]), reach * 2
    return paired(names[: len(names) - (HALF - reach)], names[HALF - reach :])


def find_runs(data: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of one text: anchor's name, name of the surroundings, first start, further starts."""
    out: list[list[np.ndarray]] = []
    for begin in range(0, len(data) - LENGTH + 1, SEGMENT):
        half = half_names(data[begin : begin + SEGMENT + LENGTH - 1])
        whole = paired(half[:-HALF], half[HALF:])
        low = np.uint64((1 << 24) - 1)  # the smallest name wins, the leftmost of equals
        least, reach = (half & ~low) | np.arange(len(half), dtype=np.uint64), 1
        while reach * 2 <= HALF + 1:
            least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
        rest = HALF + 1 - reach
        least = np.minimum(least[: len(least) - rest], least[rest:])
        at = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(first[1:], len(at)) - 1
        shape = ((at[first] - first) * LENGTH + last - first).astype(np.uint64)
        out.append([half[at[first]], mixed(paired(whole[first], whole[last]) + shape), first + begin, last - first])
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0)] * 4
    return {name: c.astype(RUNS[name]) for name, c in zip(("anchor", "around", "start", "ahead"), columns, strict=True)}


def deal(groups: np.ndarray, columns: dict[str, np.ndarray], kinds: dict[str, str], texts: list[bytes] | None = None) -> Iterator[pa.RecordBatch]:
    """One row per group: its values of each column as packed bytes (and its texts, joined)."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    if not len(found):
        return
    cuts = starts[1:]
    arrays = [pa.array(found.astype(np.int64))]
    for name, kind in kinds.items():
        arrays.append(pa.array([x.tobytes() for x in np.split(columns[name][order].astype(kind), cuts)], pa.binary()))
    names = ["group", *kinds]
    if texts is not None:
        arrays.append(pa.array([b"".join(texts[i] for i in part) for part in np.split(order, cuts)], pa.binary()))
        names.append("texts")
    yield pa.RecordBatch.from_arrays(arrays, names=names)


def gathered(table: pa.Table, kinds: dict[str, str]) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()}


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the one before it in any column."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def sort_runs(runs: dict[str, np.ndarray], common: bool) -> dict[str, np.ndarray]:
    """The runs that matter, with ``kind``: 0 repeated as a whole, 1 to compare, 2 to compare and of a ``common`` anchor."""
    order = np.lexsort([runs[k] for k in ("start", "copy", "doc", "around", "anchor")])
    runs = {k: v[order] for k, v in runs.items()}
    new_class, new_run = changes(runs["anchor"]), changes(runs["anchor"], runs["around"])
    own = np.cumsum(new_class) - 1
    different = np.bincount(own, new_run)[own] if len(own) else own
    kind = np.where(~new_run, 0, 2 if common else 1)
    return {k: v[~new_run | common | (different > 1)] for k, v in (runs | {"kind": kind}).items()}


def compare_strings(runs: dict[str, np.ndarray], texts: bytes) -> dict[str, np.ndarray]:
    """``doc``, ``copy``, ``start``, ``end`` of the part of each run that occurred earlier among ``runs``."""
    sizes = runs["ahead"].astype(np.int64) + 1
    begins = np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1)
    of = np.repeat(np.arange(len(sizes)), sizes)
    shift = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    half = half_names(np.frombuffer(texts, np.uint8))
    names = paired(half[begins[of] + shift], half[begins[of] + shift + HALF])
    place = runs["start"][of] + shift
    order = np.lexsort([place, runs["copy"][of], runs["doc"][of], names])
    seen = order[~changes(names[order])]
    first, last = np.full(len(sizes), LAST), np.full(len(sizes), -1)
    np.minimum.at(first, of[seen], place[seen])
    np.maximum.at(last, of[seen], place[seen])
    hit = last >= 0
    return {"doc": runs["doc"][hit], "copy": runs["copy"][hit], "start": first[hit], "end": last[hit] + LENGTH}


def common_anchors(placed: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors with over ``limit`` runs, as estimated from random pieces of all texts, and into how many parts to deal each."""
    share = min(1.0, SAMPLED / limit)

    def run(batches):
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            pieces = -(-pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) // PIECE)
            chosen = np.flatnonzero(chance.random(int(pieces.sum())) < share)
            own = np.searchsorted(np.cumsum(pieces), chosen, "right")
            starts = (chosen - (np.cumsum(pieces) - pieces)[own]) * PIECE
            found = [find_runs(np.frombuffer(texts[i].as_buffer(), np.uint8)[at : at + PIECE + LENGTH - 1])["anchor"] for i, at in zip(own.tolist(), starts.tolist(), strict=True)]
            if found:
                names, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], names=["anchor", "n"])

    counts = placed.select("text").mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > share * limit).toPandas()
    names, order = np.unique(found["anchor"].to_numpy(np.int64).view(np.uint64), return_index=True)
    return names, np.ceil(found["n"].to_numpy(float)[order] / share / limit).astype(np.uint64)


def repeated_strings(strings: DataFrame) -> DataFrame:
    """``doc``, ``copy``, ``start``, ``end`` of the part of each ``run`` whose strings (``left``, ``right``: the names of
    their halves; ``at``: where they start) occurred earlier."""
    place = F.struct("doc", "copy", "at")
    first = strings.groupBy("left", "right").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(first, ["left", "right"]).where(place != F.col("first"))
    return later.groupBy("doc", "copy", "run").agg(F.min("at").alias("start"), (F.max("at") + LENGTH).alias("end")).drop("run")


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as separate ones in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:], len(ends)) - 1]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """One row per document: ``doc_id``, ``text``, ``spans`` removed ([start, end, ...] in bytes) and the bytes ``kept``.

    Earlier means a smaller doc_id, or an earlier start in the same document.  Rows that
    repeat a doc_id follow each other by a hash of their texts, and documents without
    one come last.  Null texts count as empty.  Anchors with over about ``common`` runs are
    dealt out to many tasks.  The documents stay cached for the result;
    ``spark.catalog.clearCache()`` frees them.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filled = F.coalesce(column(text).cast("string"), F.lit(""))
    placed = docs.select(column(doc_id).alias("doc_id"), F.coalesce(column(doc_id).cast("long"), F.lit(LAST)).alias("doc"), filled.alias("text"), F.xxhash64(filled).alias("tie"))
    copy = F.row_number().over(Window.partitionBy("doc").orderBy("tie")) - 1
    placed = placed.repartition(parts, "doc").withColumn("copy", copy).drop("tie").persist(StorageLevel.MEMORY_AND_DISK)
    size = placed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = np.uint64(max(4 * parts, size // GROUP_BYTES))
    known, dealt = common_anchors(placed, max(common, size // 2_000_000))

    def groups_of(runs: dict[str, np.ndarray]) -> np.ndarray:
        """The sorting group of each run; those of common anchors have numbers from ``groups`` on."""
        out = mixed(runs["anchor"]) % groups
        if len(known):
            spot = np.minimum(np.searchsorted(known, runs["anchor"]), len(known) - 1)
            at = np.flatnonzero(known[spot] == runs["anchor"])
            part = mixed(runs["doc"][at].astype(np.uint64)) % dealt[spot[at]]
            out[at] = groups + mixed(paired(runs["anchor"][at], runs["around"][at]) + part) % groups
        return out

    def runs_of(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, docs_in, copies = part.column("text").cast(pa.binary()).to_pylist(), part.column("doc").to_numpy(), part.column("copy").to_numpy()
                each = [find_runs(np.frombuffer(t, np.uint8)) for t in texts]
                own = np.repeat(np.arange(len(each)), [len(x["start"]) for x in each])
                runs = {k: np.concatenate([x[k] for x in each]) for k in each[0]} | {"doc": docs_in[own], "copy": copies[own]}
                yield from deal(groups_of(runs), runs, RUNS)

    def sort_group(table: pa.Table) -> pa.Table:
        number = table["group"][0].as_py()
        runs = sort_runs(gathered(table, RUNS), number >= groups)
        end = runs["start"] + runs["ahead"] + LENGTH
        group = np.full(len(end), number)
        return pa.table({"doc": runs["doc"], "copy": runs["copy"], "start": runs["start"], "end": end, "kind": runs["kind"].astype(np.int32), "group": group})

    packed = ", ".join(f"{k} binary" for k in RUNS)
    runs = placed.select("doc", "copy", "text").mapInArrow(runs_of, f"group long, {packed}")
    marks = land(runs.groupBy("group").applyInArrow(sort_group, "doc long, copy int, start long, end long, kind int, group long"), "repeat-runs")

    def runs_in(batches) -> Iterator[tuple[int, int, bytes, dict]]:
        """Document, copy, text and place of each listed run."""
        for batch in batches:
            for doc, copy, text, own in zip(*(batch.column(c) for c in ("doc", "copy")), batch.column("text").cast(pa.binary()), batch.column("runs"), strict=True):
                data = text.as_py()
                for run in own.as_py():
                    if run["copy"] == copy.as_py():
                        yield doc.as_py(), run["copy"], data[run["start"] : run["end"]], run

    def texts_of(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = list(runs_in([part]))
                values = zip(*((run["group"], doc, copy, run["start"], len(text) - LENGTH) for doc, copy, text, run in found), strict=True)
                arrays = {k: np.array(v, np.int64) for k, v in zip(("group", *TEXTS), values, strict=False)}
                if found:
                    yield from deal(arrays["group"], arrays, TEXTS, [text for _, _, text, _ in found])

    def strings_of(batches):
        names = ["left", "right", "doc", "copy", "run", "at"]
        for batch in batches:
            for part in text_slices(batch, "text", SEGMENT):
                found = []
                for doc, copy, text, run in runs_in([part]):
                    half = half_names(np.frombuffer(text, np.uint8)).view(np.int64)
                    at = run["start"] + np.arange(len(half) - HALF)
                    found.append([half[:-HALF], half[HALF:], *(np.full(len(at), x) for x in (doc, copy, run["start"])), at])
                if found:
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "copy" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=names)

    def listed(kind: int) -> DataFrame:
        """The documents that have runs of a kind, with these."""
        own = marks.where(F.col("kind") == kind).groupBy("doc").agg(F.collect_list(F.struct("copy", "start", "end", "group")).alias("runs"))
        return placed.join(own, "doc").select("doc", "copy", "text", "runs")

    def compare_group(table: pa.Table) -> pa.Table:
        return pa.table(compare_strings(gathered(table, TEXTS), b"".join(table["texts"].to_pylist())))

    packed = ", ".join(f"{k} binary" for k in TEXTS)
    texts = listed(1).mapInArrow(texts_of, f"group long, {packed}, texts binary")
    compared = texts.groupBy("group").applyInArrow(compare_group, "doc long, copy int, start long, end long")
    if len(known):
        strings = listed(2).mapInArrow(strings_of, "left long, right long, doc long, copy int, run long, at long")
        compared = compared.union(repeated_strings(land(strings, "repeat-strings")))

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                spans, kept = [], []
                for copy, text, own in zip(part.column("copy").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(), part.column("runs"), strict=True):
                    found = own.values
                    mine = found.field("copy").to_numpy() == copy if found is not None and len(found) else np.empty(0, bool)
                    if not mine.any():
                        spans.append([])
                        kept.append(text)
                        continue
                    starts, ends = joined_spans(found.field("start").to_numpy()[mine], found.field("end").to_numpy()[mine])
                    spans.append(np.stack([starts, ends], 1).ravel())
                    kept.append(b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())], names=["doc_id", "text", "spans", "kept"])

    repeated = marks.where("kind = 0").select("doc", "copy", "start", "end").union(compared)
    repeated = repeated.groupBy("doc").agg(F.collect_list(F.struct("copy", "start", "end")).alias("runs"))
    whole = placed.join(repeated, "doc", "left").select("doc_id", "copy", "text", "runs")
    return whole.mapInArrow(cut, f"doc_id {dict(placed.dtypes)['doc_id']}, text string, spans array<long>, kept binary")
