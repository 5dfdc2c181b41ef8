"""Passages of a test set inside documents, by suffix arrays over the documents' words.

Each slice of documents gets a suffix array of its words, and every suffix of every
test item is binary-searched in it.  A test item's window is ten consecutive words
(the whole item if it has fewer), so suffixes are ordered by their first ten words.
Windows that follow each other in an item and in a document are then joined to longest
verbatim matches.  Only suffixes that begin with two words some window begins with are
put in order: no other can match.  A large test set is searched in blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from pinglake.llm.common import add_columns, as_bytes, column
from pinglake.session import land

WINDOW = 10
#: Letters A-Z become a-z; digits, a-z and all non-ASCII bytes stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Test text in one block.  Every task holds a block's index, which takes about 150 times as much.
BLOCK_BYTES = 1 << 20
MATCHES = ArrayType(StructType([StructField("item", StringType()), *[StructField(n, IntegerType()) for n in ("item_start", "start", "length")]]))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowIndex:
    """The distinct windows of a test set, as numbered words, with the places where each occurs."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            width = min(window, len(ids))
            for i in range(len(ids) - width + 1 if ids else 0):
                found.setdefault(tuple(ids[i : i + width]), []).append((item, i))
        windows = list(found)
        self.counts = np.array([len(places) for places in found.values()], np.int64)
        places = np.array([place for places in found.values() for place in places], np.int64).reshape(-1, 2)
        self.item, self.offset = places[:, 0], places[:, 1]
        self.widths = np.array([len(w) for w in windows], np.int64)
        low = np.zeros((len(windows), window), ">u4")
        high = np.full((len(windows), window), 0xFFFFFFFF, ">u4")
        for row, w in enumerate(windows):
            low[row, : len(w)] = high[row, : len(w)] = w
        self.low, self.high = as_keys(low), as_keys(high)
        self.first = np.zeros(len(self.numbers) + 1, bool)  # words that begin a window
        self.alone = np.zeros(len(self.numbers) + 1, bool)  # words that are a window
        self.pairs = np.unique([w[0] * (len(self.numbers) + 1) + w[1] for w in windows if len(w) > 1]).astype(np.int64)
        for w in windows:
            self.first[w[0]] = True
            self.alone[w[0]] |= len(w) == 1

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows that occur in ``ids`` (zero: no word of the test set), and which windows they are."""
        padded = np.concatenate([ids, np.zeros(self.window, np.int64)])
        at = np.flatnonzero(self.first[ids])
        pair = padded[at] * len(self.first) + padded[at + 1]
        if len(self.pairs):
            spot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            at = at[(self.pairs[spot] == pair) | self.alone[padded[at]]]
        suffixes = as_keys(padded[at[:, None] + np.arange(self.window)].astype(">u4"))
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        left, right = np.searchsorted(ranked, self.low, "left"), np.searchsorted(ranked, self.high, "right")
        which = np.repeat(np.arange(len(left)), right - left)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(right - left) - (right - left), right - left)
        return at[order[np.repeat(left, right - left) + offset]], which


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort as the rows do."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 4}").ravel()


def spread(counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of ``counts`` entries from ``starts`` on: the list and the place of every entry."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, starts[which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


def longest_matches(at: np.ndarray, which: np.ndarray, begins: np.ndarray, tests: WindowIndex) -> list[tuple[int, int, int, int, int]]:
    """The longest verbatim match of each text and item, the first of equals: text, item, start in the item, start in the text, length."""
    hit, place = spread(tests.counts[which], (np.cumsum(tests.counts) - tests.counts)[which])
    start, item, offset = at[hit], tests.item[place], tests.offset[place]
    order = np.lexsort((start, start - offset, item))
    start, item, offset, width = start[order], item[order], offset[order], tests.widths[which[hit[order]]]
    first = np.append(True, (np.diff(item) != 0) | (np.diff(start - offset) != 0) | (np.diff(start) != 1))
    runs = np.flatnonzero(first)
    length = np.diff(np.append(runs, len(start))) + width[runs] - 1
    start, item, offset = start[runs], item[runs], offset[runs]
    text = np.searchsorted(begins, start, "right") - 1
    order = np.lexsort((offset, start, -length, item, text))
    best = order[np.append(True, (np.diff(text[order]) != 0) | (np.diff(item[order]) != 0))]
    return list(zip(*(x.tolist() for x in (text[best], item[best], offset[best], (start - begins[text])[best], length[best])), strict=True))


def spans_of(texts: list[bytes], tests: WindowIndex) -> list[tuple[int, list[int], list[dict]]]:
    """For each text: its number of words, the hit runs as a flat list of starts and ends, its matches."""
    each = [np.fromiter(map(tests.numbers.get, words, repeat(0)), np.int64, len(words)) for words in map(words_of, texts)]
    sizes = np.array([len(x) + 1 for x in each])  # a zero after each text keeps windows inside it
    begins = np.cumsum(sizes) - sizes
    stream = np.zeros(int(sizes.sum()), np.int64)
    for begin, ids in zip(begins, each, strict=True):
        stream[begin : begin + len(ids)] = ids
    out = [(len(x), [], []) for x in each]
    at, which = tests.hits(stream) if len(tests.counts) else (np.empty(0, int), np.empty(0, int))
    if not len(at):
        return out
    depth = np.zeros(len(stream) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + tests.widths[which], -1)
    hit = np.concatenate([[False], np.cumsum(depth) > 0])
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    owner = np.searchsorted(begins, edges, "right") - 1
    # A run ends before the zero that follows its text, so both its edges have one owner.
    for doc, edge in zip(owner.tolist(), (edges - begins[owner]).tolist(), strict=True):
        out[doc][1].append(edge)
    for doc, item, offset, start, length in longest_matches(at, which, begins, tests):
        out[doc][2].append({"item": tests.names[item], "item_start": offset, "start": start, "length": length})
    return out


def item_blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The test items in blocks of about ``block_bytes`` of text; the driver holds one block at a time."""
    rows = benchmark.select(F.coalesce(column(item_id).cast("string"), F.lit("")), F.coalesce(column(text).cast("string"), F.lit("")))
    block, size, sent = [], 0, False
    for name, value in rows.toLocalIterator():
        own = value.encode()
        if block and size + len(own) > block_bytes:
            yield block
            block, size, sent = [], 0, True
        block.append((name, own))
        size += len(own)
    if block or not sent:
        yield block


def search_block(docs: DataFrame, items: list[tuple[str, bytes]], window: int, text: str, keep: list[str] | None) -> DataFrame:
    """Every row with its words, hit runs and matches in one block of test items."""
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(WindowIndex(items, window)))
    fields = [StructField("n_words", LongType()), StructField("spans", ArrayType(IntegerType())), StructField("matches", MATCHES)]

    def make():
        tests = pickle.loads(shared.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = spans_of(as_bytes(texts), tests)
            columns = zip(*found, strict=True) if found else ([], [], [])
            return [pa.array(list(own), kind) for own, kind in zip(columns, (pa.int64(), pa.list_(pa.int32()), to_arrow_type(MATCHES)), strict=True)]

        return compute

    return add_columns(docs, make, fields, text, keep)


def joined_runs(spans: Column) -> Column:
    """Hit runs of several blocks, each a flat list of starts and ends, as one such list without overlaps."""
    runs = F.transform(spans, lambda own: F.transform(F.sequence(F.lit(0), F.size(own) - 2, F.lit(2)), lambda i: F.struct(own[i].alias("start"), own[i + 1].alias("end"))))
    ordered = F.array_sort(F.flatten(runs))

    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        apart = (F.size(done) == 0) | (run["start"] > last)
        return F.when(apart, F.concat(done, F.array(run["start"], run["end"]))).otherwise(F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.greatest(last, run["end"]))))

    return F.aggregate(ordered, F.array().cast("array<int>"), add)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every row with what it shares with the test set.

    ``row`` holds the input columns (all, or ``keep``).  ``n_words``; ``n_hit``, its words
    inside an occurring window; ``spans``, the hit runs as [start, end, start, end, ...] in
    words; ``matches``, each found item's longest verbatim match, with its starts in the item and
    in the text and its length in words; ``items``, the ids (as text, sorted) of the items
    found; ``items_sha256`` over these ids joined by commas.  Null or wordless texts have no
    words and no hits, on either side.  Items without an id are found, under an empty id.
    """
    blocks = item_blocks(benchmark, item_id, item_text, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = search_block(docs, first, window, text, keep)
    else:
        # Rows get numbers, under which the hits of all blocks are brought together.
        names = docs.columns if keep is None else keep
        rows = land(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*[column(c).alias(c) for c in names]).alias("kept"), column(text).alias("searched")), "numbered-documents")
        words, hits = None, None
        for items in chain([first, second], blocks):
            own = land(search_block(rows, items, window, "searched", ["number"]).select("row.number", "n_words", "spans", "matches"), "block-hits")
            words = own.select("number", "n_words") if words is None else words
            own = own.where(F.size("spans") > 0).drop("n_words")
            hits = own if hits is None else hits.union(own)
        merged = hits.groupBy("number").agg(joined_runs(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("matches")).alias("matches"))
        empty = [F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in (("spans", "array<int>"), ("matches", MATCHES))]
        found = rows.drop("searched").join(words, "number").join(merged, "number", "left").select(F.col("kept").alias("row"), "n_words", *empty)
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)  # ends minus starts
    items = F.array_sort(F.array_distinct("matches.item"))
    return found.withColumns({"n_hit": length, "items": items, "matches": F.array_sort("matches")}).withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the test set, with all their columns."""
    return find_passages(docs, benchmark, window).where("n_hit = 0").select("row.*")
