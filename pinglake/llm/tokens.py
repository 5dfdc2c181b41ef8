"""Tokenised documents in Huffman-coded block files, and back.

``write_tokens`` tokenises whole texts in ascending doc_id order and packs the ids into
blocks of whole documents.  The ids' counts over the entire corpus give one code.  The
files are Parquet: ``blocks`` (one row per block) and ``codes`` (the code's lengths).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinglake.llm.common import column, text_slices
from pinglake.llm.huffman import LONGEST, canonical_code, code_lengths, decode, encode

#: Ids in a block, beyond which it is closed; a longer document is a block of its own.
BLOCK_IDS = 1 << 18
#: Words whose ids a Python worker remembers from task to task.
REMEMBERED = 800_000
_LETTER, _DIGIT, _SIGN = 1, 2, 3
#: Kinds of ASCII bytes.  Apostrophes begin contractions, and <|> special tokens, so they have none.
_KINDS = np.array([0 if b >= 128 or b <= 32 or chr(b) in "'<|>" else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN for b in range(256)], np.uint8)
_PROBES = ["It's Ünder-WAY: don't!! 42.5", "naïve Émile (a+b) x² # 100%", "fjörd's ÿ..."]
STAGED = "shard int, block int, first long, doc_ids array<long>, counts array<int>, ids binary"
BLOCKS = "shard int, block int, first long, doc_ids array<long>, counts array<int>, marks binary, bits binary"


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class WordTokenizer:
    """Encodes whole texts, each distinct word once.

    Lower-casing byte-level tokenizers that part letters, single digits and other signs
    get their words cut out beforehand, and the vocabulary's merges are applied to plain
    words directly.  Whether a tokenizer is of this kind is tried on a few texts; any other
    encodes whole texts as they are.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = byte_letters()
        self.forget()
        try:
            self.by_word = True
            self.by_word = self.encode(pa.array(_PROBES))[0].tolist() == [i for x in self.whole(_PROBES) for i in x]
        except Exception:  # a model without these words or merges
            self.by_word = False
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def spaced(self, texts: pa.Array) -> pa.Array:
        """``texts`` in lower case, with a space between letters, digits and signs."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        if not len(data):
            return texts
        kinds = _KINDS[data]
        # The two-byte letters from U+00C0 on are letters too, all but the signs U+00D7 and U+00F7.
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
        kinds[latin] = kinds[latin + 1] = _LETTER
        left, right = kinds[:-1], kinds[1:]
        at = np.flatnonzero((left != 0) & (right != 0) & ((left != right) | (left == _DIGIT))) + 1
        if b"<|" not in data.tobytes():  # special tokens are told by case
            data = data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)
        data = np.insert(data, at, 32)
        offsets = (offsets + np.searchsorted(at, offsets, "left")).astype(np.int32)
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word: plain ones straight from the vocabulary, the rest as texts of their own."""
        merge, letters = self.tokenizer.model.tokenize, self.letters
        found: list[list[int] | None] = []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                found.append([t.id for t in merge(word)])
            elif word.isalpha() and max(word) <= "ÿ":
                found.append([t.id for t in merge("".join([letters[b] for b in word.lower().encode()]))])
            else:
                found.append(None)
        rest = iter(self.whole([w for w, ids in zip(words, found, strict=True) if ids is None]))
        return [next(rest) if ids is None else ids for ids in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (no nulls) in order, and the number of ids of each."""
        if not self.by_word:
            found = self.whole(texts.to_pylist())
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts
        words = pc.ascii_split_whitespace(self.spaced(texts))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        coded = pc.list_flatten(words).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            found = self.encode_words(new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        own = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()] if distinct else np.empty(0, np.int64)
        lengths = self.lengths[own]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[own] - before[:-1], lengths) + np.arange(before[-1])]
        return ids, np.diff(before[ends])


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1


def staged_blocks(docs: DataFrame, definition: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Blocks of plain ids; partitions and the blocks in them follow doc_id (nulls first, equal ids by text hash)."""
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    own = docs.select(column(doc_id).cast("long").alias("doc_id"), F.coalesce(column(text).cast("string"), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    in_order = own.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = shared.value, TaskContext.get().partitionId()  # one copy per worker, which outlives its tasks
        if "tokenizer" not in held:
            held["tokenizer"] = WordTokenizer(held["definition"])
        tokenizer = held["tokenizer"]
        names = ["shard", "block", "first", "doc_ids", "counts", "ids"]
        block = first = size = 0
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def row():
            counts, ids = (np.concatenate([w[i] for w in waiting]) for i in (1, 2))
            packed = pa.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
            docs_in = pa.concat_arrays([w[0] for w in waiting])
            values = [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()), pa.ListArray.from_arrays([0, len(docs_in)], docs_in), pa.array([counts.astype(np.int32)], pa.list_(pa.int32())), pa.array([packed], pa.binary())]
            return pa.RecordBatch.from_arrays(values, names=names)

        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, counts = with_end(*tokenizer.encode(part.column("text")), end_id)
                waiting.append((part.column("doc_id"), counts, ids))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield row()
                    block, first, size, waiting = block + 1, first + size, 0, []
        if waiting:
            yield row()

    return in_order.mapInArrow(run, STAGED)


def plain_ids(packed: bytes, count: int) -> np.ndarray:
    """The ids of a staged block: its bytes are stored by place, which compresses better."""
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def count_ids(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their counts; at most one row per id of the vocabulary reaches the driver."""

    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed, counts in zip(batch.column("ids"), batch.column("counts"), strict=True):
                more = np.bincount(plain_ids(packed.as_py(), pc.sum(counts.values).as_py()))
                total = np.pad(total, (0, max(0, len(more) - len(total))))
                total[: len(more)] += more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    found = blocks.select("ids", "counts").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    return found["id"].to_numpy(), found["n"].to_numpy()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenise every whole text, append ``end_id`` to each, and write the coded ids under ``path``.

    Null texts count as empty: they hold the end id alone.  An empty table gives empty files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    staged = staged_blocks(docs, definition, end_id, doc_id, text).persist(StorageLevel.MEMORY_AND_DISK)
    ids, counts = count_ids(staged)
    lengths = code_lengths(counts, max(LONGEST, len(ids).bit_length() + 1))
    shared = spark.sparkContext.broadcast((ids, lengths))

    def run(batches):
        code = canonical_code(*shared.value)
        for batch in batches:
            coded = [encode(plain_ids(packed.as_py(), pc.sum(own.values).as_py()), code) for packed, own in zip(batch.column("ids"), batch.column("counts"), strict=True)]
            bits, marks = (pa.array([c[i] for c in coded], pa.binary()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], marks, bits], names=[*batch.schema.names[:5], "marks", "bits"])

    staged.mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")
    codes = spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths, strict=True)], "id long, length int")
    codes.coalesce(1).write.parquet(f"{path}/codes")
    staged.unpersist()


def ids_themselves(ids: np.ndarray) -> list:
    return [ids.tolist()]


def read_tokens(spark: SparkSession, path: str, derive: Callable[[np.ndarray], list] = ids_themselves, fields: str = "ids array<long>") -> DataFrame:
    """Decode the files under ``path``: one row per document.

    ``doc_id``; ``start``, the ids of all documents before it; ``n_tokens``; and the ``fields``
    that ``derive`` makes from the document's ids (by default the ids themselves).
    """
    codes = spark.read.schema("id long, length int").parquet(f"{path}/codes").orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast((codes["id"].to_numpy(), codes["length"].to_numpy()))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    schema = StructType.fromDDL(f"shard int, doc_id long, place long, n_tokens long, {fields}")
    arrow = to_arrow_schema(schema)

    def run(batches):
        code = canonical_code(*shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                ids = decode(row["bits"], row["marks"], int(counts.sum()), code)
                derived = [derive(ids[end - n : end]) for end, n in zip(ends, counts, strict=True)]
                own = [[row["shard"]] * len(counts), row["doc_ids"], row["first"] + ends - counts, counts, *zip(*derived, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(v, t.type) for v, t in zip(own, arrow, strict=True)], schema=arrow)

    sizes = blocks.select("shard", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(F.col("shard").alias("of"), F.coalesce(before, F.lit(0)).alias("offset"))  # one row per file
    rows = blocks.mapInArrow(run, schema).join(F.broadcast(offsets), F.col("shard") == F.col("of"))
    return rows.select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", *schema.names[4:])
