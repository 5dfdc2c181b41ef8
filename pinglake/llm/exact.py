"""Exact duplicates by counting quotient filters, with byte verification.

Every task counts the fingerprints of its documents in quotient filters, one for each
range of fingerprints.  A filter keeps how many remainders each quotient has, then all
remainders in order with their counts, so nothing is lost, and filters of one range
merge by sorting remainders.  Only documents whose fingerprint counts more than one are
then compared, by their whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.common import column, small
from pinglake.session import land

QUOTIENT_BITS = 10
#: Fingerprints in one range, about; the number of ranges follows the table.
RANGE_PRINTS = 250_000


@dataclass
class QuotientFilter:
    """Counted fingerprints of one range; ``width`` is the number of their remainder's bits."""

    width: int
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, prints: np.ndarray, counts: np.ndarray, width: int) -> QuotientFilter:
        distinct, at = np.unique(prints, return_inverse=True)
        runs = np.bincount((distinct >> np.uint64(width)).astype(np.int64), minlength=1 << QUOTIENT_BITS)
        return cls(width, runs.astype("<u4"), distinct & np.uint64((1 << width) - 1), np.bincount(at, counts, len(distinct)).astype("<u8"))

    def prints(self) -> np.ndarray:
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << np.uint64(self.width)) | self.remainders

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(np.concatenate([f.prints() for f in filters]), np.concatenate([f.counts for f in filters]), filters[0].width)

    def stored(self) -> list[bytes]:
        return [self.runs.tobytes(), self.remainders.astype("<u8").tobytes(), self.counts.tobytes()]

    @classmethod
    def restored(cls, width: int, runs: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        return cls(width, np.frombuffer(runs, "<u4"), np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<u8"))


def repeated_prints(prints: DataFrame, rows: int) -> DataFrame:
    """The values of the long column ``print`` that occur more than once among its ``rows`` rows."""
    range_bits = max(4, (rows // RANGE_PRINTS).bit_length())
    inner = 64 - range_bits
    width = inner - QUOTIENT_BITS

    def build(batches):
        held = [b.column(0).to_numpy() for b in batches]
        own = (np.concatenate(held) if held else np.empty(0, np.int64)).view(np.uint64)
        ranges = (own >> np.uint64(inner)).astype(np.int64)
        order = np.argsort(ranges, kind="stable")
        own, ranges = own[order] & np.uint64((1 << inner) - 1), ranges[order]
        found, starts = np.unique(ranges, return_index=True)
        for r, part in zip(found.tolist(), np.split(own, starts[1:]), strict=False):
            stored = QuotientFilter.of(part, np.ones(len(part)), width).stored()
            yield pa.RecordBatch.from_arrays([pa.array([r]), *[pa.array([x], pa.binary()) for x in stored]], names=["range", "runs", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        whole = QuotientFilter.merged([QuotientFilter.restored(width, r["runs"], r["remainders"], r["counts"]) for r in rows])
        found = whole.prints()[whole.counts > 1] | (np.uint64(rows[0]["range"]) << np.uint64(inner))
        return pa.table({"print": found.view(np.int64)})

    filters = prints.select("print").mapInArrow(build, "range long, runs binary, remainders binary, counts binary")
    return filters.groupBy("range").applyInArrow(merge, "print long")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of identical texts, the row with the largest doc_id stays; a null doc_id is the
    smallest, and of rows that share the largest one, exactly one stays.  Null texts
    count as empty.
    """
    filled = F.coalesce(column(text).cast("string"), F.lit(""))
    slim = land(
        docs.select(column(doc_id).alias("doc_id"), F.xxhash64(filled).alias("print"), F.sha2(filled, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
        "exact-prints",
    )
    repeated = land(repeated_prints(slim, slim.count()), "exact-repeated")
    compared = docs.select(filled.alias("text"), F.xxhash64(filled).alias("print")).join(small(repeated), "print")
    verified = compared.groupBy("text").count().where("count > 1").select(F.sha2("text", 256).alias("text_sha256"))
    verified = land(verified, "exact-verified")
    groups = (
        slim.join(small(verified), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    )
    groups = small(land(groups, "exact-groups"))
    alone = F.col("group_size").isNull()
    return slim.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        "text_sha256",
    )
