"""How the words of each source differ from those of the other sources of its language.

Each document becomes the exact counts of its words.  They are summed by source, the words that
enough documents of the language have are kept, and every pair of sources is compared from the
words that occur.  Words that one or both of a pair lack have the same smoothed share each, so
they enter as multiples.  All arithmetic is in whole numbers: shares are counted in parts of a
billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.common import column, small, text_slices
from pinglake.session import land

#: What each byte of a text becomes: ASCII letters are lower-cased, the rest of ASCII stands between terms.
FOLDED = np.frombuffer(bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)), np.uint8)
#: Terms, repeats included, that a task counts at once.
VOCABULARY = 8_000_000
PARTS = 1_000_000_000
#: Terms of sources that are compared in one task.
BLOCK_ROWS = 500_000


def _filled(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def split_terms(texts: pa.StringArray) -> pa.ListArray:
    """The terms of each text, in order; some may be empty."""
    _, ends, data = texts.buffers()
    if data is None:
        return pc.ascii_split_whitespace(texts)
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    folded = FOLDED[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(folded)))


def count_terms(docs: pa.RecordBatch) -> pa.Table:
    """``lang``, ``source``, ``term``, ``docs``, ``n``: documents that have the term, and how often they do."""
    split = split_terms(docs.column("text"))
    words, doc = pc.list_flatten(split), pc.list_parent_indices(split)
    there = pc.not_equal(words, "")
    terms = words.filter(there).dictionary_encode()
    by_doc = pa.table({"doc": doc.filter(there), "term": terms.indices}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    names = {name: docs.column(name).dictionary_encode() for name in ("lang", "source")}
    places = {name: pc.take(own.indices, by_doc["doc"]) for name, own in names.items()} | {"term": by_doc["term"]}
    sums = pa.table({**places, "n": by_doc["count_all"]}).group_by(list(places), use_threads=False).aggregate([("n", "count"), ("n", "sum")])
    found = {name: pc.take(own.dictionary, sums[name]) for name, own in (names | {"term": terms}).items()}
    return pa.table({**found, "docs": sums["n_count"], "n": sums["n_sum"]})


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``term``, ``n``, ``sources``: each term that at least ``min_docs`` documents of its language
    have, how often it occurs there, and a list of each ``source`` that has it with its own ``n``.

    The vocabulary stays dealt out over the tasks, by term, however large it is.
    """
    limit = 2 * VOCABULARY  # bytes: a term has one at least, and one before the next

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit):
                yield from count_terms(part).to_batches()

    counted = docs.mapInArrow(run, "lang string, source string, term string, docs long, n long")
    # Both sums work on this one shuffle.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return land(terms.where(F.col("docs") >= min_docs).drop("docs"), "term-counts")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in parts of a billion, and one."""
    # Decimals hold the product exactly; null where the language keeps no term.
    return 1 + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (n + 1), F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(
    docs: DataFrame, min_docs: int = 3, top_terms: int = 200, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """One row per ``lang``, ``source``, ``part`` and ``item``, with ``value`` and ``rank`` from 1.

    Part ``pair`` compares a source with each other source of its language, over all terms
    that at least ``min_docs`` of the language's documents have.  Part ``term`` lists the
    ``top_terms`` terms that set a source most apart from its whole language by being more
    common there.  Null texts, languages and sources count as empty ones, repeated rows as
    documents of their own.  Sources without terms are compared too; an empty table gives no rows.
    """
    docs = docs.select(_filled(lang).alias("lang"), _filled(source).alias("source"), _filled(text).alias("text"))
    terms = term_counts(docs, min_docs)
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("common"))
    counts = terms.select("lang", "term", F.col("n").alias("in_lang"), F.inline("sources"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = land(groups.withColumn("unseen", _share(F.lit(0), F.col("total"), F.col("terms"))), "source-totals")
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("in_lang"), F.col("common"), F.col("terms"))
    shares = land(counts.join(small(groups), ["lang", "source"]).select("lang", "source", "term", "unseen", p.alias("p"), q.alias("q")), "term-shares")

    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    return ranked(own).where(F.col("rank") <= top_terms).union(ranked(compared_pairs(groups, shares)))


def compared_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of every ordered pair of a language's sources, summed over its whole vocabulary.

    It starts as if the second source had no term at all, and is then corrected for those it has.
    """
    # Terms of equal share count alike, and a source has few different shares.
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    known = alike.groupBy("lang", "source").agg(F.sum("n").alias("known"))
    lacking = groups.join(known, ["lang", "source"], "left").select("lang", "source", F.col("unseen").alias("p"), (F.col("terms") - F.coalesce("known", F.lit(0))).alias("n"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("unseen").alias("q"))
    without = alike.union(lacking).join(other, "lang").where("source <> item").select("lang", "source", "item", (F.col("n") * _distance(F.col("p"), F.col("q"))).alias("value"))

    # Each block of terms gets all sources of its language, as rows without a term.
    blocks = 1 + shares.count() // BLOCK_ROWS
    entries = shares.select("lang", "source", "unseen", "p", "term", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    every = groups.select("lang", "source", "unseen", F.lit(None).cast("long").alias("p"), F.lit(None).cast("string").alias("term"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    corrected = entries.union(every).groupBy("lang", "block").applyInArrow(corrections, "lang string, source string, item string, value long")
    parts = without.union(corrected).groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    return parts.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def corrections(block: pa.Table) -> pa.Table:
    """For each pair of sources, what the second one's terms in this block add to the distance."""
    listed = pc.is_null(block.column("term"))
    sources, entries = block.filter(listed), block.filter(pc.invert(listed)).sort_by("source")
    names = sources.column("source").combine_chunks()
    if not len(entries):
        return block.slice(0, 0).select(["lang", "source", "source", "p"]).rename_columns(["lang", "source", "item", "value"])
    of = pc.index_in(entries.column("source").combine_chunks(), names).to_numpy()
    term = entries.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    q, no_q = entries.column("p").to_numpy(), entries.column("unseen").to_numpy()
    starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    left, right, values = [], [], []
    for source, unseen in enumerate(sources.column("unseen").to_pylist()):
        shares = np.full(term.max() + 1, unseen)
        shares[term[of == source]] = q[of == source]
        p = shares[term]
        sums = np.add.reduceat((p - q) ** 2 // q - (p - no_q) ** 2 // no_q, starts)
        others = of[starts] != source
        left.append(np.full(others.sum(), source))
        right.append(of[starts][others])
        values.append(sums[others])
    left, right = (names.take(pa.array(np.concatenate(places))) for places in (left, right))
    return pa.table({"lang": [block.column("lang")[0].as_py()] * len(left), "source": left, "item": right, "value": np.concatenate(values)})


def ranked(values: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order))
