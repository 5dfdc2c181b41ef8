"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``pages`` (page_id, url), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding, label), one Parquet file or folder each.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.llm import decontaminate, divergence, exact, hosts, language, mixing, quality, repeats, sharding, simhash, tokens, topk
from pinglake.llm.common import column, read_table
from pinglake.session import land, new_run_dir

END_ID = 1
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SHARDS = 8


def checksum(ids: np.ndarray) -> list:
    return [zlib.crc32(ids.astype("<u4").tobytes())]


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as coded token ids, read the files back, and give each document's place, length and checksum."""
    path = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(read_table(spark, root, "documents"), path, tokenizer, END_ID)
    return tokens.read_tokens(spark, path, checksum, "ids_crc32 long")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized, cuts = mixing.plan_mix(read_table(spark, root, "documents"))
    taken = mixing.with_copies(sized, cuts, "source", F.col("key"))
    return taken.select("row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"), "copies", "row.source")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256", (F.col("n_hit") > 0).alias("contaminated"), "spans", "matches")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(column("doc_id"))))
    found = language.identify(docs, profiles, keep=["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes, and every document's slot in its shard."""
    docs = read_table(spark, root, "documents")
    filled = F.coalesce(column("text"), F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(filled) + 1).cast("long").alias("size"), F.crc32(filled).alias("text_crc32"), sharding.positions(column("text")).alias("place"))
    slim = land(slim, "shard-documents")
    cuts = sharding.build_tree(slim, SHARDS)
    dealt = slim.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), sharding.assign(F.col("place"), cuts).alias("shard"), F.xxhash64("doc_id").alias("key"))
    return sharding.numbered(dealt, "shard", "key", "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` and ``good`` of the pages whose document is labelled; a page's url ends in its document's number."""
    number = F.regexp_extract(hosts.path_of(column("url")), r"/([0-9]+)[^/0-9]*$", 1)
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good")
    return pages.select("page_id", number.try_cast("long").alias("doc_id")).join(labels.select("doc_id", good), "doc_id").select("page_id", "good")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to fetch: by fixed rules, else by the reputation of their hosts.  A page is good if its document's label says so and it is not toxic."""
    pages = read_table(spark, root, "pages")
    return hosts.judge_urls(pages, page_outcomes(pages, read_table(spark, root, "labels")), URL_RULES)


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which of identical documents stays."""
    return exact.exact_duplicates(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of 100 bytes and more that occurred earlier are removed."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)  # ends minus starts
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), length.alias("n_removed"), (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    views = quality.learn_quality(docs.where(~held_out(column("doc_id"))), labels.where(~held_out(column("doc_id"))))
    found = quality.score_quality(docs, views, keep=["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "content_score", "layout_score", "score", (F.col("score") >= 0.5).alias("kept"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    found = topk.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How each source's words differ from those of its language's other sources."""
    return divergence.source_divergence(read_table(spark, root, "documents"))
