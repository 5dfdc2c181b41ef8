"""Mixing, sharding, exact duplicates, and the whole pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pinglake.llm import exact, mixing, sharding
from tests.llm.corpus import odd_texts, prose, table


def reshared(sizes: dict, weights=mixing.WEIGHTS, epochs=mixing.MOST_EPOCHS) -> dict:
    """Targets by sharing out, cutting at the limit and sharing the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while rest > 1e-9:
        free = [s for s in sizes if target[s] < epochs * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        given = {s: min(epochs * sizes[s] - target[s], rest * weight[s] / total) for s in free}
        for s, more in given.items():
            target[s] += more
        rest -= sum(given.values())
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 500, None: 90}, {"a": 1, "b": 2, "c": 3, "d": 4000}, {"z": 5}, {"a": 0, "b": 7, "é": 9, "Z": 100}])
def test_targets(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes))


def test_mix_comes_near_its_targets(spark):
    rows = [(n, prose(n, 5 + n % 40), "abc"[0 if n % 3 else n % 7 % 3]) for n in range(900)] + [(2000, "x", None), (2001, None, None), (2002, "", "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("key", F.lit("clash"))
    sized, cuts = mixing.plan_mix(docs)
    assert {r.doc_id: r.size for r in sized.collect()} == {i: len((t or "").split()) for i, t, _ in rows}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken, words = Counter(r.doc_id for r in mixed.collect()), defaultdict(int)
    assert max(taken.values()) <= mixing.MOST_EPOCHS
    for i, t, source in rows:
        words[source] += taken[i] * len((t or "").split())
    for r in cuts.collect():
        assert abs(words[r.source] - r.target) <= 23
    assert Counter(r.doc_id for r in mixing.mix(docs.repartition(7)).collect()) == taken


def test_mix_of_odd_rows(spark):
    docs = table(spark, odd_texts(), source=None)
    assert mixing.mix(docs).count() == len(odd_texts())  # one source: all of it, once
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(n, prose(n % 700, 5 + n % 700 % 90)) for n in range(1000)]
    found = sharding.shard(table(spark, rows), 8).collect()
    sizes, places = Counter(), defaultdict(set)
    for r in found:
        sizes[r.shard] += len(r.row.text) + 1
        places[r.row.text].add(r.shard)
    assert set(sizes) == set(range(8)) and all(len(p) == 1 for p in places.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 8 + 1500


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_any_number_of_shards(spark, shards):
    found = Counter(r.shard for r in sharding.shard(table(spark, [(n, prose(n, 30)) for n in range(300)]), shards).collect())
    assert set(found) == set(range(shards)) and max(found.values()) - min(found.values()) < 10


@pytest.mark.parametrize("how, shards", [({"shards": 16}, 16), ({"shards": 1000}, 1000), ({"target_bytes": 9000}, None), ({"shards": 64, "target_bytes": 1 << 40}, 64)])
def test_many_shards(spark, how, shards):
    rows = [(n, prose(n, 20 + n % 9)) for n in range(6000)]
    shards = shards or -(-sum(len(t) + 1 for _, t in rows) // 9000)
    assert shards >= 16
    sizes = Counter()
    for r in sharding.shard(table(spark, rows), **how).collect():
        sizes[r.shard] += len(r.row.text) + 1
    # Every cut is off by half a document at most.
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) < 1000


def test_tree_equals_plain_medians(spark):
    """Each cut lies at the weighted median of its part, found by sorting."""
    rows = [((n * 7919 % 4001, n * n % 997), 1 + n % 13) for n in range(3000)]
    placed = spark.createDataFrame([(list(p), s) for p, s in rows], "place array<long>, size long")
    parts = {0: rows}
    for cuts in sharding.build_tree(placed, 8):
        for cut in cuts:
            own = parts[cut.part]
            below = [r for r in own if r[0][cut.dimension] < cut.at]
            parts[cut.part], parts[cut.above] = below, [r for r in own if r[0][cut.dimension] >= cut.at]
            half = sum(s for _, s in own) / 2
            at_cut = sum(s for p, s in own if p[cut.dimension] in (cut.at, cut.at - 1))
            assert abs(sum(s for _, s in below) - half) <= at_cut
    found = placed.select("place", "size", sharding.assign(F.col("place"), sharding.build_tree(placed, 8)).alias("shard")).collect()
    assert {(tuple(r.place), r["size"]): r.shard for r in found} == {r: shard for shard, own in parts.items() for r in own}


def test_shards_of_odd_rows(spark):
    docs = table(spark, odd_texts())
    assert len(sharding.shard(docs, 4).collect()) == len(odd_texts())
    even = table(spark, [(n, prose(n, 30)) for n in range(200)])
    assert {r.shard for r in sharding.shard(even, target_bytes=10_000).collect()} == set(range(5))
    assert sharding.shard(docs.limit(0), 4).count() == 0
    assert {r.shard for r in sharding.shard(table(spark, [(1, "same")] * 9), 4).collect()} <= set(range(4))


def test_numbers_have_no_gaps(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("group"), F.xxhash64(F.col("id") % 1700).alias("key"), "id")
    found = defaultdict(list)
    for r in sharding.numbered(df, "group", "key", "slot").collect():
        found[r.group].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values()) and len(found) == 3


def test_filters_lose_nothing_when_merged():
    pick = np.random.default_rng(1)
    prints = pick.integers(0, 1 << 20, 5000).astype(np.uint64) << np.uint64(30)
    parts = [exact.QuotientFilter.of(p, np.ones(len(p)), 40) for p in np.split(prints, 5)]
    whole = exact.QuotientFilter.merged([exact.QuotientFilter.restored(40, *p.stored()) for p in parts])
    assert dict(zip(whole.prints().tolist(), whole.counts.tolist(), strict=True)) == Counter(prints.tolist())


def test_exact_duplicates(spark):
    rows = odd_texts()
    found = exact.exact_duplicates(table(spark, rows)).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(i)
    key = lambda i: -1 if i is None else i
    assert Counter((r.doc_id, r.text_sha256) for r in found) == Counter((i, h) for h, ids in groups.items() for i in ids)
    for r in found:
        own = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(own, key=key), len(own))
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert kept == dict.fromkeys(groups, 1)
    assert exact.exact_duplicates(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.land(stage(spark, docs, root), "test-stage")
        sizes.append(docs.count())
    assert docs.columns == [*columns, "shard"]
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] and sizes[4] == sizes[5] > 0.7 * sizes[3]
    assert docs.select("shard").distinct().count() == corpus_pipeline.SHARDS


def test_pipeline_of_an_empty_table(spark, scratch, data_root):
    spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
