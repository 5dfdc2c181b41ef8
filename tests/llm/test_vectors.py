"""Top-k search and hard negatives against plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinglake.llm import negatives, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row string, v string, score string, part string"
NAN, INF = float("nan"), float("inf")


def rows_of(count: int, dims: int, seed: int = 1) -> list[tuple]:
    """Vectors of very different length and shape, with copies, zeros, repeated ids and unusable ones."""
    draw = np.random.default_rng(seed)
    made = draw.normal(size=(count, dims)) * draw.lognormal(size=(count, 1)) * np.geomspace(1, 0.01, dims)
    made = [m.astype(np.float32).tolist() for m in made]
    made[3:9] = [made[2]] * 6
    made[9] = [0.0] * dims
    made[20] = made[20][: dims - 3]
    made[21:27] = [None, [], [None] * dims, [NAN] * dims, [INF] + [1.0] * (dims - 1), [1.0, None]]
    ids = [*range(count - 2), 5, None]
    return [(i, v, None if n % 17 == 0 else n % 3, "r", "v", "s", "p") for n, (i, v) in enumerate(zip(ids, made, strict=True))]


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    dims = max(len(r[1] or []) for r in rows)
    return [
        (n, r[0], [math.floor(scale * x) for x in r[1]] + [0] * (dims - len(r[1])), r[2])
        for n, r in enumerate(rows)
        if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    ]


def order(found: tuple) -> tuple:
    score, i = found
    return -score, i is None, i or 0


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=True))


@pytest.fixture(params=[8 << 20, 40_000])
def cells(request, monkeypatch):
    """One cell for all, or many."""
    monkeypatch.setattr(vectors, "GROUP_BYTES", request.param)


def test_top_k(spark, cells):
    rows = rows_of(400, 40)
    found = topk.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=7).collect()
    wanted = []
    whole = usable(rows, 64)
    for n, i, v, _ in whole:
        if i is not None and i % 5 == 0:
            near = sorted(((product(v, w), j) for m, j, w, _ in whole if m != n), key=order)[:7]
            wanted += [(i, rank, j, score) for rank, (score, j) in enumerate(near, 1)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


@pytest.mark.parametrize("fade, count, dims", [(1, 900, 64), (0.01, 900, 50), (1, 5, 64), (1, 8, 20), (0.5, 1, 1)])
def test_a_cell_is_searched_in_batches(monkeypatch, fade, count, dims):
    draw = np.random.default_rng(3)
    # Small whole numbers, so that many scores tie; some rows are copies or zeros.
    rows = np.floor(3 * draw.normal(size=(count, dims)) * np.geomspace(1, fade, dims))
    rows[count // 2 :: 7], rows[count // 3 :: 50] = rows[0], 0
    queries, ids = rows[: min(count, 100)], draw.permutation(count)
    calls, choose = [], np.argpartition
    monkeypatch.setattr(topk.np, "argpartition", lambda *args, **more: calls.append(1) or choose(*args, **more))
    found = topk.search_block(queries, rows, ids, 7)
    for query, (places, scores) in zip(queries, found, strict=True):
        wanted = np.lexsort((ids, -(rows @ query)))[:7]
        assert (places.tolist(), scores.tolist()) == (wanted.tolist(), (rows @ query)[wanted].tolist())
    # Leading rows are chosen for a batch at once, not for every query.
    assert len(calls) <= math.ceil(len(queries) / topk.BATCH) * math.ceil(dims / topk.BLOCK)


def test_hard_negatives(spark, cells, monkeypatch):
    monkeypatch.setattr(negatives, "BUCKET", 64)
    rows = rows_of(300, 24)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, positives=3, negatives=4).collect()
    wanted = []
    whole = [r for r in usable(rows, 256) if r[3] is not None]
    for n, i, v, label in whole:
        if i is not None and i % 5 == 0:
            scores = [(product(v, w), j, own == label) for m, j, w, own in whole if m != n]
            for positive, j in sorted(((s, j) for s, j, same in scores if same), key=order)[:3]:
                fits = sorted(((s, m) for s, m, same in scores if not same and 30 * positive <= 100 * s <= 90 * positive), key=order)[:4]
                wanted += [(i, j, rank, m, positive, s) for rank, (s, m) in enumerate(fits, 1)]
    assert len(wanted) > 300
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_focus_ranges_rule_rows_out_but_lose_none():
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(500, 12)) * np.geomspace(1, 0.05, 12)
    part = negatives.buckets(rows)[0]
    for anchor in draw.normal(size=(30, 12)) * np.geomspace(1, 0.05, 12):
        scores = part.vectors @ anchor
        least = np.sort(scores)[-10]
        near = part.feasible(anchor, np.sqrt(anchor @ anchor), least)
        assert set(np.flatnonzero(scores >= least)) <= set(near)
        assert len(near) < 450


def test_tables_without_usable_rows(spark):
    empty = spark.createDataFrame([(0, None, 1, "", "", "", "")], SCHEMA)
    for df in (empty, empty.limit(0)):
        assert topk.top_k(df, F.col("vec_id") % 5 == 0).count() == 0
        assert negatives.hard_negatives(df, F.lit(True)).count() == 0
