"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

import pytest

from pinglake.llm import repeats
from tests.llm.corpus import odd_texts, prose, table


def plain_removal(texts: list[tuple[int, str | None]]) -> dict[int, tuple[list[int], bytes]]:
    """For each document in order: the removed spans and the bytes that stay."""
    seen, out = set(), {}
    for doc, text in texts:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - repeats.LENGTH + 1):
            string = data[i : i + repeats.LENGTH]
            if string in seen:
                gone[i : i + repeats.LENGTH] = [True] * repeats.LENGTH
            seen.add(string)
        edges = [i for i in range(len(data) + 1) if gone[i] != (i > 0 and gone[i - 1])]
        out[doc] = edges, bytes(b for b, g in zip(data, gone, strict=False) if not g)
    return out


def removal(spark, rows, **options):
    return {r.doc_id: (list(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(table(spark, rows), **options).collect()}


def passages(seed: int) -> list[tuple[int, str]]:
    """Documents that share passages of lengths around the limit, at any offset, with edits."""
    pick = random.Random(seed)
    shared = [prose(seed * 100 + i, 60) for i in range(4)]
    rows = []
    for doc in range(60):
        parts = []
        for _ in range(pick.randrange(1, 5)):
            text = pick.choice(shared)
            start = pick.randrange(len(text) - 100)
            piece = text[start : start + pick.choice([40, 98, 99, 100, 101, 130, 300])]
            parts += [piece, prose(pick.randrange(10**6), pick.randrange(0, 12))]
        rows.append((doc, "".join(parts)))
    return rows


@pytest.mark.parametrize("common", [repeats.COMMON, 10, 1])
@pytest.mark.parametrize("seed", [1, 2])
def test_shared_passages(spark, seed, common):
    """With a lower limit, more anchors count as common: some at 10, all that occur twice at 1."""
    rows = passages(seed)
    assert removal(spark, rows, common=common) == plain_removal(rows)


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_odd_rows(spark, common):
    rows = [(n, t) for n, (_, t) in enumerate(odd_texts())]
    assert removal(spark, rows, common=common) == plain_removal(rows)


def test_repeated_ids_and_rows(spark):
    """Of equal rows one keeps its text; documents without an id come last."""
    text = prose(9)
    found = repeats.remove_repeats(table(spark, [(None, text), (3, text), (3, text)])).collect()
    assert sorted((r.doc_id or -1, len(r.kept)) for r in found) == [(-1, 0), (3, 0), (3, len(text))]


def test_long_texts_are_cut_without_loss(monkeypatch):
    import numpy as np

    monkeypatch.setattr(repeats, "SEGMENT", 512)
    data = np.frombuffer((prose(5, 400) * 2).encode(), np.uint8)
    runs = repeats.find_runs(data)
    covered = np.concatenate([np.arange(s, s + a + 1) for s, a in zip(runs["start"], runs["ahead"].astype(int), strict=True)])
    assert covered.tolist() == list(range(len(data) - repeats.LENGTH + 1))


def test_empty_table(spark):
    assert repeats.remove_repeats(table(spark, odd_texts()).limit(0)).count() == 0
