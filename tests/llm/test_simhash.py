"""SimHash near duplicates against a brute-force version."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pinglake.llm import simhash
from pinglake.llm.components import connected_components
from tests.llm.corpus import odd_texts, prose, table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict) -> dict:
    """Smallest key reachable over fingerprints at most two bits apart."""
    found = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if found[a] != found[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    return found


def test_words_two_bits_apart_share_a_codeword():
    errors, counts = simhash.nearby_errors()
    assert set(counts.tolist()) == {1, 6}
    words = np.random.default_rng(1).integers(0, 1 << 23, 200)

    def near(word):
        rest = int(simhash.syndrome(np.array([word]))[0])
        return {int(word) ^ e for e in errors[rest][: counts[rest]].tolist()}

    flips = [0, *(1 << i for i in range(23)), *((1 << i) | (1 << j) for i, j in combinations(range(23), 2))]
    for word in words[:40]:
        own = near(word)
        assert all(own & near(word ^ f) for f in flips)


def test_odd_rows_match_brute_force(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None]
    rows = [(n, t) for n, (_, t) in enumerate(rows)]  # distinct ids, so that each row can be looked up
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(prints)
    got = simhash.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], want[i]) for i, _ in rows}


@pytest.mark.parametrize("spread", [3, 9])
def test_links_connect_what_is_close(spark, spread):
    """Few changing bits make large groups that share keys (linked through stars), many make chains."""
    pick = np.random.default_rng(spread)
    base = pick.integers(0, 2**63, 3, dtype=np.int64).tolist()
    prints = {b ^ sum(1 << int(i) for i in pick.choice(spread * 4, pick.integers(0, 4), replace=False)) for b in base for _ in range(150)}
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    rows = links.collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in rows)
    assert len(rows) < 65 * len(prints)
    want = plain_components({p: p for p in prints})
    found = {p: p for p in prints} | {r.node: r.root for r in connected_components(links).collect()}
    groups = lambda of: {frozenset(p for p in prints if of[p] == root) for root in set(of.values())}
    assert groups(found) == groups(want)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(links).collect()
    assert len(rows) == 301 and {r.root for r in rows} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, odd_texts())
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(rows) == len(set(rows))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(t for _, t in odd_texts())}
    assert len(rows) == len(set(plain_components(prints).values()))
    assert (5, prose(1)) in rows and (6, prose(1)) not in rows and (8, None) in rows


def test_empty_table(spark):
    docs = table(spark, odd_texts()).limit(0)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each(docs).count() == 0
