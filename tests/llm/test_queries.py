"""Every column of the corpus jobs over the given tables, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from pinglake.llm import mixing, queries
from tests.llm.test_dealing import reshared
from tests.llm.test_divergence import plain
from tests.llm.test_filters import RULES, plain_overlap
from tests.llm.test_repeats import plain_removal
from tests.llm.test_simhash import plain_components, plain_fingerprint

SPACED = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def read(spark, root: str, name: str, *columns: str) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(*columns).collect()]


@pytest.fixture(scope="module")
def texts(spark, root):
    return dict(sorted(read(spark, root, "documents", "doc_id", "text")))


def rows(df, *columns: str) -> dict:
    """The named columns by the first one, of which no value may repeat."""
    found = [tuple(r) for r in df.select(*columns).collect()]
    by_key = {r[0]: r[1:] for r in found}
    assert len(by_key) == len(found)
    return by_key


def test_token_digests(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts.values()]
    starts = accumulate(map(len, ids), initial=0)
    wanted = {doc: (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())) for doc, start, own in zip(texts, starts, ids)}
    assert rows(queries.token_digests(spark, root), "doc_id", "start", "n_tokens", "ids_crc32") == wanted


def test_source_mix(spark, root, texts):
    sources = dict(read(spark, root, "documents", "doc_id", "source"))
    sizes, totals, taken = {d: len(re.findall(SPACED, t or "")) for d, t in texts.items()}, Counter(), Counter()
    for doc, size in sizes.items():
        totals[sources[doc]] += size
    targets = reshared(totals)
    found = rows(queries.source_mix(spark, root), "doc_id", "size", "source_size", "target", "taken")
    assert {d: r[:2] for d, r in found.items()} == {d: (n, totals[sources[d]]) for d, n in sizes.items()}
    for doc, (size, _, target, words) in found.items():
        assert target == pytest.approx(targets[sources[doc]]) and words <= mixing.MOST_EPOCHS * size
        taken[sources[doc]] += words
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(n for d, n in sizes.items() if sources[d] == source)


def test_benchmark_overlap(spark, root, texts):
    items = read(spark, root, "benchmark", "item_id", "text")
    found = rows(queries.benchmark_overlap(spark, root), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for doc in [d for d in texts if len(texts[d] or "") < 20_000]:
        words, hit, names = plain_overlap(texts[doc], items)
        assert found[doc] == (words, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
    assert set(found) == set(texts)


def test_similar_documents(spark, root, texts):
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    groups = plain_components(prints)
    assert rows(queries.similar_documents(spark, root), "doc_id", "fingerprint", "component_id") == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}


def test_repeated_passages(spark, root, texts):
    wanted = {}
    for doc, (edges, kept) in plain_removal(list(texts.items())).items():
        size = len((texts[doc] or "").encode())
        wanted[doc] = (size, size - len(kept), len(edges) // 2, hashlib.sha256(kept).hexdigest())
    assert rows(queries.repeated_passages(spark, root), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == wanted


def test_document_languages(spark, root, texts):
    langs = dict(read(spark, root, "documents", "doc_id", "lang"))
    found = rows(queries.document_languages(spark, root), "doc_id", "held_out", "lang_pred", "score")
    assert {d: r[0] for d, r in found.items()} == {d: zlib.crc32(str(d).encode()) % 3 == 1 for d in texts}
    named = {d for d, t in texts.items() if any(c.isalpha() for c in t or "")}
    assert {d for d, r in found.items() if r[1] != "und"} == named and all(0 <= r[2] <= 1 for r in found.values())
    judged = [found[d][1] == langs[d] for d in named if found[d][0] and langs[d] is not None]
    assert sum(judged) >= 0.95 * len(judged)


def test_document_shards(spark, root, texts):
    found = rows(queries.document_shards(spark, root), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert {d: r[:3] for d, r in found.items()} == {d: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes") for d, t in texts.items()}
    slots, sizes = defaultdict(list), Counter()
    for size, _, _, shard, slot, grown in found.values():
        slots[shard].append(slot)
        sizes[shard] += size
        assert grown is None
    assert set(sizes) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = Counter()
    for t in texts.values():
        copies[t or ""] += len((t or "").encode()) + 1
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(copies.values())


def test_url_verdicts(spark, root):
    rules = [*RULES, ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    wanted = {}
    for page, url in read(spark, root, "pages", "page_id", "url"):
        _, mark, rest = (url or "").partition("://")
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest if mark else "").groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        wanted[page] = (host, path, *(max(fits)[1:] if fits else (None, None)))
    found = rows(queries.url_verdicts(spark, root), "page_id", "host", "path", "rule", "verdict")
    assert {p: r[:3] for p, r in found.items()} == {p: r[:3] for p, r in wanted.items()}
    assert all(found[p][3] == r[3] if r[2] else found[p][3] in ("allow", "block") for p, r in wanted.items())


def test_hosts_differ_by_their_own_pages(spark, data_root):
    found = queries.url_verdicts(spark, f"{data_root}/sf0.1").select("host", "good_share").distinct().collect()
    shares = [r.good_share for r in found]
    assert max(shares) - min(shares) > 0.02


def test_identical_documents(spark, root, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc)
    wanted = {d: (max(own), len(own), d == max(own), digest) for digest, own in groups.items() for d in own}
    assert rows(queries.identical_documents(spark, root), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == wanted


def test_nearest_vectors(spark, root):
    given = [(i, v) for i, v in read(spark, root, "embeddings", "vec_id", "embedding") if v is not None and None not in v and np.isfinite(v).all()]
    ids, whole = np.array([i for i, _ in given]), np.floor(64 * np.array([v for _, v in given], float)).astype(int)
    wanted = set()
    for place in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[place]
        order = [n for n in np.lexsort((ids, -scores)) if n != place][:20]
        wanted |= {(int(ids[place]), rank, int(ids[n]), int(scores[n])) for rank, n in enumerate(order, 1)}
    found = [tuple(r) for r in queries.nearest_vectors(spark, root).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_source_differences(spark, root):
    found = [tuple(r) for r in queries.source_differences(spark, root).collect()]
    wanted = plain(read(spark, root, "documents", "doc_id", "text", "lang", "source"), 3, 200)
    assert len(found) == len(wanted) and set(found) == wanted


def test_document_quality(spark, root, texts):
    labels = dict(read(spark, root, "labels", "doc_id", "quality"))
    found = rows(queries.document_quality(spark, root), "doc_id", "held_out", "score", "kept")
    assert set(found) == set(texts) and all(kept == (score >= 0.5) for _, score, kept in found.values())
    judged = [found[d][2] == (labels[d] == 1) for d in texts if found[d][0] and labels.get(d) is not None and texts[d]]
    assert sum(judged) >= 0.9 * len(judged)
