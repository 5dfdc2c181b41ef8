"""Source divergence against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pinglake.llm import divergence
from tests.llm.corpus import odd_texts, prose

SCHEMA = "doc_id long, text string, lang string, source string, word string, n long, p string, item string"


def plain(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        seen[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        mine, whole = shares(own), shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        pairs = [(sum((mine[t] - q) ** 2 // q for t, q in shares(c).items()), s) for (g, s), c in counts.items() if g == lang and s != source]
        terms = [((mine[t] - whole[t]) ** 2 // whole[t], t) for t in kept if own[t] and mine[t] > whole[t]]
        for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:limit]
            out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


def corpus() -> list[tuple]:
    texts = [(n, prose(n % 50, 20 + n % 30) + " Ärger STRASSE ärger" * (n % 4)) for n in range(150)] + odd_texts()
    langs, sources = ["en", "de", None, "e n"], ["a", "b", "c", None, "", "d e"]
    rows = [(i, t, langs[n % 7 % 4], sources[n * n % 11 % 6], "w", 1, "p", "i") for n, (i, t) in enumerate(texts)]
    return [*rows, (900, None, "fr", "a", "w", 1, "p", "i"), (901, "seul", "fr", "b", "w", 1, "p", "i"), (902, "12 !", "en", "none", "w", 1, "p", "i")]


@pytest.mark.parametrize("vocabulary", [divergence.VOCABULARY, 60])
def test_divergence(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(divergence, "VOCABULARY", vocabulary)
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 10 * vocabulary)
    rows = corpus()
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=12).collect()
    wanted = plain(rows, 3, 12)
    assert len(found) == len(wanted)
    assert {tuple(r) for r in found} == wanted


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms_are_counted_in_the_task_that_holds_the_texts():
    texts = ["left out", "Ab-aB ÄB\tab", "", " ab 1x2y", "ab"]
    rows = pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "source": ["a", "a", "a", "a", "b"], "text": texts})
    found = {(r["source"], r["term"]): (r["docs"], r["n"]) for r in divergence.count_terms(rows.slice(1)).to_pylist()}
    assert found == {("a", "ab"): (1, 3), ("a", "Äb"): (1, 1), ("a", " ab"): (1, 1), ("a", "x"): (1, 1), ("a", "y"): (1, 1), ("b", "ab"): (1, 1)}
    assert divergence.count_terms(rows.slice(2, 1)).num_rows == 0
