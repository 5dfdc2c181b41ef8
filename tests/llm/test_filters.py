"""Language, quality, decontamination and url filters."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pinglake.llm import decontaminate, hosts, language, quality
from tests.llm.corpus import WORDS, odd_texts, prose, table

#: Made-up languages that share the alphabet.
SYLLABLES = {"xa": ["sha", "lo", "mir", "ta", "ven"], "xb": ["gru", "ick", "bor", "zen", "ta"], "xc": ["ae", "iou", "lla", "pe", "ven"]}


def speech(lang: str, seed: int, words: int = 40) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    seen = [(n * 3 + i, speech(lang, n), lang) for n in range(40) for i, lang in enumerate(SYLLABLES)]
    docs = spark.createDataFrame([*seen, (999, None, "xa"), (1000, "x", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    assert set(profiles) == set(SYLLABLES)
    fresh = [(n, speech(lang, 1000 + n, 25), lang) for n, lang in enumerate([*SYLLABLES] * 30)]
    found = language.identify(spark.createDataFrame(fresh, "doc_id long, text string, row string"), profiles).collect()
    assert sum(r.row.row == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 < r.score <= 1 for r in found)


def test_texts_without_letters(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "12 !? 3"), (4, "river stone"), (5, "漢字")])
    profiles = language.learn_profiles(docs)
    found = {r.row.doc_id: r.lang_pred for r in language.identify(docs, profiles).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5}
    nothing = language.learn_profiles(docs.withColumn("lang", F.lit(None).cast("string")))
    assert nothing == {} and {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.keep_identified(docs.limit(0)).count() == 0


def test_documents_without_language_labels_are_kept(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "12 !? 3\n"), (4, "river stone"), (5, "漢字"), (6, "7\n8 é")], lang=None)
    kept = corpus_pipeline.tell_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6}


@pytest.mark.parametrize("part", [1, 2, 3, 17, 512, 1 << 20])
def test_long_texts_are_counted_whole(monkeypatch, part):
    letter = language.letters()
    monkeypatch.setattr(language, "PART", part)
    for text in (prose(3, 300) + " É漢  x", "a", " a b", "ab  ", " 12 !", "", "ΑΣ ΑΣ"):
        words = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        plain = Counter(words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
        plain = {sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g)): n for g, n in plain.items() if g != " "}
        assert dict(zip(*(x.tolist() for x in language.count_grams(text, letter)), strict=True)) == plain


def plain_overlap(text, items):
    """Words, hit words and items found, by comparing every window."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        width = min(10, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                found.add("" if name is None else str(name))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items():
    return [(1, prose(1)), (2, prose(2, 40)), (3, "one"), (4, "One, TWO"), (5, None), (6, "..."), (7, prose(2, 40)), (None, prose(4, 12)), (20, " ".join(["na"] * 12)), (10, "çødé 漢字")]


def plain_match(text, item):
    """The longest run of words that an item shares with a text, its starts in both, by comparing every pair of places."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    a, b, best = words_of(item), words_of(text), (0, 0, 0)
    for i in range(len(a)):
        for j in range(len(b)):
            n = 0
            while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
                n += 1
            best = min(best, (-n, j, i))
    return best[2], best[1], -best[0]


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 300])
def test_overlap_matches_brute_force(spark, items, block_bytes):
    rows = [(n, t) for n, (_, t) in enumerate(odd_texts())]
    rows += [(100, f"{prose(50)} {prose(1)[100:400]} {prose(51)}"), (101, prose(2, 40).upper().replace(" ", " -- ")), (102, " ".join(prose(1).split()[:9]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(table(spark, rows), benchmark, block_bytes=block_bytes).collect()
    named = dict(items)
    for r in found:
        want = plain_overlap(r.row.text, items)
        assert (r.n_words, r.n_hit, r["items"]) == want
        assert r.items_sha256 == hashlib.sha256(",".join(want[2]).encode()).hexdigest()
        assert sum(r.spans[1::2]) - sum(r.spans[::2]) == r.n_hit
        assert {m["item"] for m in r.matches} == set(want[2])
        for m in r.matches if len(r.row.text or "") < 5000 else []:
            assert tuple(m)[1:] == plain_match(r.row.text, named[int(m["item"]) if m["item"] else None])
    clean = decontaminate.remove_contaminated(table(spark, rows), benchmark)
    assert clean.columns == table(spark, rows).columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r.row.doc_id for r in found if not r.n_hit)


def test_empty_tables_have_no_overlap(spark, items):
    docs, benchmark = table(spark, odd_texts()), spark.createDataFrame(items, "item_id long, text string")
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in decontaminate.find_passages(docs, benchmark.limit(0)).collect()} == {0}


def test_quality_of_unseen_documents(spark):
    """Prose against made-up junk, with labels for few of the documents."""
    pick = random.Random(3)
    junk = lambda n: pick.choice([f"{w.upper()}!! " * 40 for w in WORDS]) + prose(n, 10).replace(" ", " ### ")
    rows = [(n, junk(n) if n % 4 == 0 else prose(n, pick.randrange(20, 90)), "en", pick.choice("ab")) for n in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", None, None)], "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({"of": F.lit(1), "good": F.lit(0), "tags": F.lit("x")})  # names the learner uses itself
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(0, 600, 5)] + [(7, None), (None, 1)], "doc_id long, good int")
    views = quality.learn_quality(docs, labels)
    found = {r.row.doc_id: r.score for r in quality.score_quality(docs, views).collect()}
    unseen = [n for n in range(600) if n % 5]
    assert sum((found[n] >= 0.5) == (n % 4 > 0) for n in unseen) >= 0.97 * len(unseen)
    assert found[1000] == found[1001] == 0


@pytest.mark.parametrize("bad", [1, 3, 12])
def test_few_bad_labels_count(spark, bad):
    """Prose against made-up junk, of which few documents are labelled."""
    junk = lambda n: prose(n, 40).upper().replace(" ", "!! ### ")
    rows = [(n, junk(n) if n < 60 else prose(n, 40 + n % 50)) for n in range(1500)]
    labels = spark.createDataFrame([(n, int(n >= 60)) for n in [*range(bad), *range(60, 1200)]], "doc_id long, good int")
    docs = table(spark, rows)
    learnt = quality.learn_quality(docs, labels, learn_from=400)
    found = {r.row.doc_id: r.score for r in quality.score_quality(docs, learnt).collect()}
    assert sum(found[n] < 0.5 for n in range(60)) >= 57
    assert sum(found[n] >= 0.5 for n in range(60, 1500)) >= 1425


def test_views_pick_from_all_documents(spark, monkeypatch):
    """The surest documents of each kind, wherever they are, but none that the pupil knows."""
    monkeypatch.setattr(quality, "TEACH", 5)
    texts = [prose(n, 10 + n % 50) if n % 9 else prose(n, 12).upper() + "!" * (n % 40) for n in range(400)]
    docs = spark.createDataFrame([(n, t, ["a", None]) for n, t in enumerate(texts)], "place long, text string, tags array<string>").repartition(7)
    features = quality._features([t.encode() for t in texts], [["a", None]] * len(texts))
    weights = [quality.fit(x, np.array([float(t != t.upper()) for t in texts])) for x in features]
    known = [{9, 18}, {0, 1, 2}]
    wanted = set()
    for pupil in (0, 1):
        p = quality.chance(quality.logits(features[1 - pupil], weights[1 - pupil]))
        for good in (0, 1):
            sure = [(abs(p[n] - 0.5), n) for n in range(len(texts)) if max(p[n], 1 - p[n]) >= quality.SURE and (p[n] > 0.5) == good and n not in known[pupil]]
            wanted |= {(pupil, good, n) for _, n in sorted(sure, reverse=True)[:5]}
    found = quality.most_sure(docs, weights, known).collect()
    assert len(wanted) == 20 and {(r.pupil, r.good, r.place) for r in found} == wanted


def test_quality_without_labels(spark):
    docs = table(spark, odd_texts())
    views = quality.learn_quality(docs, spark.createDataFrame([(5, 1), (6, 1)], "doc_id long, good int"))
    assert views is None
    found = quality.score_quality(docs, views).collect()
    assert len(found) == len(odd_texts()) and {r.score for r in found if r.row.text} == {1.0}
    assert quality.score_quality(docs.limit(0), views).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]


def test_urls_and_rules(spark):
    """Made-up addresses with their host, path and rule."""
    cases = {
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/"), "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "x://org": ("org", "", None), "x://org/": ("org", "/", "org/"), "x://notexample.org/es/": ("notexample.org", "/es/", "org/"), "x://b.com?u=http://org/": ("b.com", "", None),
        "x://c.org#/es/": ("c.org", "", None), "no address": ("", "", None), None: ("", "", None), "": ("", "", None), "a://b\n.org/p\nq": ("b\n.org", "/p\nq", "org/"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("verdict", F.lit("x"))
    outcomes = spark.createDataFrame([], "page_id long, good int")
    found = hosts.judge_urls(pages, outcomes, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == list(cases.values())
    assert [r.verdict for r in found if r.rule is None] == ["allow"] * sum(v[2] is None for v in cases.values())
    assert hosts.judge_urls(pages.limit(0), outcomes, RULES).count() == 0


def test_reputation_shrinks_to_what_stands_above(spark):
    """Many bad pages block a host; one bad page does not, unless its whole domain is bad."""
    good = defaultdict(list, {"bad.site.com": [0] * 60, "fine.shop.net": [1] * 60, "new.shop.net": [0], "x.spam.co.uk": [0] * 40, "y.spam.co.uk": [0] * 40, "z.spam.co.uk": [0], "w.news.co.uk": [1] * 90})
    urls = [(f"http://{host}/{i}", value) for host, values in good.items() for i, value in enumerate(values)] + [("http://unknown.spam.co.uk/", None), ("http://unknown.shop.net/", None)]
    pages = spark.createDataFrame([(n, u) for n, (u, _) in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([(n, v) for n, (_, v) in enumerate(urls)], "page_id long, good int")
    found = {r.host: r.verdict for r in hosts.judge_urls(pages, outcomes, []).collect()}
    blocked = {h for h, v in found.items() if v == "block"}
    assert blocked == {"bad.site.com", "x.spam.co.uk", "y.spam.co.uk", "z.spam.co.uk", "unknown.spam.co.uk"}


def test_registered_domains(spark):
    """By the runtime's own list, which has rules for one label, several, any label, and exceptions."""
    known = {
        "a.b.example.com": ("com", "example.com"), "x.y.gov.au": ("gov.au", "y.gov.au"), "shop.ne.jp": ("ne.jp", "shop.ne.jp"), "co.uk": ("co.uk", "co.uk"), "a.b.c.ck": ("c.ck", "b.c.ck"),
        "x.www.ck": ("ck", "www.ck"), "a.nosuchsuffix": ("nosuchsuffix", "a.nosuchsuffix"), "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    found = hosts.with_levels(spark.createDataFrame([(h,) for h in known], "host string"), hosts.public_suffixes(spark))
    assert {r.host: (r.suffix, r.domain) for r in found.collect()} == known


def plain_posteriors(pages: list[tuple[str, int]]) -> dict[tuple[str, str], tuple[float, float]]:
    """Mean and strength of every level's posterior, for hosts of one-label suffixes."""
    above, out = {"": sum(g for _, g in pages) / len(pages)}, {}
    for depth, level in enumerate(hosts.LEVELS, 1):
        counts = defaultdict(list)
        for host, good in pages:
            name = ".".join(host.split(".")[-depth:]) if depth < 3 else host
            counts[name, ".".join(host.split(".")[-depth + 1 :]) if depth > 1 else ""].append(good)
        rows = [(name, sum(g), len(g), above[up]) for (name, up), g in counts.items()]
        many = [(g, n, p) for _, g, n, p in rows if n > 1]
        spread, chance, room = (sum(f(g, n, p) for g, n, p in many) for f in (lambda g, n, p: n * (g / n - p) ** 2, lambda g, n, p: p * (1 - p), lambda g, n, p: p * (1 - p) * (n - 1)))
        between = (spread - chance) / room
        strength = min(1000.0, max(2.0, 1 / between - 1)) if between > 0 else 1000.0
        above = {name: (g + p * strength) / (n + strength) for name, g, n, p in rows}
        out |= {(level, name): (above[name], n + strength) for name, _, n, _ in rows}
    return out


def test_posteriors(spark):
    pick = random.Random(4)
    pages = [(f"{h}.{d}.{s}", int(pick.random() < (ord(h) + ord(d[0])) % 10 / 10)) for s in ("com", "net") for d in ("ab", "cd", "ef") for h in "xyz" for _ in range(pick.randrange(1, 40))]
    found, overall = hosts.reputations(spark.createDataFrame(pages, "host string, good int"), ["com", "net"])
    assert overall == pytest.approx(sum(g for _, g in pages) / len(pages))
    assert {(r.level, r.name): (r["mean"], r.strength) for r in found.collect()} == {k: pytest.approx(v) for k, v in plain_posteriors(pages).items()}
