"""Token files: exact round trips, and whole texts as the tokenizer encodes them."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pinglake.llm import huffman, tokens
from tests.llm.corpus import odd_texts, table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("symbols, size", [(1, 5), (2, 1), (300, 4000), (3000, 100_000), (7, 128), (7, 129)])
def test_blocks_round_trip(symbols, size):
    pick = np.random.default_rng(symbols)
    ids = np.minimum(pick.zipf(1.3, size) - 1, symbols - 1).astype(np.uint32) * 3
    distinct, counts = np.unique(ids, return_counts=True)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.LONGEST and (2.0**-lengths).sum() <= 1
    code = huffman.canonical_code(distinct, lengths)
    bits, marks = huffman.encode(ids, code)
    assert len(marks) == 2 * ((size - 1) // huffman.STEP)
    assert (huffman.decode(bits, marks, size, code) == ids).all()


def test_lengths_are_the_best_under_the_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])  # unlimited codes would need seven bits
    assert (huffman.code_lengths(counts, 16) * counts).sum() == 132
    limited = huffman.code_lengths(counts, 4)
    assert limited.max() == 4 and (2.0**-limited).sum() == 1 and (limited * counts).sum() == 135
    with pytest.raises(ValueError):
        huffman.code_lengths(np.ones(9), 3)


def test_word_by_word_equals_whole_texts(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = [t or "" for _, t in odd_texts()] + [
        "It's fine, isn't it? DON'T!", "a.b,c;d:e!f?g", "x<|endoftext|>. y <|ENDOFTEXT|>, Z", "É. é, é. ×. ÷, ß!", "3.14, 1,000.50!!", "...a... ,b", "a b c\x1cd\x85e.", "İ. İ, Σ. ΟΔΟΣ, ", "́.a",
    ]
    whole = Tokenizer.from_str(definition)
    ids, counts = tokens.WordTokenizer(definition).encode(pa.array(texts))
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_files_round_trip(spark, scratch, tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_IDS", 2000)  # several blocks per file, and documents larger than a block
    rows = odd_texts()
    tokens.write_tokens(table(spark, rows), f"{scratch}/tokens", tokenizer_file, 1)
    found = tokens.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    whole = Tokenizer.from_file(tokenizer_file)
    want = sorted((-1 if i is None else i, [*whole.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, list(r.ids)) for r in found) == want


def test_empty_table(spark, scratch, tokenizer_file):
    tokens.write_tokens(table(spark, odd_texts()).limit(0), f"{scratch}/tokens", tokenizer_file, 1)
    assert tokens.read_tokens(spark, f"{scratch}/tokens").count() == 0
