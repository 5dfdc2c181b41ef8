"""Canonical, length-limited Huffman codes over token ids, with vectorised coding of blocks.

A block is coded on its own.  Besides its bits it keeps the bit offset of every
``STEP``-th id, so decoding can begin at any of them; a whole block is decoded from all
of them at once, through a table indexed by the next ``longest`` bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 128
LONGEST = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes longer than {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, coins, is_leaf = [], leaves, np.ones(n, bool)
    for _ in range(longest):
        levels.append(is_leaf)
        packages = coins[: len(coins) // 2 * 2].reshape(-1, 2).sum(axis=1)
        coins = np.concatenate([leaves, packages])
        sort = np.argsort(coins, kind="stable")
        coins, is_leaf = coins[sort], sort < n
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


@dataclass
class Code:
    """A canonical code: by id, the length and the bits; by the next bits, the id and its length."""

    length: np.ndarray
    bits: np.ndarray
    next_id: np.ndarray
    next_length: np.ndarray
    longest: int


def canonical_code(ids: np.ndarray, lengths: np.ndarray) -> Code:
    """The code fixed by its lengths alone: shorter codes first, equal lengths by id."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
    longest = int(lengths.max(initial=1))
    room = 1 << (longest - lengths)  # entries of the decoding table that a code fills
    starts = np.cumsum(room) - room
    length, bits = np.zeros(int(ids.max(initial=0)) + 1, np.int64), np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
    length[ids], bits[ids] = lengths, (starts >> (longest - lengths)).astype(np.uint64)
    next_id, next_length = np.zeros(1 << longest, np.uint32), np.ones(1 << longest, np.int64)
    used = int(room.sum())
    next_id[:used], next_length[:used] = np.repeat(ids, room), np.repeat(lengths, room)
    return Code(length, bits, next_id, next_length, longest)


def encode(ids: np.ndarray, code: Code) -> tuple[bytes, bytes]:
    """The coded bits, and the checkpoints: bits between every ``STEP``-th id, as 16-bit numbers."""
    length = code.length[ids]
    ends = np.cumsum(length)
    starts = ends - length
    word, spare = starts >> 5, (64 - (starts & 31) - length).astype(np.uint64)
    placed = code.bits[ids] << spare  # across two 32-bit words
    size = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
    # Codes never overlap, so sums of their parts stay below 2**32 and are exact.
    words = np.bincount(word, (placed >> np.uint64(32)).astype(float), size) + np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(float), size)
    return words.astype(">u4").tobytes(), np.diff(starts[::STEP]).astype("<u2").tobytes()


def decode(bits: bytes, marks: bytes, count: int, code: Code) -> np.ndarray:
    """The ``count`` ids of a block."""
    if not count:
        return np.empty(0, np.uint32)
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = (words << np.uint64(32)) | np.append(words[1:], np.uint64(0))
    at = np.concatenate([[0], np.cumsum(np.frombuffer(marks, "<u2").astype(np.int64))])
    out = np.empty((STEP, len(at)), np.uint32)
    mask, last = np.uint64((1 << code.longest) - 1), len(pairs) - 1
    for i in range(STEP):
        ahead = (pairs[np.minimum(at >> 5, last)] >> (64 - code.longest - (at & 31)).astype(np.uint64)) & mask
        out[i] = code.next_id[ahead]
        at = at + code.next_length[ahead]
    return out.T.ravel()[:count]
