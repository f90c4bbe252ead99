"""Sets of hashed word shingles of many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _table(base, 1 << max(n - 1, 1 << 20).bit_length())[:n]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry for the end).

    A word's hash is a polynomial in its bytes modulo 2**64, taken from running
    sums over the buffer, so that no word is handled on its own.
    """
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    words = (sums[end] - sums[begin]) * _powers(_INVERSE, len(data) + 1)[begin]
    return mixed(words + (end - begin).astype(np.uint64)), np.searchsorted(begin, offsets)


def shingle_chunks(texts: pa.Array, size: int, chunk_bytes: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sets of hashed ``size``-word shingles of consecutive texts, laid end to end, and their bounds.

    A-Z count as a-z; words lie between ASCII white space.  A text with fewer
    words is one shingle, one without words an empty set.  A null text is empty.
    The hashes of a set are sorted and distinct.  A chunk holds about
    ``chunk_bytes`` of text, or one longer text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, "right")) - 1)
        part = offsets[lo : hi + 1] - offsets[lo]
        if part[-1]:
            yield _sets(*_words(data[offsets[lo] : offsets[hi]], part), size)
        else:
            yield np.zeros(0, np.uint64), np.zeros(hi - lo + 1, np.int64)
        lo = hi


def _sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    joined = np.zeros(len(words), np.uint64)
    inner = max(len(words) - size + 1, 0)
    rolled = words[:inner]
    for i in range(1, size):
        rolled = mixed(rolled * _B + words[i : i + inner])
    joined[:inner] = rolled
    keep = np.ones(len(words), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            joined[a : b - size + 1].sort()
            keep[b - size + 1 : b] = False
        elif b > a:
            short = np.array([b - a], np.uint64)
            for word in words[a:b]:
                short = mixed(short * _A + word)
            joined[a] = short[0]
            keep[a + 1 : b] = False
    first = np.zeros(len(words) + 1, bool)
    first[bounds] = True
    keep[1:] &= (joined[1:] != joined[:-1]) | first[1:-1]
    return joined[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The set of each text, see ``shingle_chunks``."""
    for found, bounds in shingle_chunks(texts, size):
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield found[a:b]
