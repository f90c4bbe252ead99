"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte whether it lies in one of the ``ranges``, ends included."""
    inside = np.zeros(256, bool)
    for low, high in ranges:
        inside[low : high + 1] = True
    return inside


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins, with one more entry for the end; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z as a-z, and the place of each word's first byte.

    A word is a longest run of bytes in ``letters`` inside one text.
    """
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin = np.flatnonzero(begins)
    sizes = np.concatenate([[0], np.flatnonzero(ends) + 1 - begin]).astype(np.int64)
    spelled = _LOWER[data[inside]]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(begin), [None, pa.py_buffer(np.cumsum(sizes)), pa.py_buffer(spelled)]
    )
    return words, begin


def chunks(column: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive rows with about ``chunk_bytes`` of text, or one row with more."""
    sizes = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + chunk_bytes, "right")) - 1)
        yield lo, hi
        lo = hi
