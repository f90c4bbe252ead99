"""Sorting the places of a text by the words that follow them."""

from __future__ import annotations

import math

import numpy as np


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``words``, sorted by the next ``depth`` words."""
    rank, reach, n = words - words.min() + 1, 1, len(words)
    while True:
        size = int(rank.max()) + 1
        # As many ranks as fit into 62 bits make one sort key.
        fits = min(max(2, int(62 / math.log2(size))), -(-depth // reach))
        key = rank.copy()
        for ahead in range(reach, fits * reach, reach):
            key *= size
            key[: max(n - ahead, 0)] += rank[ahead:]
        reach *= fits
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        if reach >= depth or steps.all():
            return order
        rank[order] = np.cumsum(np.concatenate([[1], steps]))
