"""A uniform shuffle into shards of exact size.

How many rows each input partition sends to each shard is drawn from the
multivariate hypergeometric distribution: the counts that a shuffle of all rows
would produce.  A row then only has to know its place in its partition.  A
seeded permutation of those places picks the rows for each shard, and a
permutation of the shard's slots mixes what arrives.  Both are computed place by
place, without sorting.
"""

from __future__ import annotations

from typing import Iterator, Tuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved, ship_package

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def permuted(places: np.ndarray, size: int, seed: tuple[int, ...]) -> np.ndarray:
    """Images of ``places`` under a seeded permutation of 0 to ``size`` - 1.

    A Feistel network permutes the next power of four; images beyond ``size``
    are permuted again until they fall inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(seed).integers(0, 2**63, 6).astype(np.uint64)
    x = places.astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        left, right = x[todo] >> half, x[todo] & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right + key) & mask)
        x[todo] = (left << half) | right
        todo = todo[x[todo] >= size]
    return x.astype(np.int64)


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good`` and ``bad`` ones are good, for totals of any size.

    The chances follow from each other by their ratios.  Those further from the
    likeliest count than nine standard deviations and 50 are below what a double
    can add to the sum.
    """
    share = good / (good + bad)
    likeliest, reach = (n + 1) * (good + 1) // (good + bad + 2), int(9 * (n * share * (1 - share)) ** 0.5) + 50
    k = np.arange(max(0, n - bad, likeliest - reach), min(n, good, likeliest + reach) + 1)
    ratios = np.log(good - k[:-1]) + np.log(n - k[:-1]) - np.log(k[1:]) - np.log(bad - n + k[1:])
    chances = np.concatenate([[0.0], np.cumsum(ratios)])
    below = np.cumsum(np.exp(chances - chances.max()))
    return int(k[np.searchsorted(below, rng.random() * below[-1], "right")])


def _drawn(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """Rows that a partition of ``n`` rows sends to each shard, given the shards' free room."""
    out, left = np.zeros(len(room), np.int64), int(room.sum())
    for i, good in enumerate(room.tolist()):
        bad = left - good
        if n:  # numpy's own sampler is faster, but ends at a thousand million rows
            out[i] = rng.hypergeometric(good, bad, n) if left < 10**9 else _hypergeometric(rng, good, bad, n)
        n, left = n - int(out[i]), bad
    return out


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each partition to each shard; shard sizes differ by one at most."""
    total = sum(counts)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix, rng = np.zeros((len(counts), shards), np.int64), np.random.default_rng(seed)
    for p, n in enumerate(counts):
        matrix[p] = _drawn(rng, room, n)
        room -= matrix[p]
    return matrix


def shuffled_into_shards(docs: DataFrame, shards: int = 40, seed: int = 17, rows_per_file: int = 1000) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and ``slot``, sent to where their shard is written.

    Shard sizes differ by one at most, and the slots of a shard run from 0
    without gaps.  Existing columns named shard or slot are replaced.  Repeated
    rows are placed one by one, nulls are carried along.  The matrix on the
    driver has one row per input partition.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.drop("shard", "slot")
    rows = saved(own.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "unshuffled")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    before = np.cumsum(matrix, axis=0) - matrix
    full = matrix.sum(axis=0)
    number = {r.part: i for i, r in enumerate(sizes)}

    @F.pandas_udf("struct<shard:int,slot:long>")
    def target(batches: Iterator[Tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for parts, places in batches:
            shard, slot = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
            for part_id, at in parts.groupby(parts).indices.items():
                p = number[part_id]
                rank = permuted(places.to_numpy()[at], int(matrix[p].sum()), (seed, 0, p))
                ends = np.cumsum(matrix[p])
                shard[at] = np.searchsorted(ends, rank, "right")
                slot[at] = before[p][shard[at]] + rank - (ends - matrix[p])[shard[at]]
            for s in np.unique(shard):
                at = np.flatnonzero(shard == s)
                slot[at] = permuted(slot[at], int(full[s]), (seed, 1, int(s)))
            yield pd.DataFrame({"shard": shard, "slot": slot})

    placed = rows.withColumn("to", target(part, place)).select("row.*", "to.shard", "to.slot")
    return placed.repartition("shard", F.floor(F.col("slot") / rows_per_file))
