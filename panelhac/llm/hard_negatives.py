"""Hard negatives: rows of other labels that score a little below an anchor's positives.

Each positive of an anchor allows the scores of a window that ends somewhat below
the positive's own.  The upper limits of an anchor's windows cut all scores into
disjoint slots.  Every task keeps the best rows of each slot, and so does the
merge of the tasks.  The best of a window are then among the rows kept for its
slot and all lower ones, so that overlapping windows are answered from one search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved, ship_package

#: Scores summed in double precision are exact below this.
_EXACT = 2.0**53
FOUND = "anchor_id long, slot int, row_id long, score long"


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of whole numbers, exact if they fit into 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(scores: np.ndarray, allowed: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``keep`` highest allowed scores of each row; of equal scores the first ones."""
    least = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, least)
    if keep < masked.shape[1]:
        edge = np.partition(masked, -keep, axis=1)[:, -keep]
        allowed = allowed & (masked >= edge[:, None])
    row, col = np.nonzero(allowed)
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < keep
    return row[first], col[first]


def _search(anchors: DataFrame, rows: DataFrame, same: bool, keep: int, anchor_block: int, row_block: int) -> DataFrame:
    """For each anchor and slot, the ``keep`` best rows of the same label, or of other labels.

    ``anchors`` has ``row_id, label, vector, limits``; slot ``i`` holds the scores up
    to ``limits[i]`` and above ``limits[i + 1]``.  Each block of anchors meets
    each block of rows in a group of its own.
    """
    anchor_blocks = max(1, -(-anchors.count() // anchor_block))
    row_blocks = max(1, -(-rows.count() // row_block))
    block = lambda n: F.pmod(F.xxhash64("row_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Anchors are rows too; new names keep Spark from mixing up the columns of the two sides.
    left = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), block(anchor_blocks).alias("a"))
    left = left.withColumn("r", every(row_blocks))
    right = rows.withColumn("r", block(row_blocks)).withColumn("a", every(anchor_blocks))

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_id")
        ids, labels = (rows.column(c).to_numpy() for c in ("row_id", "label"))
        sizes = rows.column("vector").combine_chunks().value_lengths().to_numpy()
        found = []
        lengths = anchors.column("vector").combine_chunks().value_lengths().to_numpy()
        for dims in np.unique(lengths):
            of = np.flatnonzero(sizes == dims)
            if not len(of):
                continue
            values = rows.column("vector").take(of).combine_chunks().flatten().to_numpy().reshape(len(of), dims)
            at = np.flatnonzero(lengths == dims)
            for lo in range(0, len(at), 256):
                part = anchors.take(at[lo : lo + 256])
                own, own_labels = (part.column(c).to_numpy() for c in ("row_id", "label"))
                scores = _scores(part.column("vector").combine_chunks().flatten().to_numpy().reshape(len(own), dims), values)
                limits = part.column("limits").to_pylist()
                fits = (own_labels[:, None] == labels[of]) == same
                fits &= own[:, None] != ids[of]
                for slot in range(max(map(len, limits))):
                    bound = lambda i, none: np.array([x[i] if i < len(x) else none for x in limits])[:, None]
                    below = bound(slot, np.iinfo(np.int64).min)
                    above = bound(slot + 1, np.iinfo(np.int64).min)
                    r, c = _best(scores, fits & (scores <= below) & (scores > above), keep)
                    found.append((own[r], np.full(len(r), slot, np.int32), ids[of][c], scores[r, c]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], [], []]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor_id", "slot", "row_id", "score"])

    found = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(compare, FOUND)
    return _first(found, ["anchor_id", "slot"], keep).drop("rank")


def _first(rows: DataFrame, group: list[str], keep: int) -> DataFrame:
    """The ``keep`` best rows of each group, with their ``rank`` from 1."""
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "row_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: int = 256,
    anchor_block: int = 4096, row_block: int = 65536,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within the positive's window.

    ``is_anchor`` is a condition on ``row_id``.  A row's score is its inner product
    with the anchor, every component ``x`` taken as ``floor(scale * x)``; it has to
    fit into 64 bits.  Positives are the ``positives`` best other rows of the
    anchor's label.  Negatives score from ``low`` to ``high`` percent of the
    positive, and the best ``negatives`` are returned, ``rank`` from 1.  Of equal
    scores the smaller id comes first.

    Rows without an id, a label or a vector, and those with null or non-finite
    components, take no part.  Vectors of different lengths have no score.  Rows
    that repeat an anchor's id are not among its positives and negatives.
    """
    ship_package(vectors.sparkSession)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        vectors[id_col].cast("long").alias("row_id"), vectors[label_col].cast("long").alias("label"),
        vectors[vector_col].cast("array<double>").alias("vector"),
    ).where("row_id is not null and label is not null and vector is not null and size(vector) > 0").where(usable)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    anchors = rows.where(is_anchor).dropDuplicates(["row_id"])
    blocks = anchor_block, row_block
    top = F.array(F.lit(np.iinfo(np.int64).max))
    near = _search(anchors.withColumn("limits", top), rows, True, positives, *blocks)
    # The highest score at most ``high`` percent of the positive's, in whole numbers.
    limit = F.floor(F.col("score").cast("decimal(20,0)") * high / 100).cast("long")
    near = saved(near.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
                             limit.alias("limit")), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("row_id")).agg(F.sort_array(F.collect_set("limit"), False).alias("limits"))
    apart = _search(anchors.join(limits, "row_id"), rows, False, negatives, *blocks)
    windows = near.join(limits.withColumnRenamed("row_id", "anchor_id"), "anchor_id").withColumn(
        "first", F.array_position("limits", F.col("limit")) - 1
    ).drop("limits")
    inside = apart.join(windows, "anchor_id").where(
        (F.col("slot") >= F.col("first"))
        & (F.col("positive_score").cast("decimal(20,0)") * low <= F.col("score").cast("decimal(20,0)") * 100)
    )
    return _first(inside, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
