"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved, ship_package

#: Links that a task joins at a time.
CHUNK = 1 << 20


def spanning_stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links but the smallest of its component, and that smallest one."""
    ids, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    root = np.arange(len(ids))
    a, b = ends[: len(u)], ends[len(u) :]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    below = np.flatnonzero(root != np.arange(len(ids)))
    return ids[below], ids[root[below]]


def _joined(edges: DataFrame, chunk: int) -> DataFrame:
    """Links with the same components, those of each chunk replaced by stars.

    The first pass leaves fewer and fuller files, so that the second joins more at a time.
    """

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        found = spanning_stars(*(table.column(c).to_numpy() for c in ("u", "v")))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                held.append(batch.slice(at, chunk))
                rows += held[-1].num_rows
                if rows >= chunk:
                    yield stars(held)
                    held, rows = [], 0
        if held:
            yield stars(held)

    for _ in range(2):
        edges = saved(edges.mapInArrow(run, "u long, v long"), "links")
    return edges


def _settled(edges: DataFrame) -> bool:
    """Whether the links are stars, each around its smallest node."""
    ends = edges.selectExpr("inline(array(named_struct('id', u, 'n', 1), named_struct('id', v, 'n', 0)))")
    seen = ends.groupBy("id").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    return seen.where("n > 1 or (n = 1 and least = 0)").isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b", chunk: int = CHUNK) -> DataFrame:
    """Smallest reachable id of every linked id: columns ``id`` and ``component_id``.

    Each task first joins the links that it reads, ``chunk`` at a time.  What lies
    in several chunks is brought together by the large-star and small-star steps,
    which hang the neighbours of a node on the smallest of them, until every
    component is one star.  Ids without a link to another id are absent; an empty
    input gives no rows.
    """
    ship_package(links.sparkSession)
    ends = links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
    edges = _joined(saved(ends.where(F.col(a) != F.col(b)), "links"), chunk)
    while not _settled(edges):
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        large = edges.join(low.withColumnRenamed("u", "v"), "v", "left").select("u", F.coalesce("m", "v").alias("v"))
        large = saved(large.distinct(), "links")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _joined(saved(moved.unionByName(low.withColumnRenamed("m", "v")), "links"), chunk)
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
