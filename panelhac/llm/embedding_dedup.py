"""Near-duplicate vectors by randomly rotated binary codes with stored correction factors.

A rotated vector is kept as the signs of its coordinates plus one number: its
cosine to that sign vector.  The cosine of another vector to the sign vector,
divided by this factor, estimates the cosine of the two without bias, and the
triangle inequality bounds it for certain.  Only pairs whose upper bound
reaches the threshold are computed from the vectors themselves.

Pairs are looked for where signs agree: every vector enters one bucket in each
of several tables, by 16 signs of random projections.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved, ship_package
from .blocks import compare_in_blocks
from .components import components

BITS = 16


def tables_needed(cosine: float, missed: float = 1e-6) -> int:
    """Tables in which a pair at ``cosine`` shares no bucket with probability ``missed`` at most."""
    together = (1 - math.acos(cosine) / math.pi) ** BITS
    return math.ceil(math.log(missed) / math.log1p(-together))


def _units(vectors: pa.Array) -> np.ndarray:
    values = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def rotation(dims: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng((seed, dims)).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _coded(rows: DataFrame, tables: int, seed: int) -> DataFrame:
    """Add ``code`` (packed signs), ``factor`` and ``buckets`` to vectors of equal length in each Arrow batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(BITS, dtype=np.int64)
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                units = _units(part.column(2))
                turned = units @ rotation(int(dims), seed)
                planes = np.random.default_rng((seed, 1, dims)).standard_normal((dims, tables * BITS))
                buckets = ((units @ planes > 0).reshape(len(units), tables, BITS) * powers).sum(axis=2)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), part.column(3),
                     pa.array([x.tobytes() for x in np.packbits(turned > 0, axis=1)], pa.binary()),
                     pa.array(np.abs(turned).sum(axis=1) / math.sqrt(dims)),
                     pa.array(list(buckets.astype(np.int32)), pa.list_(pa.int32()))],
                    ["vec_id", "label", "vector", "copies", "code", "factor", "buckets"],
                )

    label = dict(rows.dtypes)["label"]
    return rows.select("vec_id", "label", "vector", "copies").mapInArrow(
        run, f"vec_id long, label {label}, vector array<double>, copies long, code binary, factor double, buckets array<int>"
    )


def _linked(threshold: float, seed: int):
    """Links of a block: copies linked to each vector, and enough pairs to join what is linked."""
    angle = math.acos(threshold)

    def compare(rows: pa.Table, side: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies, factor = (rows.column(c).to_numpy() for c in ("vec_id", "copies", "factor"))
        table = rows.column("table").to_numpy()[0]
        units = _units(rows.column("vector").combine_chunks())
        dims = units.shape[1]
        turned = (units @ rotation(dims, seed)).astype(np.float32)
        codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = (np.unpackbits(codes, axis=1)[:, :dims] * np.float32(2) - 1) / np.float32(math.sqrt(dims))
        buckets = np.stack(rows.column("buckets").combine_chunks().to_numpy(zero_copy_only=False))
        both = bool(side.any())
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == both)
        # cos(x, y) is largest when y lies between x and its sign vector.
        least = np.cos(np.minimum(np.arccos(np.clip(factor, -1, 1)) + angle, math.pi)) - 1e-5
        links, parts = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for lo in range(0, len(left), 512):
            xs = left[lo : lo + 512]
            i, j = np.nonzero(signs[xs] @ turned[right].T >= least[xs, None])
            i, j = xs[i], right[j]
            if not both:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), 1 << 16):
                a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
                a, b = a[near], b[near]
                # A pair that shares several buckets counts in the first of them.
                first = (buckets[a] == buckets[b]).argmax(axis=1) == table
                a, b = a[first], b[first]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                while len(a):
                    low, high = np.sort([parts[a], parts[b]], axis=0)
                    apart = low != high
                    a, b = a[apart], b[apart]
                    np.minimum.at(parts, high[apart], low[apart])
                    while (parts[parts] != parts).any():
                        parts = parts[parts]
        some = links > 0
        if some.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(ids[parts[some]]), pa.array(links[some])], ["vec_id", "partner", "links"]
            )

    return compare


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    seed: int = 5,
) -> DataFrame:
    """For each vector ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null label and length are linked if their cosine is at
    least ``cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach.  Null and zero vectors
    and those with null or non-finite components are linked with nothing.  Rows
    that repeat an id count as vectors of their own and share its component.
    """
    ship_package(vectors.sparkSession)
    tables = tables_needed(cosine)
    rows = vectors.select(
        vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].alias("label"),
        vectors[vector_col].cast("array<double>").alias("vector"),
    )
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    rows = rows.withColumn("key", F.when(sound & F.col("vec_id").isNotNull(), F.xxhash64("label", "vector")))
    classes = rows.where("key is not null").groupBy("key", "label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    coded = saved(_coded(classes, tables, seed), "codes")
    bucket = F.xxhash64("label", F.size("vector"), "table", "value")
    spread = coded.select("vec_id", "label", "vector", F.posexplode("buckets").alias("table", "value"))
    spread = spread.select("vec_id", "table", bucket.alias("bucket"))
    crowded = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = spread.join(crowded, "bucket").join(coded, "vec_id")
    found = saved(
        compare_in_blocks(members, "bucket", "vec_id", _linked(cosine, seed), "vec_id long, partner long, links long"), "links"
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    joined = components(found, "vec_id", "partner").withColumnRenamed("id", "vec_id")
    named = coded.select(F.xxhash64("label", "vector").alias("key"), "label", "vector", "vec_id", "copies")
    named = named.join(counts, "vec_id", "left").join(joined, "vec_id", "left").select(
        "key", "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return rows.join(named, ["key", "label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
