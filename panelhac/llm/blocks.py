"""Comparison of the rows of each bucket in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows that share ``_group``; the rows arrive sorted by it."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("_group").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and keys[lo] != key:
                yield pa.Table.from_batches(held)
                held = []
            key = keys[lo]
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def compare_in_blocks(
    members: DataFrame,
    bucket: str,
    row_id: str,
    compare: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
    block_size: int = 4096,
    weight: Column | None = None,
    settled: str | None = None,
) -> DataFrame:
    """Run ``compare`` over all pairs of rows of each ``bucket``, at most two blocks of rows at a time.

    The rows of a bucket are dealt into blocks of about ``block_size`` rows, or of
    that sum of ``weight``, and every pair of blocks is a group of its own, so that
    a crowded bucket is spread out.  Rows with the same value of ``settled`` need no
    comparison: blocks that hold the commonest value alone do not meet one another,
    and so a bucket with few other rows takes work in proportion to its size.
    ``compare(rows, side)`` gets the rows of one pair of blocks; ``side`` is 0
    for the first block and 1 for the second, and all 0 where a block meets
    itself.  It has to compare the rows of side 0 with those of side 1, or all
    rows with one another if there is one side only.
    """
    size = F.lit(1) if weight is None else weight
    kind = F.lit(None).cast("long") if settled is None else F.col(settled)
    blocks = lambda total: F.ceil(total / F.lit(block_size))
    counted = members.groupBy(bucket, kind.alias("_kind")).agg(F.sum(size).alias("_n")).groupBy(bucket).agg(
        F.sum("_n").alias("_all"), F.max("_n").alias("_most"), F.max_by("_kind", "_n").alias("_common")
    )
    apart = F.col("_common").isNotNull() & (F.col("_all") > block_size)
    counted = counted.select(
        bucket, F.when(apart, F.col("_common")).alias("_common"),
        F.when(apart, blocks(F.col("_most"))).otherwise(0).alias("_first"),
        F.when(apart, blocks(F.col("_all") - F.col("_most"))).otherwise(blocks(F.col("_all"))).alias("_rest"),
    ).where("_rest > 0")
    place, common = F.xxhash64(row_id), F.coalesce(kind == F.col("_common"), F.lit(False))
    dealt = (
        members.join(counted, bucket)
        .withColumn("_from", F.when(common, F.col("_first")).otherwise(0))
        .withColumn("_block", F.when(common, F.pmod(place, F.greatest("_first", F.lit(1))))
                    .otherwise(F.col("_first") + F.pmod(place, F.col("_rest"))))
        .withColumn("_other", F.explode(F.sequence("_from", F.col("_first") + F.col("_rest") - 1)))
        .withColumn("_side", (F.col("_block") > F.col("_other")).cast("int"))
        .withColumn("_group", F.xxhash64(bucket, F.least("_block", "_other"), F.greatest("_block", "_other")))
        .drop("_common", "_first", "_rest", "_from", "_block", "_other")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            if rows.num_rows > 1:
                yield from compare(rows, rows.column("_side").to_numpy())

    return dealt.repartition("_group").sortWithinPartitions("_group").mapInArrow(run, schema)
