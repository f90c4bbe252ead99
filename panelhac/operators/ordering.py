"""Dense 0-based positions in a total order, computed without a single-task window.

``row_number()`` over a window sends a whole group (or, without a partition
key, the whole table) to one task.  ``positions`` instead range-partitions
the rows on the order, sorts each partition, counts rows per partition and
group (one small row per pair), turns the counts into offsets and adds each
row's place inside its partition.  Every step is a distributed sort, scan or
aggregate; the only gathered table has one row per partition and group.  The
sorted ranges are written to the shared checkpoint folder so the count
and the numbering read the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def positions(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 0-based place in ``order`` within its group.

    Rows equal on every order key get consecutive positions in an arbitrary
    order among themselves.
    """
    parts = partitions or _default_partitions(df)
    keys = [F.col(g) for g in group_cols] + [F.col(o) if isinstance(o, str) else o for o in order]
    # Spark samples range boundaries afresh for every exchange, so the sorted
    # ranges are written once and both readers below see the same rows.
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_mono", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_mono", 33))
    ranged = saved(ranged, "ranges")
    stats = ranged.groupBy("_part", *group_cols).agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # Read back, the offsets have a known size; few of them are sent to the rows, which then need no shuffle.
    stats = saved(stats.select("_part", *group_cols, "_first", "_offset"), "offsets")
    out = ranged.join(stats, ["_part", *group_cols])
    return out.withColumn(name, F.col("_mono") - F.col("_first") + F.col("_offset")).drop(
        "_mono", "_part", "_first", "_offset"
    )
