"""Forward fill of a long series: within an entity, or down the whole sorted table.

``forward_fill`` fills a null from the same entity's nearest earlier value; it
is a window partitioned by the entity, so every task holds only whole
entities.

``forward_fill_global`` reproduces a fill down one sorted table, crossing
entity boundaries.  A plain unpartitioned window would pull the table into one
task; instead the rows are range-partitioned on the sort order, each range is
filled on its own, the last known value of every range (one row per range) is
carried forward across ranges, and the ranges' leading gaps take the carried
value.  The range-partitioned rows are written to the shared checkpoint
folder, which also cuts the lineage for the second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .ordering import _default_partitions


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def forward_fill(df: DataFrame, value_col: str, entity_cols: Sequence[str] | str, order: Sequence[Column | str]) -> DataFrame:
    """A null ``value_col`` takes the nearest preceding non-null value of the same entity."""
    entity = [entity_cols] if isinstance(entity_cols, str) else list(entity_cols)
    w = Window.partitionBy(*entity).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(value_col, F.last(value_col, ignorenulls=True).over(w))


def forward_fill_global(
    df: DataFrame, value_col: str, order: Sequence[Column | str], partitions: int | None = None
) -> DataFrame:
    """A null ``value_col`` takes the nearest preceding non-null value in ``order`` over all rows."""
    parts = partitions or _default_partitions(df)
    keys = _order(order)
    # Spark samples range boundaries afresh for every exchange, so the ranged rows
    # are written once; both readers below then see the same ranges.
    ranged = saved(df.repartitionByRange(parts, *keys).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_range").orderBy(*keys)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(upto)).withColumn(
        "_pos", F.row_number().over(within)
    )
    # Last known value of each range (one row per range); only a range's leading
    # rows can still be null, so it is the value at the range's last row.
    tail = local.where(F.col("_local").isNotNull()).groupBy("_range").agg(F.max_by("_local", "_pos").alias("_tail"))
    ranges = df.sparkSession.range(parts).select(F.col("id").cast("int").alias("_range"))
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = ranges.join(tail, "_range", "left").select(
        "_range", F.last("_tail", ignorenulls=True).over(prior).alias("_carry")
    )
    out = local.join(F.broadcast(carry), "_range", "left")
    return out.withColumn(value_col, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_range", "_local", "_pos", "_carry"
    )
