"""Comparison of two releases of a panel whose rows may repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import is_finite


def revised_values(old: DataFrame, new: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Every value that changed, appeared or vanished: keys, ``measure, change, old_value, new_value``.

    For each key and measure a release has a set of finite values.  Values of both
    releases are no revision.  The others are paired in ascending order as
    ``changed``; what is left over has ``appeared`` or ``vanished``.  Rows with a
    null key are left out.
    """
    def values(rows: DataFrame, later: bool) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
        long = rows.dropna(subset=list(keys)).select(*keys, cells.alias("cell")).select(*keys, "cell.*")
        return long.where(is_finite("value")).withColumn("later", F.lit(later))

    cell = [*keys, "measure"]
    both = values(old, False).unionByName(values(new, True))
    single = both.groupBy(*cell, "value").agg(F.min("later").alias("later"), F.max("later").alias("_last")).where("later = _last")
    place = F.row_number().over(Window.partitionBy(*cell, "later").orderBy("value"))
    side = lambda later: F.max(F.when(F.col("later") == later, F.col("value")))
    pairs = single.withColumn("_place", place).groupBy(*cell, "_place").agg(
        side(False).alias("old_value"), side(True).alias("new_value")
    )
    change = F.when(F.col("new_value").isNull(), "vanished").when(F.col("old_value").isNull(), "appeared").otherwise("changed")
    return pairs.select(*cell, change.alias("change"), "old_value", "new_value")
