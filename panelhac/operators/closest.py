"""The closest pair of points of every group, found among neighbours only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .ordering import positions


def _half_square(a: str, b: str) -> Column:
    """Half the squared distance: the total squared error of the two points."""
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda total, v: total + v) / 2


def closest_pairs(points: DataFrame, group: str, order_cols: Sequence[str], features: Sequence[str], name_col: str) -> DataFrame:
    """Per group, the first merge of its tree: ``left_id, right_id``, the names of both and ``cost``.

    Ids are places in ``order_cols``; of equally close pairs the one with the
    smaller left, then right, id counts.  Repeated points are the closest of all.
    Otherwise points that follow one another along the first feature give a
    distance that the closest pair cannot exceed.  With cells as wide as that,
    the pair lies in the same or in adjoining cells, which hold few points.
    Groups of one point have no row.
    """
    x = F.array(*[F.col(f).cast("double") + 0.0 for f in features])
    rows = points.select(group, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col(name_col).alias("name"), x.alias("x"))
    rows = positions(rows, [f"_o{i}" for i in range(len(order_cols))], [group], name="id").select(group, "id", "name", "x")
    rows = saved(rows, "numbered")
    pair = lambda side: [F.col(c).alias(f"{side}_{c}") for c in ("id", "name", "x")]

    again = rows.groupBy(group, "x").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).where("n > 1")
    first = again.groupBy(group).agg(F.min_by("x", "id").alias("x"), F.min("id").alias("left_id"))
    same = rows.join(first, [group, "x"]).groupBy(group).agg(
        F.min(F.struct("id", "name")).alias("left"), F.min(F.when(F.col("id") > F.col("left_id"), F.struct("id", "name"))).alias("right")
    ).withColumn("cost", F.lit(0.0))

    single = rows.join(first.select(group), group, "left_anti")
    ranked = saved(positions(single, [F.col("x")], [group], name="at"), "ranked")
    after = ranked.select(group, (F.col("at") - 1).alias("at"), F.col("x").alias("next"))
    reach = ranked.join(after, [group, "at"]).groupBy(group).agg(F.min(_half_square("x", "next")).alias("most"))
    reach = reach.select(group, F.col("most") * (1 + 1e-9), F.sqrt(F.col("most") * 2) * (1 + 1e-9)).toDF(group, "most", "width")

    axes = range(min(2, len(features)))
    cell = lambda i: F.floor(F.get("x", F.lit(i)) / F.col("width"))
    placed = single.join(reach, group)
    left = placed.select(group, "most", *pair("left"), *[cell(i).alias(f"c{i}") for i in axes])
    for i in axes:
        left = left.withColumn(f"c{i}", F.explode(F.array(*[F.col(f"c{i}") + step for step in (-1, 0, 1)])))
    right = placed.select(group, *pair("right"), *[cell(i).alias(f"c{i}") for i in axes])
    near = left.join(right, [group, *[f"c{i}" for i in axes]]).where("left_id < right_id")
    near = near.withColumn("cost", _half_square("left_x", "right_x")).where("cost <= most")
    near = saved(near.select(group, "left_id", "left_name", "right_id", "right_name", "cost"), "near")
    least = near.groupBy(group).agg(F.min("cost").alias("least"))
    apart = near.join(least, group).where(F.col("cost") <= F.col("least") * (1 + 1e-12)).groupBy(group).agg(
        F.min(F.struct("left_id", "right_id", "left_name", "right_name")).alias("p"), F.min("cost").alias("cost")
    )
    found = same.select(group, "left.id", "right.id", "left.name", "right.name", "cost").union(
        apart.select(group, "p.left_id", "p.right_id", "p.left_name", "p.right_name", "cost")
    )
    return found.toDF(group, "left_id", "right_id", f"left_{name_col}", f"right_{name_col}", "cost")
