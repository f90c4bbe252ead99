"""The nearest of many centres for every point, found down a tree of boxes.

A group may have a few clusters or nearly as many as points.  Its centres are
packed into nodes of at most ``FANOUT``, those into nodes again, and so on up to
one root, each with the box that holds all centres below it.  A point first walks
straight down to a centre close by.  No box further away can then hold a nearer
one, so a second walk visits only the few boxes within that distance.  Groups of
up to ``FANOUT`` centres need neither nodes nor a second walk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .ordering import positions

FANOUT = 64


def _tiled(items: DataFrame, group: str, sizes: DataFrame, dims: int, fanout: int) -> DataFrame:
    """Add ``node``: tiles of at most ``fanout`` neighbouring items, as many in each as can be made equal."""
    nodes = F.ceil(F.col("n") / fanout)
    slabs = F.ceil(F.sqrt(nodes))
    cut = sizes.select(group, "n", slabs.alias("slabs"), F.ceil(nodes / slabs).alias("tiles"))
    rows = positions(items, [F.col("lo")[0], F.col("id")], [group], name="at").join(cut, group)
    rows = rows.withColumn("slab", F.expr("at * slabs div n")).drop("at", "n", "slabs")
    rows = positions(rows, [F.col("lo")[min(1, dims - 1)], F.col("id")], [group, "slab"], name="at")
    heights = rows.groupBy(group, "slab").agg(F.count("*").alias("height"))
    return rows.join(heights, [group, "slab"]).withColumn("node", F.expr("slab * tiles + at * tiles div height"))


def _levels(centres: DataFrame, group: str, dims: int, fanout: int) -> list[DataFrame]:
    """The tree from its leaves up: ``group``, ``node`` and ``children``, at most ``fanout`` each; the last level holds the roots."""
    items = centres.select(group, F.col("label").cast("long").alias("id"), F.col("mean").alias("lo"), F.col("mean").alias("hi"), "spread")
    levels = []
    while True:
        sizes = items.groupBy(group).agg(F.count("*").alias("n"))
        top = (sizes.agg(F.max("n")).first()[0] or 0) <= fanout
        tiled = items.withColumn("node", F.lit(0).cast("long")) if top else _tiled(items, group, sizes, dims, fanout)
        edge = lambda pick, side: F.array(*[pick(F.col(side)[i]) for i in range(dims)]).alias(side)
        nodes = tiled.groupBy(group, "node").agg(
            F.collect_list(F.struct("id", "lo", "hi", "spread")).alias("children"),
            edge(F.min, "lo"), edge(F.max, "hi"), F.min("spread").alias("spread"),
        )
        nodes = saved(nodes, "centres")
        levels.append(nodes.select(group, "node", "children"))
        if top:
            return levels
        items = nodes.select(group, F.col("node").alias("id"), "lo", "hi", "spread")


def nearest_centres(
    points: DataFrame,
    centres: DataFrame,
    group: str,
    dims: int,
    measure: Callable[[Column, Column], Column],
    fanout: int = FANOUT,
) -> DataFrame:
    """``points`` with ``nearest``, a struct of the least ``measure`` (``away``) and the centre's ``label``.

    ``points`` have an array ``x`` and the label ``own`` of a centre that does not
    count, or null.  ``centres`` have ``label``, ``mean`` and ``spread``.  ``measure``
    takes a squared distance and a spread, and must not fall when either grows.  Of
    equally near centres the smallest label counts.  Points of groups without a
    centre, or with their own alone, are left out.
    """
    levels = _levels(centres, group, dims, fanout)

    def away(child: Column) -> Column:
        # To a centre this is the distance itself, and rounding keeps the order, so bounds hold exactly.
        gaps = [F.greatest(child["lo"][i] - F.col("x")[i], F.col("x")[i] - child["hi"][i], F.lit(0.0)) for i in range(dims)]
        return measure(sum((gap * gap for gap in gaps[1:]), gaps[0] * gaps[0]), child["spread"])

    def below(rows: DataFrame, level: DataFrame) -> DataFrame:
        return rows.join(level, [group, "node"]).drop("node")

    def closest(children: Column) -> Column:
        return F.array_min(F.transform(children, lambda c: F.struct(away(c).alias("away"), c["id"].alias("label"))))

    others = F.filter("children", lambda c: ~c["id"].eqNullSafe(F.col("own")))
    walk = points.withColumn("node", F.lit(0).cast("long"))
    for level in reversed(levels[1:]):
        walk = below(walk, level).withColumn("node", closest(F.col("children"))["label"]).drop("children")
    found = below(walk, levels[0]).withColumn("nearest", closest(others)).drop("children").where("nearest is not null")
    if len(levels) == 1:
        return found
    point = F.struct(*points.columns).alias("point")
    near = saved(found.select(point, F.col("nearest.away").alias("most"), F.monotonically_increasing_id().alias("row")), "near")
    walk = near.select("row", "most", "point", f"point.{group}", "point.x", "point.own", F.lit(0).cast("long").alias("node"))
    for level in reversed(levels[1:]):
        inside = F.filter("children", lambda c: away(c) <= F.col("most"))
        walk = below(walk, level).withColumn("node", F.explode(F.transform(inside, lambda c: c["id"]))).drop("children")
    best = below(walk, levels[0]).select("row", "point", closest(others).alias("nearest"))
    return best.groupBy("row").agg(F.any_value("point").alias("point"), F.min("nearest").alias("nearest")).select("point.*", "nearest")
