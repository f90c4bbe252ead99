"""Questions about merge trees, answered from their tables of merges with joins and sorts.

A tree table has one row per merge: group keys, ``node_id, left_id, right_id,
size, cost``.  The leaves of a group of ``_n`` points are ``0 .. n-1`` and have no
rows.  A tree may be larger than a task can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .ordering import positions

#: Members listed at once when a node is expanded.
BLOCK = 4096


def cut_labels(table: DataFrame, n_by_group: DataFrame, G: list[str], leaf_cut: str) -> DataFrame:
    """Label of every cut root: ``G, node_id, label``."""
    root = table.join(n_by_group, G).where(F.col("node_id") == 2 * F.col("_n") - 2).select(
        *G, "_n", F.col("left_id").alias("_t"), F.col("right_id").alias("_other")
    )
    first = root.select(*G, F.col("_t").alias("node_id"), F.lit(0).alias("label"))
    split_other = root.where((F.col("_t") < F.col("_n")) & F.lit(leaf_cut == "split")).select(
        *G, F.col("_other").alias("node_id"), F.lit(1).alias("label")
    )
    parents = table.join(root, G).where(
        (F.col("node_id") > F.col("_t")) & ~((F.col("_t") < F.col("_n")) & F.lit(leaf_cut == "split"))
    )
    kids = parents.select(
        *G, "node_id", "_t",
        F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("left_id").alias("child")),
                          F.struct(F.lit(1).alias("side"), F.col("right_id").alias("child")))).alias("_k"),
    ).where(F.col("_k.child") < F.col("_t"))
    kids = kids.select(*G, F.col("node_id").alias("_parent"), F.col("_k.side").alias("_side"),
                       F.col("_k.child").alias("node_id"))
    ranked = positions(kids, ["_parent", "_side"], G, name="_pos")
    rest = ranked.select(*G, "node_id", (F.col("_pos") + 1).cast("int").alias("label"))
    # A one-point group has no merge rows: its only point is label 0.
    single = n_by_group.where(F.col("_n") == 1).select(*G, F.lit(0).cast("bigint").alias("node_id"),
                                                       F.lit(0).alias("label"))
    return first.unionByName(split_other).unionByName(rest).unionByName(single)


def leaf_labels(table: DataFrame, roots: DataFrame, G: list[str]) -> DataFrame:
    """Label of every node below a cut root, by pointer jumping: ``G, node_id, label``."""
    edges = table.select(*G, F.col("left_id").alias("node_id"), F.col("node_id").alias("_up")).unionByName(
        table.select(*G, F.col("right_id").alias("node_id"), F.col("node_id").alias("_up"))
    )
    tops = table.select(*G, "node_id").join(edges.select(*G, "node_id"), [*G, "node_id"], "left_anti")
    nodes = edges.unionByName(tops.select(*G, "node_id", F.lit(None).cast("bigint").alias("_up")))
    state = nodes.join(roots, [*G, "node_id"], "left").select(
        *G, "node_id", F.when(F.col("label").isNull(), F.col("_up")).alias("_up"), "label"
    )
    state = saved(state, "labels")
    while True:
        open_ = state.where(F.col("label").isNull() & F.col("_up").isNotNull())
        if open_.isEmpty():
            return state.where(F.col("label").isNotNull()).select(*G, "node_id", "label")
        hop = state.select(*G, F.col("node_id").alias("_up"), F.col("_up").alias("_up2"), F.col("label").alias("_l2"))
        state = saved(
            state.join(hop, [*G, "_up"], "left").select(
                *G, "node_id",
                F.when(F.col("label").isNull() & F.col("_l2").isNull(), F.col("_up2")).alias("_up"),
                F.coalesce(F.col("label"), F.col("_l2")).alias("label"),
            ),
            "labels",
        )


def cut_nodes(table: DataFrame, n_by_group: DataFrame, G: list[str], leaf_cut: str) -> DataFrame:
    """The automatic cut: ``G, label, node_id`` and the points below each node as ``size``."""
    roots = cut_labels(table, n_by_group, G, leaf_cut).join(table.select(*G, "node_id", "size"), [*G, "node_id"], "left")
    return roots.select(*G, "label", "node_id", F.coalesce("size", F.lit(1)).cast("long").alias("size"))


def node_intervals(table: DataFrame, n_by_group: DataFrame, G: list[str]) -> DataFrame:
    """Number the leaves so that those below a node are neighbours: ``G, node_id, first, size``.

    ``first`` is the place of a node's first leaf.  It is the sum of the sizes of
    all left siblings on the way up, added up by pointer jumping.
    """
    sizes = table.select(*G, F.col("node_id").alias("left_id"), F.col("size").alias("_left"))
    split = table.join(sizes, [*G, "left_id"], "left").withColumn("_left", F.coalesce("_left", F.lit(1)))
    halves = F.array(F.struct(F.col("left_id").alias("id"), F.lit(0).cast("long").alias("first")),
                     F.struct(F.col("right_id").alias("id"), F.col("_left").cast("long").alias("first")))
    below = split.select(*G, F.col("node_id").alias("up"), F.explode(halves).alias("_half"))
    below = below.select(*G, F.col("_half.id").alias("node_id"), "up", F.col("_half.first").alias("first"))
    top = n_by_group.select(*G, (2 * F.col("_n") - 2).alias("node_id"), F.lit(None).cast("long").alias("up"),
                            F.lit(0).cast("long").alias("first"))
    state = saved(below.unionByName(top), "intervals")
    while not state.where("up is not null").isEmpty():
        hop = state.select(*G, F.col("node_id").alias("up"), F.col("up").alias("_up"), F.col("first").alias("_first"))
        state = saved(state.join(hop, [*G, "up"], "left").select(
            *G, "node_id", F.col("_up").alias("up"), (F.col("first") + F.coalesce("_first", F.lit(0))).alias("first")
        ), "intervals")
    known = state.join(table.select(*G, "node_id", "size"), [*G, "node_id"], "left")
    return known.select(*G, "node_id", "first", F.coalesce("size", F.lit(1)).cast("long").alias("size"))


def members(intervals: DataFrame, n_by_group: DataFrame, G: list[str]) -> DataFrame:
    """One row per node and leaf below it: ``G, node_id, member_id``."""
    leaves = intervals.join(n_by_group, G).where("node_id < _n").select(*G, F.col("first").alias("_at"), F.col("node_id").alias("member_id"))
    end = F.col("first") + F.col("size") - 1
    blocks = intervals.select(*G, "node_id", end.alias("_end"), F.explode(F.sequence("first", end, F.lit(BLOCK))).alias("_from"))
    last = F.least("_end", F.col("_from") + BLOCK - 1)
    return blocks.select(*G, "node_id", F.explode(F.sequence("_from", last)).alias("_at")).join(leaves, [*G, "_at"]).select(
        *G, "node_id", "member_id"
    )


def error_curve(table: DataFrame, n_by_group: DataFrame, G: list[str]) -> DataFrame:
    """The total squared error left at every number of clusters: ``G, k, sse, chosen``.

    Each merge adds its cost less what its halves had.  The sums run up the tree,
    block by block, so that no task needs all merges of a group.  ``chosen`` marks the
    number of clusters of the automatic cut.
    """
    costs = table.select(*G, "node_id", F.col("cost").alias("_cost"))
    grown = table.join(n_by_group, G).withColumn("_added", F.col("cost"))
    for side in ("left_id", "right_id"):
        half = costs.withColumnsRenamed({"node_id": side, "_cost": "_half"})
        grown = grown.join(half, [*G, side], "left").withColumn("_added", F.col("_added") - F.coalesce("_half", F.lit(0.0))).drop("_half")
    # Rounding may not let the error rise with the number of clusters.
    step = (F.col("node_id") - F.col("_n")).alias("_step")
    grown = saved(grown.select(*G, "_n", step, F.greatest("_added", F.lit(0.0)).alias("_added")), "grown")
    block = F.floor(F.col("_step") / BLOCK)
    within = Window.partitionBy(*G, "_block").orderBy("_step")
    earlier = Window.partitionBy(*G).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = grown.groupBy(*G, block.alias("_block")).agg(F.sum("_added").alias("_sum")).withColumn(
        "_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0))
    ).drop("_sum")
    summed = grown.withColumn("_block", block).join(blocks, [*G, "_block"]).select(
        *G, (F.col("_n") - F.col("_step") - 1).alias("k"), (F.col("_before") + F.sum("_added").over(within)).alias("sse")
    )
    every = summed.unionByName(n_by_group.select(*G, F.col("_n").alias("k"), F.lit(0.0).alias("sse")))
    chosen = cut_labels(table, n_by_group, G, "split").groupBy(*G).agg(F.count(F.lit(1)).alias("_k"))
    return every.join(chosen, G).select(*G, "k", "sse", (F.col("k") == F.col("_k")).alias("chosen"))
