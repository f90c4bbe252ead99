"""Clustering of groups too large for one task: rounds of merges within tiles.

A group with millions of points cannot be loaded into one task.  The tree is
built instead as a sequence of Spark jobs that each bring nearby clusters
together, and only the last few thousand clusters of a group are finished in
one task.

1. **Leaf ids** come from ``positions`` (a distributed sort), not a window.
2. **Identical points** merge first, at cost zero.  The greedy order of those
   merges has a closed form: level by level, within each level by left id,
   pairing a location's items two by two and an odd last item with that
   location's first new node.  Each level is a few distributed joins and
   sorts, so a location holding a third of all rows is still spread out.
3. **Tiles.**  Each round cuts the plane into tiles that hold equally many
   clusters, so they are small where clusters are crowded and reach far around
   outliers.  A task merges the clusters of a tile as the greedy algorithm would,
   but only pairs that are certain: the linkage is reducible (adding points
   never lowers the squared error), so two clusters that are each other's
   cheapest partner stay so until they merge, and no cluster outside the tile
   can be cheaper than its distance to the tile's edge allows.  The next round
   cuts elsewhere, so that pairs near an edge have their turn.
4. **Hand-off.**  Once a group has few enough clusters, one task finishes it.
5. **Renumbering.**  Greedy merge costs never decrease, so the positive-cost
   merges take ids in the order of cost, then of their older half.
6. **Labels** need only the top of the tree: each cluster remembers which one it
   went into.  Where the cut lies deeper, pointer jumping from every node finds the
   cut node above it, in ``log(depth)`` joins.

Equal costs are resolved as in the one-task kernel, by the ids of the pair.
Ids are not known until the end, but their order is: see ``age_of_union``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import saved, ship_package
from .agglomerate import age_of_union, agglomerate_weighted
from .ordering import positions
from .trees import cut_labels, leaf_labels

#: Clusters in a tile: with up to three features, and with more.
TILE, MANY_FEATURES_TILE = 65_536, 4096


def split_by_size(df: DataFrame, group_cols, max_points: int):
    """Split rows into groups of at most ``max_points`` rows and larger groups.

    Returns ``(small, None)`` when no group is large.  The rows are written once,
    as all later steps read them and making them may be slow.
    """
    df = saved(df, "rows")
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    # As a small file the keys are sent to all rows, which then need no shuffle.
    large_keys = saved(sizes.where(F.col("_n") > max_points).select(*group_cols), "large")
    if large_keys.isEmpty():
        return df, None
    return df.join(large_keys, list(group_cols), "left_anti"), df.join(large_keys, list(group_cols), "left_semi")


def _vector(features, vector_col) -> Column:
    if vector_col is not None:
        return F.col(vector_col).cast("array<double>")
    return F.array(*[F.col(f).cast("double") for f in features])


def _save(df: DataFrame) -> DataFrame:
    """Cut the lineage of one round; the size estimate restarts from the written files."""
    return saved(df, "round")


# ---------------------------------------------------------------------------
# Zero-cost merges of identical points


def _collapse_identical(leaves: DataFrame, G: list[str], n_by_group: DataFrame):
    """Merge identical points in the greedy order.

    ``leaves`` has ``G, id, x``.  Returns ``(merges, clusters, zero_counts)``:
    merge rows ``G, node_id, left_id, right_id, size, cost`` (cost 0), the
    clusters left at each location ``G, id, leaf, size, x, sse``, and the
    number of zero-cost merges per group.
    """
    items = leaves.select(*G, "x", F.col("id"), F.col("id").alias("min_leaf"), F.lit(1).cast("bigint").alias("size"))
    done = []
    merges = []
    made = n_by_group.select(*G, F.col("_n").alias("_base"))  # next free id per group
    while True:
        counted = items.join(items.groupBy(*G, "x").agg(F.count(F.lit(1)).alias("_c")), [*G, "x"])
        done.append(counted.where(F.col("_c") == 1).drop("_c"))
        multi = counted.where(F.col("_c") > 1)
        multi = _save(positions(multi, ["id"], [*G, "x"], name="_r"))
        if multi.isEmpty():
            break
        nxt = multi.select(*G, "x", (F.col("_r") - 1).alias("_r"), F.col("id").alias("_right"),
                           F.col("min_leaf").alias("_rmin"), F.col("size").alias("_rsize"))
        pairs = (
            multi.where(F.col("_r") % 2 == 0)
            .join(nxt, [*G, "x", "_r"])
            .select(*G, "x", "_r", F.col("id").alias("left_id"), F.col("_right").alias("right_id"),
                    F.least("min_leaf", "_rmin").alias("min_leaf"), (F.col("size") + F.col("_rsize")).alias("size"),
                    F.lit(False).alias("_odd"))
        )
        odd = (
            multi.where((F.col("_c") % 2 == 1) & (F.col("_r") == F.col("_c") - 1))
            .select(*G, "x", "_r", F.col("id").alias("left_id"), F.lit(None).cast("bigint").alias("right_id"),
                    "min_leaf", "size", F.lit(True).alias("_odd"))
        )
        level = _save(positions(pairs.unionByName(odd), ["left_id"], G, name="_rank"))
        level = level.join(made, G).withColumn("node_id", F.col("_base") + F.col("_rank"))
        first = level.where(F.col("_r") == 0).select(
            *G, "x", F.col("node_id").alias("_first"), F.col("min_leaf").alias("_fmin"), F.col("size").alias("_fsize")
        )
        level = level.join(first, [*G, "x"], "left")
        level = _save(
            level.select(
                *G, "x", "_r", "_odd", "node_id", "left_id",
                F.when(F.col("_odd"), F.col("_first")).otherwise(F.col("right_id")).alias("right_id"),
                F.when(F.col("_odd"), F.least("min_leaf", "_fmin")).otherwise(F.col("min_leaf")).alias("min_leaf"),
                F.when(F.col("_odd"), F.col("size") + F.col("_fsize")).otherwise(F.col("size")).alias("size"),
            )
        )
        merges.append(level.select(*G, "node_id", "left_id", "right_id", "size", F.lit(0.0).alias("cost")))
        # Items of the next level: this level's nodes, except a first node taken by an odd item.
        odd_locs = level.where(F.col("_odd")).select(*G, "x")
        consumed = level.where(F.col("_r") == 0).join(odd_locs, [*G, "x"], "left_semi").select(*G, "node_id")
        items = level.join(consumed, [*G, "node_id"], "left_anti").select(
            *G, "x", F.col("node_id").alias("id"), "min_leaf", "size"
        )
        made = made.join(level.groupBy(*G).agg(F.count(F.lit(1)).alias("_k")), G, "left").select(
            *G, (F.col("_base") + F.coalesce(F.col("_k"), F.lit(0))).alias("_base")
        )
        made = _save(made)
    clusters = done[0]
    for d in done[1:]:
        clusters = clusters.unionByName(d)
    clusters = clusters.select(*G, "id", F.col("min_leaf").alias("leaf"), "size", "x", F.lit(0.0).alias("sse"))
    zero = n_by_group.join(made, G).select(*G, (F.col("_base") - F.col("_n")).alias("_zero"))
    schema = T.StructType([leaves.schema[g] for g in G] + [
        T.StructField("node_id", T.LongType()), T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()), T.StructField("size", T.LongType()),
        T.StructField("cost", T.DoubleType())])
    table = leaves.sparkSession.createDataFrame([], schema)
    for m in merges:
        table = table.unionByName(m.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    return table, clusters, zero


# ---------------------------------------------------------------------------
# Rounds of merges within tiles

# A cluster is known by its smallest leaf and its size: clusters that share the leaf are nested.
_CLUSTER = "leaf long, size long, x array<double>, sse double, age array<double>"
_PARTS = "left_leaf long, left_size long, right_leaf long, right_size long, alive boolean"


def _tiled(active: DataFrame, G: list[str], dims: int, tile: int, shifted: bool) -> DataFrame:
    """Add ``slab`` and ``tile``, each of equally many clusters, and the edges of both.

    Slabs are cut along the first coordinate and tiles along the last one used.
    A shifted round cuts in the middle of where the others do.
    """
    counted = active.groupBy(*G).agg(F.count(F.lit(1)).alias("_m"))
    tiles = F.ceil(F.col("_m") / F.lit(tile))
    deep = F.ceil(F.col("_m") / F.ceil(F.sqrt(tiles))) if dims > 1 else F.col("_m")
    counted = counted.select(*G, "_m", F.greatest(deep, F.lit(1)).cast("long").alias("_deep"))

    def cut(rows: DataFrame, groups: list[str], axis: int, size: Column, total: Column, name: str) -> DataFrame:
        ranked = positions(rows, [F.element_at("x", axis), "leaf", "size"], groups, name="_r")
        shift = F.when(total > size, F.floor(size / 2)).otherwise(0) if shifted else F.lit(0)
        ranked = ranked.withColumn(name, F.floor((F.col("_r") + shift) / size).cast("long"))
        at = F.element_at("x", axis)
        edges = ranked.groupBy(*groups, name).agg(
            F.count(F.lit(1)).alias(f"_{name}_n"), F.min("_r").alias("_first"), F.max("_r").alias("_last"),
            F.min(at).alias("_low"), F.max(at).alias("_high"),
            F.first(total).alias("_total"),
        ).select(
            *groups, name, f"_{name}_n", F.when(F.col("_first") > 0, F.col("_low")).otherwise(float("-inf")).alias(f"_{name}_low"),
            F.when(F.col("_last") < F.col("_total") - 1, F.col("_high")).otherwise(float("inf")).alias(f"_{name}_high"),
        )
        return ranked.drop("_r").join(F.broadcast(edges), [*groups, name])

    rows = active.join(F.broadcast(counted), G)
    rows = cut(rows, G, 1, F.col("_deep"), F.col("_m"), "slab")
    return cut(rows, [*G, "slab"], dims, F.lit(tile), F.col("_slab_n"), "tile").drop("_m", "_deep", "_slab_n", "_tile_n")


def _with_guests(tiled: DataFrame, G: list[str], tile: int) -> DataFrame:
    """Add ``least``, the smallest size of clusters elsewhere, and send the few that are smaller to all tiles.

    A lone point far away would otherwise keep heavy clusters from being certain.
    The smaller ones are a quarter of a tile at most, so they add a quarter to the rows.
    """
    power = F.floor(F.log2("size")).cast("int")
    sizes = tiled.groupBy(*G, power.alias("_p")).agg(F.count(F.lit(1)).alias("_k"))
    below = sizes.alias("a").join(sizes.select(*[F.col(g).alias(f"_{g}") for g in G], F.col("_p").alias("_q"), F.col("_k").alias("_j")),
                                  [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in G] + [F.col("_q") <= F.col("_p")])
    below = below.groupBy(*G, "_p").agg(F.sum("_j").alias("_below"))
    few = F.when(F.col("_below") <= tile // 4, F.pow(F.lit(2.0), F.col("_p") + 1)).otherwise(1.0)
    least = below.groupBy(*G).agg(F.max(few).alias("least"))
    rows = tiled.join(F.broadcast(least), G).withColumn("guest", F.lit(False))
    edges = ["slab", "tile", *(f"_{n}_{e}" for n in ("slab", "tile") for e in ("low", "high"))]
    places = rows.select(*G, *edges).distinct()
    small = rows.where(F.col("size") < F.col("least")).drop(*edges[2:]).withColumnsRenamed({"slab": "_slab", "tile": "_tile"})
    guests = small.join(F.broadcast(places), G).where("slab <> _slab or tile <> _tile").drop("_slab", "_tile").withColumn("guest", F.lit(True))
    return rows.unionByName(guests)


def _parts(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _certain(pdf: pd.DataFrame, dims: int):
    """The cost below which a cluster of this tile has no cheaper partner outside it."""
    edges = [(axis, pdf[f"_{name}_low"].iloc[0], pdf[f"_{name}_high"].iloc[0]) for axis, name in ((0, "slab"), (dims - 1, "tile"))]
    least = float(pdf["least"].iloc[0])

    def sure(n, centre, error):
        away = np.minimum.reduce([np.minimum(centre[i] - low, high - centre[i]) for i, low, high in edges])
        return error + (1 - 1e-9) * n * least / (n + least) * np.maximum(away, 0.0) ** 2

    return sure


def _merged(rows: DataFrame, G: list[str], within: list[str], dims: int) -> DataFrame:
    """Merge the clusters of each group of ``within`` as far as is certain.

    Returns the clusters that are left and those made on the way, with their halves.
    """
    spark = rows.sparkSession
    ship_package(spark)
    schema = T.StructType([rows.schema[g] for g in G] + T._parse_datatype_string(f"{_CLUSTER}, {_PARTS}").fields)
    bounded = "guest" in rows.columns

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["x"]])
        ages = [tuple(a) for a in pdf["age"]]
        sizes, errors = pdf["size"].to_numpy(np.float64), pdf["sse"].to_numpy(np.float64)
        sure = guests = None
        if bounded:
            sure, guests = _certain(pdf, dims), pdf["guest"].to_numpy(bool)

        tree = agglomerate_weighted(x, sizes, errors, ages, sure, guests)
        n, steps = tree.n, len(tree.left)
        leaf = np.concatenate([pdf["leaf"].to_numpy(np.int64), np.zeros(steps, np.int64)])
        size = np.concatenate([pdf["size"].to_numpy(np.int64), tree.size])
        centre, alive = [*x, *[None] * steps], np.ones(n + steps, dtype=bool)
        for s, (a, b) in enumerate(zip(tree.left.tolist(), tree.right.tolist())):
            leaf[n + s] = min(leaf[a], leaf[b])
            centre[n + s] = centre[a] + (centre[b] - centre[a]) * (size[b] / size[n + s])
            ages.append(age_of_union(float(tree.cost[s]), ages[a]))
            alive[[a, b]] = False
        if guests is not None:
            alive[:n] &= ~guests
        made = np.arange(n + steps) >= n
        halves = {name: pd.array([pd.NA] * n + values[of].tolist(), dtype="Int64") for name, values, of in (
            ("left_leaf", leaf, tree.left), ("left_size", size, tree.left),
            ("right_leaf", leaf, tree.right), ("right_size", size, tree.right))}
        out = pd.DataFrame({"leaf": leaf, "size": size, "x": centre, "sse": np.concatenate([errors, tree.cost]),
                            "age": [list(a) for a in ages], **halves, "alive": alive})
        for g in reversed(G):
            out.insert(0, g, pdf[g].iloc[0])
        return out[alive | made]

    return rows.repartition(_parts(rows), *within).groupBy(*within).applyInPandas(merge, schema)


def _equal_costs(merges: DataFrame, G: list[str]) -> DataFrame:
    """Replace ``sse`` by one value for costs that differ by rounding only, as ``order``."""
    costs = merges.select(*G, "sse").distinct()
    ranked = saved(positions(costs, ["sse"], G, name="_r"), "costs")
    before = ranked.select(*G, (F.col("_r") + 1).alias("_r"), F.col("sse").alias("lower"))
    near = ranked.join(before, [*G, "_r"]).where(F.col("sse") <= F.col("lower") * (1 + 1e-12)).select(*G, "sse", "lower")
    near = saved(near, "near")
    if near.isEmpty():
        return merges.withColumn("order", F.col("sse"))
    while True:
        # Each value points to a lower one; follow the pointers to the lowest.
        lower = near.select(*G, F.col("sse").alias("lower"), F.col("lower").alias("lowest"))
        linked = saved(near.join(lower, [*G, "lower"], "left"), "near")
        near = linked.select(*G, "sse", F.coalesce("lowest", "lower").alias("lower"))
        if linked.where("lowest is not null").isEmpty():
            break
    return merges.join(near, [*G, "sse"], "left").withColumn("order", F.coalesce("lower", "sse")).drop("lower")


# ---------------------------------------------------------------------------
# Public entry points


def _tree(large: DataFrame, G: list[str], order_cols, features, vector_col, max_points: int):
    """Leaf table and final merge table of every large group."""
    pts = large.withColumn("x", _vector(features, vector_col))
    pts = saved(positions(pts, list(order_cols), G, name="_leaf"), "points")
    n_by_group = saved(pts.groupBy(*G).agg(F.count(F.lit(1)).alias("_n")), "sizes")
    leaves = pts.select(*G, F.col("_leaf").alias("id"), "x")
    zero, start, zero_counts = _collapse_identical(leaves, G, n_by_group)
    start = saved(start, "clusters")
    dims = 1 if vector_col is None and len(features) == 1 else 2
    cluster = [*G, "leaf", "size", "x", "sse", "age"]
    active = start.withColumn("age", F.array(F.lit(0.0), F.col("id").cast("double"))).select(*cluster)

    few = vector_col is None and len(features) <= 3
    merges, tile, shifted = [], min(TILE if few else MANY_FEATURES_TILE, max_points), False
    while True:
        sizes = active.groupBy(*G).agg(F.count(F.lit(1)).alias("_m"))
        big = saved(sizes.where(F.col("_m") > max_points), "large")
        left = big.agg(F.sum("_m")).first()[0]
        if not left:
            break
        working = active.join(big.select(*G), G, "left_semi")
        resting = active.join(big.select(*G), G, "left_anti")
        tiles = _with_guests(_tiled(working, G, dims, tile, shifted), G, tile)
        done = saved(_merged(tiles, G, [*G, "slab", "tile"], dims), "merged")
        made = done.where("left_leaf is not null")
        merges.append(made)
        active = saved(resting.unionByName(done.where("alive").select(*cluster)), "clusters")
        if made.count() < left / 10:
            tile *= 2
        shifted = not shifted
    merges.append(saved(_merged(active, G, G, dims), "merged").where("left_leaf is not null"))
    positive = merges[0]
    for m in merges[1:]:
        positive = positive.unionByName(m)

    # Positive-cost merges take ids in cost order after the zero-cost ones.
    first_id = n_by_group.join(zero_counts, G).select(*G, (F.col("_n") + F.col("_zero")).alias("_first"))
    older = F.slice("age", F.lit(2), F.size("age"))
    ranked = positions(_equal_costs(positive, G).withColumn("_older", older), ["order", "_older"], G, name="_rank")
    ranked = saved(ranked.join(first_id, G).withColumn("node_id", F.col("_first") + F.col("_rank")), "ranked")
    ids = start.select(*G, "leaf", "size", "id").unionByName(ranked.select(*G, "leaf", "size", F.col("node_id").alias("id")))
    half = lambda side: ids.select(*G, F.col("leaf").alias(f"{side}_leaf"), F.col("size").alias(f"{side}_size"), F.col("id").alias(f"_{side}"))
    renamed = ranked.join(half("left"), [*G, "left_leaf", "left_size"]).join(half("right"), [*G, "right_leaf", "right_size"])
    positive_rows = renamed.select(
        *G, "node_id", F.least("_left", "_right").alias("left_id"), F.greatest("_left", "_right").alias("right_id"),
        "size", F.col("sse").alias("cost"),
    )
    return pts, saved(zero.unionByName(positive_rows), "tree"), n_by_group


def dendrogram_large_groups(large: DataFrame, group_cols, order_cols, features, vector_col=None,
                            max_points: int = 20_000) -> DataFrame:
    """Merge table of every large group: group keys, ``node_id, left_id, right_id, size, cost``."""
    _, table, _ = _tree(large, list(group_cols), order_cols, features, vector_col, max_points)
    return table


def _places(pts: DataFrame, G: list[str]) -> DataFrame:
    """One cluster for each place of a group, with the age that merging its copies in greedy order gives it.

    Copies merge level by level.  The last merge of ``size`` copies is at level
    ``log2(size)``, and its oldest leaf is the one after ``2 * (size - 2 ** level)`` others.
    """
    level = F.floor(F.log2(F.col("size") + 0.5)).cast("int")
    places = pts.groupBy(*G, "x").agg(F.count(F.lit(1)).alias("size"), F.min("_leaf").alias("leaf"))
    places = places.withColumn("_level", level).withColumn("_nth", 2 * (F.col("size") - F.pow(F.lit(2.0), "_level").cast("long")))
    places = saved(places, "places")
    uneven = places.where("_nth > 0").select(*G, "x", "_nth")
    copies = positions(pts.select(*G, "x", "_leaf").join(uneven, [*G, "x"]), ["_leaf"], [*G, "x"], name="_r")
    oldest = copies.where("_r = _nth").select(*G, "x", F.col("_leaf").alias("_oldest"))
    age = F.array(F.lit(0.0), F.col("_level").cast("double"), F.coalesce("_oldest", "leaf").cast("double"))
    return places.join(oldest, [*G, "x"], "left").select(*G, "leaf", "size", "x", F.lit(0.0).alias("sse"), age.alias("age"))


def _arrays(pdf: pd.DataFrame):
    x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["x"]])
    return x, pdf["size"].to_numpy(np.float64), pdf["sse"].to_numpy(np.float64), [tuple(a) for a in pdf["age"]]


def _shrunk(rows: DataFrame, G: list[str], dims: int) -> DataFrame:
    """Merge the clusters of each tile as far as is certain: every cluster's ``leaf``, and that of the one it is now in as ``into``.

    The row whose leaf that is has the merged cluster's other values.
    """
    schema = T.StructType([rows.schema[g] for g in G] + T._parse_datatype_string(f"{_CLUSTER}, into long").fields)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        x, sizes, errors, ages = _arrays(pdf)
        guests = pdf["guest"].to_numpy(bool)
        tree = agglomerate_weighted(x, sizes, errors, ages, _certain(pdf, dims), guests)
        n, steps = tree.n, len(tree.left)
        top, left, right = list(range(n + steps)), tree.left.tolist(), tree.right.tolist()
        for s in range(steps - 1, -1, -1):
            top[left[s]] = top[right[s]] = top[n + s]
        root = np.array(top[:n], dtype=np.int64)
        leaf = pdf["leaf"].to_numpy(np.int64)
        # The member with the smallest leaf stands for its cluster.
        order = np.lexsort((leaf, root))
        first = order[np.r_[True, root[order][1:] != root[order][:-1]]]
        head = np.empty(n + steps, dtype=np.int64)
        head[root[first]] = first
        stands = head[root]
        total = np.bincount(stands, sizes, n)
        centre = np.column_stack([
            x[:, i] + np.bincount(stands, sizes * (x[:, i] - x[stands, i]), n) / np.maximum(total, 1) for i in range(x.shape[1])
        ])
        error, age = errors.copy(), ages
        for i in first[root[first] >= n].tolist():
            node, costs = int(root[i]), []
            error[i] = tree.cost[node - n]
            while node >= n:
                costs.append(float(tree.cost[node - n]))
                node = left[node - n]
            made = ages[node]
            for cost in reversed(costs):
                made = age_of_union(cost, made)
            age = age if age is not ages else list(ages)
            age[i] = made
        out = pd.DataFrame({"leaf": leaf, "size": total.astype(np.int64), "x": list(centre), "sse": error,
                            "age": [list(a) for a in age], "into": leaf[stands]})
        for g in reversed(G):
            out.insert(0, g, pdf[g].iloc[0])
        return out[~guests]

    within = [*G, "slab", "tile"]
    return rows.repartition(_parts(rows), *within).groupBy(*within).applyInPandas(merge, schema)


def _top_labels(clusters: DataFrame, G: list[str], leaf_cut: str) -> DataFrame:
    """Label the last clusters of each group: ``G, leaf, label``, -1 where the cut leaves one out.

    All labels are null where the cut goes through clusters that have merged already.
    """
    schema = T.StructType([clusters.schema[g] for g in G] + T._parse_datatype_string("leaf long, label int").fields)

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        x, sizes, errors, ages = _arrays(pdf)
        tree = agglomerate_weighted(x, sizes, errors, ages)
        n, steps = tree.n, len(tree.left)
        left, right, cost = tree.left.tolist(), tree.right.tolist(), tree.cost
        labels = np.full(n + steps, -1)
        last = int(np.argmax(tree.size)) if steps else 0
        t = left[last] if steps else 0
        made = cost[t - n] if t >= n else errors[t]
        out = pd.DataFrame({"leaf": pdf["leaf"].to_numpy(np.int64)})
        for g in reversed(G):
            out.insert(0, g, pdf[g].iloc[0])
        if t < n and sizes[t] == 1 and leaf_cut == "split":
            labels[[t, right[last]]] = 0, 1
        elif t < n or errors.max() >= made * (1 - 1e-9):
            return out.assign(label=pd.array([pd.NA] * n, dtype="Int32"))
        else:
            later = [s for s in np.flatnonzero(cost >= made * (1 - 1e-9)).tolist() if n + s != t]
            if cost[later].min() <= made * (1 + 1e-9):
                return out.assign(label=pd.array([pd.NA] * n, dtype="Int32"))
            later.sort(key=lambda s: cost[s])
            if (np.diff(cost[later]) <= 1e-9 * cost[later][1:]).any():
                return out.assign(label=pd.array([pd.NA] * n, dtype="Int32"))
            above = {n + s for s in later}
            roots = [t] + [c for s in later for c in (left[s], right[s]) if c not in above and c != t]
            labels[roots] = np.arange(len(roots))
        order = np.argsort(cost, kind="stable")[::-1].tolist()
        for s in order:
            if labels[n + s] >= 0:
                labels[[left[s], right[s]]] = labels[n + s]
        return out.assign(label=labels[:n].astype(np.int32))

    return clusters.repartition(_parts(clusters), *G).groupBy(*G).applyInPandas(label, schema)


def cluster_large_groups(large: DataFrame, group_cols, order_cols, features, vector_col=None, label_col="label",
                         leaf_cut="split", keep_cols=None, row_id_col=None, max_points: int = 20_000) -> DataFrame:
    """Label every row of the large groups; same output as the one-task path.

    Labels need the top of a tree only.  So clusters remember which one they went
    into, and the whole tree is built only for groups whose cut lies below the last
    clusters or depends on equal costs.
    """
    G = list(group_cols)
    ship_package(large.sparkSession)
    pts = large.withColumn("x", _vector(features, vector_col))
    pts = positions(pts, list(order_cols), G, name="_leaf")
    active = start = saved(_places(pts, G), "clusters")
    few = vector_col is None and len(features) <= 3
    dims = 1 if vector_col is None and len(features) == 1 else 2
    tile, shifted, steps = min(TILE if few else MANY_FEATURES_TILE, max_points), False, []
    while True:
        big = saved(active.groupBy(*G).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > max_points), "large")
        before = big.agg(F.sum("_m")).first()[0]
        if not before:
            break
        working, resting = (active.join(big.select(*G), G, how) for how in ("left_semi", "left_anti"))
        done = saved(_shrunk(_with_guests(_tiled(working, G, dims, tile, shifted), G, tile), G, dims), "merged")
        steps.append(done.where("into <> leaf").select(*G, "leaf", "into"))
        if steps[-1].count() < before / 10:
            tile *= 2
        active = saved(resting.unionByName(done.where("into = leaf").drop("into")), "clusters")
        shifted = not shifted
    labels = saved(_top_labels(active, G, leaf_cut), "labels")
    deep = labels.where("label is null").select(*G).distinct()
    labels = labels.where("label is not null")
    for step in reversed(steps):
        labels = saved(labels.unionByName(step.join(labels.withColumnRenamed("leaf", "into"), [*G, "into"]).drop("into")), "labels")
    found = start.select(*G, "leaf", "x").join(labels.where("label >= 0"), [*G, "leaf"]).drop("leaf")
    out = pts.join(found, [*G, "x"])
    keep = list(keep_cols) if keep_cols is not None else [c for c in large.columns]
    cols = [*keep, F.col("label").cast("int").alias(label_col)]
    if row_id_col:
        cols.append(F.col("_leaf").alias(row_id_col))
    out = out.select(*cols)
    if deep.isEmpty():
        return out
    rest, table, n_by_group = _tree(large.join(deep, G, "left_semi"), G, order_cols, features, vector_col, max_points)
    roots = cut_labels(table, n_by_group, G, leaf_cut)
    labels = leaf_labels(table, roots, G).unionByName(roots).distinct()
    return out.unionByName(rest.join(labels.withColumnRenamed("node_id", "_leaf"), [*G, "_leaf"]).select(*cols))
