"""Hierarchical clustering of every group of a DataFrame, as table operators.

Each group (a period, a nation, a label, ...) is clustered independently:
points are ordered by ``order_cols`` (leaf ids ``0 .. n-1``), the greedy
minimum-total-squared-error tree is built, cut automatically and every point
gets the label of the cut node above it.  See ``agglomerate`` for the exact
tree, tie and cut rules.

Strategy
--------
Groups are shuffled once by their key and each group is clustered by the
NumPy kernel inside an ``applyInPandas`` task.  The shuffle uses an explicit
``repartition(p, *group_cols)`` so adaptive execution cannot fold the
CPU-heavy groups into one task just because their bytes are few.  Groups
larger than ``max_group_points`` go through the round-based strategy in
``rounds``, which keeps a large group spread over the cluster instead of
loading it into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import saved, ship_package
from . import trees
from .agglomerate import agglomerate, cut_roots, leaf_labels

#: Points of a group that one task clusters: with up to three features, where it then needs about 800 MB, and with more.
DEFAULT_MAX_GROUP_POINTS, MANY_FEATURES_POINTS = 1_250_000, 20_000

MERGE_FIELDS = [
    T.StructField("node_id", T.LongType(), False),
    T.StructField("left_id", T.LongType(), False),
    T.StructField("right_id", T.LongType(), False),
    T.StructField("size", T.LongType(), False),
    T.StructField("cost", T.DoubleType(), False),
]


def _most_points(limit: int | str | None, features, vector_col) -> int | None:
    """The largest group that one task clusters; comparing points takes far longer with many features."""
    if limit != "auto":
        return limit
    return DEFAULT_MAX_GROUP_POINTS if vector_col is None and len(features) <= 3 else MANY_FEATURES_POINTS


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _sorted_points(pdf: pd.DataFrame, order_cols, features, vector_col):
    """Rows in leaf order (ascending, nulls first, strings by code point) and their feature matrix."""
    pdf = pdf.sort_values(order_cols, kind="mergesort", na_position="first", ignore_index=True)
    if vector_col is not None:
        vals = pdf[vector_col].to_list()
        x = np.asarray([np.asarray(v, dtype=np.float64) for v in vals]) if vals else np.empty((0, 0))
    else:
        x = pdf[list(features)].to_numpy(dtype=np.float64)
    if len(pdf) and not np.isfinite(x).all():
        raise ValueError("clustering features must be finite; filter invalid rows first")
    return pdf, x


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _grouped(df: DataFrame, group_cols, needed, fn, schema: T.StructType) -> DataFrame:
    ship_package(df.sparkSession)
    slim = df.select(*needed)
    return slim.repartition(_partitions(df), *group_cols).groupBy(*group_cols).applyInPandas(fn, schema)


def _group_fields(df: DataFrame, group_cols) -> list[T.StructField]:
    return [df.schema[c] for c in group_cols]


def _needed(group_cols, order_cols, features, vector_col, extra=()) -> list[str]:
    cols: list[str] = []
    for c in [*group_cols, *order_cols, *(features or []), *([vector_col] if vector_col else []), *extra]:
        if c not in cols:
            cols.append(c)
    return cols


def cluster_groups(
    df: DataFrame,
    group_cols: Sequence[str] | str,
    order_cols: Sequence[str] | str,
    features: Sequence[str] | None = None,
    *,
    vector_col: str | None = None,
    label_col: str = "label",
    leaf_cut: str = "split",
    keep_cols: Sequence[str] | None = None,
    row_id_col: str | None = None,
    max_group_points: int | str | None = "auto",
) -> DataFrame:
    """Label every row with its cluster within its group.

    Returns ``keep_cols`` (default: all input columns) plus ``label_col`` and,
    when ``row_id_col`` is given, the point's leaf id.  ``leaf_cut="split"``
    keeps every row when a single point joins the tree last (labels 0 and 1);
    ``"reference"`` keeps only points ``0 .. t`` in that case.
    """
    group_cols, order_cols = _as_list(group_cols), _as_list(order_cols)
    keep = list(keep_cols) if keep_cols is not None else list(df.columns)
    needed = _needed(group_cols, order_cols, features, vector_col, keep)
    out_fields = [df.schema[c] for c in keep] + [T.StructField(label_col, T.IntegerType(), False)]
    if row_id_col:
        out_fields.append(T.StructField(row_id_col, T.LongType(), False))
    schema = T.StructType(out_fields)

    max_group_points = _most_points(max_group_points, features, vector_col)
    if max_group_points is not None:
        from .rounds import cluster_large_groups, split_by_size

        small, large = split_by_size(df.select(*needed), group_cols, max_group_points)
        if large is not None:
            big = cluster_large_groups(
                large, group_cols, order_cols, features, vector_col=vector_col,
                label_col=label_col, leaf_cut=leaf_cut, keep_cols=keep, row_id_col=row_id_col,
                max_points=max_group_points,
            )
            rest = cluster_groups(
                small, group_cols, order_cols, features, vector_col=vector_col, label_col=label_col,
                leaf_cut=leaf_cut, keep_cols=keep, row_id_col=row_id_col, max_group_points=None,
            )
            return rest.unionByName(big)
        df = small

    def label_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, x = _sorted_points(pdf, order_cols, features, vector_col)
        tree = agglomerate(x)
        labels = leaf_labels(tree, cut_roots(tree, leaf_cut))
        out = pdf[keep].copy()
        out[label_col] = labels.astype(np.int32)
        if row_id_col:
            out[row_id_col] = np.arange(len(pdf), dtype=np.int64)
        return out[labels >= 0]

    return _grouped(df, group_cols, needed, label_group, schema)


def dendrogram(
    df: DataFrame,
    group_cols: Sequence[str] | str,
    order_cols: Sequence[str] | str,
    features: Sequence[str] | None = None,
    *,
    vector_col: str | None = None,
    max_group_points: int | str | None = "auto",
) -> DataFrame:
    """One row per merge: group keys, ``node_id, left_id, right_id, size, cost``."""
    group_cols, order_cols = _as_list(group_cols), _as_list(order_cols)
    schema = T.StructType(_group_fields(df, group_cols) + MERGE_FIELDS)
    needed = _needed(group_cols, order_cols, features, vector_col)

    max_group_points = _most_points(max_group_points, features, vector_col)
    if max_group_points is not None:
        from .rounds import dendrogram_large_groups, split_by_size

        small, large = split_by_size(df.select(*needed), group_cols, max_group_points)
        if large is not None:
            big = dendrogram_large_groups(large, group_cols, order_cols, features, vector_col=vector_col,
                                          max_points=max_group_points)
            rest = dendrogram(small, group_cols, order_cols, features, vector_col=vector_col, max_group_points=None)
            return rest.unionByName(big)
        df = small

    def merges(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = {c: pdf[c].iloc[0] for c in group_cols}
        _, x = _sorted_points(pdf, order_cols, features, vector_col)
        tree = agglomerate(x)
        steps = len(tree.left)
        out = pd.DataFrame(
            {
                "node_id": np.arange(tree.n, tree.n + steps, dtype=np.int64),
                "left_id": tree.left,
                "right_id": tree.right,
                "size": tree.size,
                "cost": tree.cost,
            }
        )
        for c in reversed(group_cols):
            out.insert(0, c, keys[c])
        return out

    return _grouped(df, group_cols, needed, merges, schema)


def _saved_tree(df: DataFrame, group_cols, order_cols, features, vector_col, max_group_points):
    """The merge table and the number of points of every group."""
    tree = saved(dendrogram(df, group_cols, order_cols, features, vector_col=vector_col, max_group_points=max_group_points), "tree")
    return tree, saved(group_sizes(df, group_cols, "_n"), "sizes")


def auto_cut(
    df: DataFrame,
    group_cols: Sequence[str] | str,
    order_cols: Sequence[str] | str,
    features: Sequence[str] | None = None,
    *,
    vector_col: str | None = None,
    leaf_cut: str = "split",
    max_group_points: int | str | None = "auto",
) -> DataFrame:
    """One row per group and label: group keys, ``label, node_id, size``."""
    group_cols, order_cols = _as_list(group_cols), _as_list(order_cols)
    tree, sizes = _saved_tree(df, group_cols, order_cols, features, vector_col, max_group_points)
    return trees.cut_nodes(tree, sizes, group_cols, leaf_cut)


def node_members(
    df: DataFrame,
    group_cols: Sequence[str] | str,
    order_cols: Sequence[str] | str,
    features: Sequence[str] | None = None,
    *,
    vector_col: str | None = None,
    max_group_points: int | str | None = "auto",
) -> DataFrame:
    """One row per tree node and leaf below it: group keys, ``node_id, member_id``."""
    group_cols, order_cols = _as_list(group_cols), _as_list(order_cols)
    tree, sizes = _saved_tree(df, group_cols, order_cols, features, vector_col, max_group_points)
    return trees.members(saved(trees.node_intervals(tree, sizes, group_cols), "intervals"), sizes, group_cols)


def error_curve(
    df: DataFrame,
    group_cols: Sequence[str] | str,
    order_cols: Sequence[str] | str,
    features: Sequence[str] | None = None,
    *,
    vector_col: str | None = None,
    max_group_points: int | str | None = "auto",
) -> DataFrame:
    """The error left at every number of clusters: group keys, ``k, sse, chosen``."""
    group_cols, order_cols = _as_list(group_cols), _as_list(order_cols)
    tree, sizes = _saved_tree(df, group_cols, order_cols, features, vector_col, max_group_points)
    return trees.error_curve(tree, sizes, group_cols)


def group_sizes(df: DataFrame, group_cols: Sequence[str] | str, name: str = "n_rows") -> DataFrame:
    """Rows per group (partial aggregation before the shuffle)."""
    return df.groupBy(*_as_list(group_cols)).agg(F.count(F.lit(1)).alias(name))
