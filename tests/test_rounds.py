"""The round-based strategy for large groups gives the same trees and labels as the
one-task kernel (forced by a low size threshold)."""

import random

import numpy as np
import pytest

from panelhac.operators import clustering, rounds


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, k bigint, a double, b double")


def _hot_group_rows(seed=11):
    # Made-up points: group "hot" has a third of its rows at one location,
    # a smaller stack of copies, and scattered points; group "cold" is small.
    rnd = random.Random(seed)
    rows = []
    k = 0
    for _ in range(16):
        rows.append(("hot", k, 1.25, -3.5))
        k += 1
    for _ in range(5):
        rows.append(("hot", k, 2.0, 2.0))
        k += 1
    for _ in range(13):
        rows.append(("hot", k, rnd.gauss(0, 3), rnd.gauss(0, 1)))
        k += 1
    for _ in range(10):
        rows.append(("cold", k, rnd.random(), rnd.random()))
        k += 1
    rnd.shuffle(rows)
    return rows


def _sorted(pdf, cols):
    return pdf.sort_values(cols).reset_index(drop=True)


def test_rounds_match_kernel_with_copies(spark):
    df = _frame(spark, _hot_group_rows())
    threshold = 14
    one = clustering.dendrogram(df, "g", ["k"], ["a", "b"], max_group_points=None).toPandas()
    many = clustering.dendrogram(df, "g", ["k"], ["a", "b"], max_group_points=threshold).toPandas()
    one, many = _sorted(one, ["g", "node_id"]), _sorted(many, ["g", "node_id"])
    cols = ["g", "node_id", "left_id", "right_id", "size"]
    assert (one[cols].values == many[cols].values).all()
    assert np.allclose(one.cost, many.cost, rtol=1e-9, atol=1e-12)


def test_rounds_with_many_features(spark):
    rnd = np.random.default_rng(2)
    rows = [(int(i % 2), int(i), [float(v) for v in rnd.normal(size=8)]) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, k bigint, v array<double>")
    a = clustering.cluster_groups(df, "g", ["k"], vector_col="v", max_group_points=None).toPandas()
    b = clustering.cluster_groups(df, "g", ["k"], vector_col="v", max_group_points=24).toPandas()
    assert sorted(zip(a.k, a.label)) == sorted(zip(b.k, b.label))


def _equal_distances(kind):
    """Made-up points on grids, where most merge costs are tied."""
    if kind == "square":
        return [(i % 9 * 1.0, i // 9 * 1.0) for i in range(81)]
    if kind == "tenths":
        return [(i % 12 * 0.1, i // 12 * 0.3) for i in range(96)]
    return [(i * 0.1, 0.0) for i in range(70)]


@pytest.mark.parametrize("kind", ["square", "tenths", "line"])
def test_equal_distances_give_one_tree(spark, monkeypatch, kind):
    monkeypatch.setattr(rounds, "TILE", 16)
    points = _equal_distances(kind)
    order = random.Random(5).sample(range(len(points)), len(points))
    df = _frame(spark, [("g", k, *points[i]) for k, i in enumerate(order)])
    args = ("g", ["k"], ["a", "b"] if kind != "line" else ["a"])
    one = clustering.dendrogram(df, *args, max_group_points=None).toPandas()
    many = clustering.dendrogram(df, *args, max_group_points=24).toPandas()
    cols = ["node_id", "left_id", "right_id", "size"]
    assert _sorted(one, ["node_id"])[cols].values.tolist() == _sorted(many, ["node_id"])[cols].values.tolist()


def test_outliers_do_not_hold_up_crowded_tiles(spark, monkeypatch):
    monkeypatch.setattr(rounds, "TILE", 64)
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=(500, 2)) * 1e-3, [[1e6, 0], [0, -1e6], [5.0, 5.0]], rng.normal(size=(100, 2))])
    df = _frame(spark, [("g", k, *map(float, p)) for k, p in enumerate(x)])
    one = clustering.dendrogram(df, "g", ["k"], ["a", "b"], max_group_points=None).toPandas()
    many = clustering.dendrogram(df, "g", ["k"], ["a", "b"], max_group_points=100).toPandas()
    cols = ["node_id", "left_id", "right_id", "size"]
    assert _sorted(one, ["node_id"])[cols].values.tolist() == _sorted(many, ["node_id"])[cols].values.tolist()


def test_labels_of_large_groups_need_no_whole_tree(spark, monkeypatch):
    monkeypatch.setattr(rounds, "TILE", 400)
    rng = np.random.default_rng(3)
    # Made-up points: one group is skewed, one full of copies, and in one the cut lies below the last clusters.
    groups = {
        "skewed": np.exp(rng.normal(size=(1500, 2))),
        "copies": np.round(rng.normal(size=(1500, 2)), 1),
        "deep": np.concatenate([rng.normal(size=(700, 2)), [[1e4, 1e4]] * 2]),
    }
    df = _frame(spark, [(g, k, *map(float, p)) for g, x in groups.items() for k, p in enumerate(x)])
    whole, tree = [], rounds._tree
    monkeypatch.setattr(rounds, "_tree", lambda large, *args: whole.extend(r.g for r in large.select("g").distinct().collect()) or tree(large, *args))
    one = clustering.cluster_groups(df, "g", ["k"], ["a", "b"], max_group_points=None).toPandas()
    many = clustering.cluster_groups(df, "g", ["k"], ["a", "b"], max_group_points=600).toPandas()
    assert _sorted(one, ["g", "k"]).label.tolist() == _sorted(many, ["g", "k"]).label.tolist()
    assert whole == ["deep"]
