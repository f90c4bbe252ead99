"""Cuts, members and closest pairs from distributed plans, against the kernel; the points are made up."""

import numpy as np
import pytest

from panelhac.operators import clustering
from panelhac.operators.agglomerate import agglomerate, cut_roots
from panelhac.operators.closest import closest_pairs
from tests import reference_tree as ref


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    sizes = {"one": 1, "two": 2, "three": 3, "some": 50, "many": 400}
    found = {g: rng.normal(size=(n, 2)).round(2) for g, n in sizes.items()}
    found["apart"] = rng.normal(size=(300, 2))
    found["grid"] = np.array([(i % 9 * 0.1, i // 9 * 0.1) for i in range(81)])
    found["line"] = np.array([(0.0, i * 0.7) for i in range(20)] + [(1e9, 1e9)])
    return found


@pytest.fixture(scope="module")
def points(spark, groups):
    rows = [(g, k, float(a), float(b), f"{g}{k}") for g, x in groups.items() for k, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "g string, k long, a double, b double, name string").repartition(5).cache()


def test_closest_pair_is_first_merge(points, groups):
    got = {r.g: r for r in closest_pairs(points, "g", ["k"], ["a", "b"], "name").collect()}
    assert set(got) == set(groups) - {"one"}
    for g, r in got.items():
        tree = agglomerate(groups[g])
        assert (r.left_id, r.right_id) == (tree.left[0], tree.right[0])
        assert (r.left_name, r.right_name) == (f"{g}{r.left_id}", f"{g}{r.right_id}")
        assert np.isclose(r.cost, tree.cost[0], atol=0)


@pytest.mark.parametrize("most", [None, 100])
def test_cut_and_members(points, groups, most):
    few = points.where("g in ('one', 'two', 'some', 'apart')")
    cuts = clustering.auto_cut(few, "g", ["k"], ["a", "b"], max_group_points=most).toPandas()
    found = clustering.node_members(few, "g", ["k"], ["a", "b"], max_group_points=most).toPandas()
    assert set(found.g) == {"one", "two", "some", "apart"}
    for g, part in found.groupby("g"):
        tree, n = agglomerate(groups[g]), len(groups[g])
        merges = list(zip(tree.left.tolist(), tree.right.tolist()))
        sizes = [1] * n + tree.size.tolist()
        assert np.bincount(part.node_id, minlength=2 * n - 1).tolist() == sizes
        for node in range(0, 2 * n - 1, 7):
            assert sorted(part.member_id[part.node_id == node]) == sorted(ref.leaves_below(merges, n, node))
        own = cuts[cuts.g == g].sort_values("label")
        roots = cut_roots(tree).tolist()
        assert own.label.tolist() == list(range(len(roots))) and own.node_id.tolist() == roots
        assert own["size"].tolist() == [sizes[r] for r in roots]
