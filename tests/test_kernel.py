"""The per-group kernel against worked examples and a brute-force reference."""

import itertools
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelhac.operators.agglomerate import agglomerate, agglomerate_weighted, cut_roots, leaf_labels
from tests import reference_tree as ref


def line(xs):
    return np.column_stack([np.asarray(xs, float), np.zeros(len(xs))])


# Worked examples: points on a line, expected merges, labels with the default
# cut and with the original cut (None marks a dropped row).
EXAMPLES = [
    ([0, 2, 5, 20, 25], [(0, 1, 2.0), (3, 4, 12.5), (2, 5, 38 / 3), (6, 7, 513.2)], [2, 2, 1, 0, 0], [2, 2, 1, 0, 0]),
    ([0, 1, 10, 11], [(0, 1, 0.5), (2, 3, 0.5), (4, 5, 101.0)], [0, 0, 1, 2], [0, 0, 1, 2]),
    ([1, 1, 1, 1], [(0, 1, 0.0), (2, 3, 0.0), (4, 5, 0.0)], [0, 0, 1, 2], [0, 0, 1, 2]),
    ([0, 100, 1, 3], [(0, 2, 0.5), (3, 4, 14 / 3), (1, 5, 7306.0)], [1, 0, 1, 1], [1, 0, None, None]),
    ([0, 4], [(0, 1, 8.0)], [0, 1], [0, None]),
    ([7], [], [0], [0]),
]


@pytest.mark.parametrize("xs,expected,split,reference", EXAMPLES)
def test_worked_examples(xs, expected, split, reference):
    tree = agglomerate(line(xs))
    got = [(int(a), int(b), float(c)) for a, b, c in zip(tree.left, tree.right, tree.cost)]
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert np.allclose([g[2] for g in got], [e[2] for e in expected])
    assert leaf_labels(tree, cut_roots(tree, "split")).tolist() == split
    lab = leaf_labels(tree, cut_roots(tree, "reference")).tolist()
    assert [None if v < 0 else v for v in lab] == reference


def test_total_error_not_increase():
    # Textbook Ward would merge (2, 5) second here; the total-error linkage merges (3, 4).
    tree = agglomerate(line([0, 2, 5, 20, 25]))
    assert (int(tree.left[1]), int(tree.right[1])) == (3, 4)


def brute(x):
    """Pure-Python greedy tree from SSE of explicit point sets."""
    n = len(x)
    clusters = {i: [i] for i in range(n)}
    out = []
    for s in range(n - 1):
        best = None
        for a, b in itertools.combinations(sorted(clusters), 2):
            c = ref.sse(x[clusters[a] + clusters[b]])
            if best is None or c < best[0] - 1e-9 or (abs(c - best[0]) <= 1e-9 and (a, b) < best[1:]):
                best = (c, a, b)
        c, a, b = best
        clusters[n + s] = clusters.pop(a) + clusters.pop(b)
        out.append((a, b, c))
    return out


# Points on a quarter grid: equal costs are exactly equal and distinct costs
# differ by far more than rounding, so the brute force can compare with a tolerance.
coord = st.integers(-200, 200).map(lambda v: v / 4)
points = st.integers(1, 12).flatmap(lambda n: st.lists(st.tuples(coord, coord), min_size=n, max_size=n))


@settings(max_examples=150, deadline=None)
@given(points, st.data())
def test_kernel_matches_brute_force(pts, data):
    x = np.asarray(pts, float)
    # Repeat some points so that zero-cost ties are common.
    if len(x) > 2 and data.draw(st.booleans()):
        idx = data.draw(st.lists(st.integers(0, len(x) - 1), min_size=1, max_size=len(x)))
        x[idx] = x[0]
    tree = agglomerate(x)
    exp = brute(x)
    assert [(int(a), int(b)) for a, b in zip(tree.left, tree.right)] == [(a, b) for a, b, _ in exp]
    assert np.allclose(tree.cost, [c for _, _, c in exp], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("seed,n,d", [(0, 200, 2), (1, 300, 2), (2, 120, 5), (3, 150, 64)])
def test_kernel_matches_matrix_reference(seed, n, d):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[rng.integers(0, n, 10)] = x[0]
    tree = agglomerate(x)
    exp = ref.greedy_tree(x)
    assert [(int(a), int(b)) for a, b in zip(tree.left, tree.right)] == [(a, b) for a, b, _, _ in exp]
    assert tree.size.tolist() == [s for _, _, s, _ in exp]
    assert np.allclose(tree.cost, [c for *_, c in exp], rtol=1e-9, atol=1e-12)
    for leaf_cut in ("split", "reference"):
        assert leaf_labels(tree, cut_roots(tree, leaf_cut)).tolist() == ref.labels(exp, n, leaf_cut)


def test_laws():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 2))
    tree = agglomerate(x)
    assert len(tree.left) == 399
    assert np.all(np.diff(tree.cost) >= -1e-9 * np.abs(tree.cost[1:]))
    assert np.isclose(tree.cost[-1], ref.sse(x))
    lab = leaf_labels(tree, cut_roots(tree))
    k = lab.max() + 1
    assert set(lab.tolist()) == set(range(k)) and k >= 3


def test_outlier_does_not_blur_close_costs():
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(size=(80, 2)), [[3e7, -2e7]]])
    tree = agglomerate(x)
    alone = agglomerate(x[:-1])
    # The outlier joins last; all merges before it are those of the close points alone.
    place = lambda node: np.where(node >= 80, node + 1, node)
    assert tree.left[:-1].tolist() == place(alone.left).tolist()
    assert tree.right[:-1].tolist() == place(alone.right).tolist()
    assert np.all(np.diff(tree.cost) >= 0)


def test_rejects_non_finite():
    with pytest.raises(ValueError):
        agglomerate(np.array([[0.0, 1.0], [np.nan, 2.0]]))


def test_input_not_modified():
    x = np.array([[3.0], [1.0], [2.0]])
    before = x.copy()
    agglomerate(x)
    assert np.array_equal(x, before)


@pytest.mark.parametrize("kind", ["normal", "skewed", "copies", "grid", "gaps"])
def test_many_points_give_the_same_tree_as_comparing_all(kind):
    rng = np.random.default_rng(4)
    x = {
        "normal": rng.normal(size=(900, 2)), "skewed": np.exp(3 * rng.normal(size=(900, 3))),
        "copies": rng.integers(0, 12, size=(700, 2)) * 1.0, "grid": rng.permutation(np.argwhere(np.ones((30, 30))) * [0.1, 0.3]),
        "gaps": np.arange(600.0)[:, None] ** 2,
    }[kind]
    few, many = agglomerate_weighted(x), agglomerate(x)
    assert [few.left.tolist(), few.right.tolist(), few.size.tolist()] == [many.left.tolist(), many.right.tolist(), many.size.tolist()]
    assert np.allclose(few.cost, many.cost, rtol=1e-9)


def test_time_grows_with_the_points():
    x = np.exp(np.random.default_rng(6).normal(size=(60_000, 2)))
    start = time.process_time()
    assert agglomerate(x).size[-1] == len(x)
    assert time.process_time() - start < 20
