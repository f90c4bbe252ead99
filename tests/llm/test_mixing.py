"""Targets and rates of the source mix against plain Python on small invented sources."""

import numpy as np
import pytest

from panelhac.llm import mixing


def shared(sizes, weights, ceiling):
    """Targets by filling up: whoever is over its ceiling gets that, the others share the rest anew."""
    held = {}
    while True:
        free = [i for i in range(len(sizes)) if i not in held]
        rest = sum(sizes) - sum(held.values())
        level = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = [i for i in free if level[i] > ceiling * sizes[i]]
        if not over:
            return [held.get(i, level.get(i)) for i in range(len(sizes))]
        held |= {i: ceiling * sizes[i] for i in over}


@pytest.mark.parametrize("sizes", [[10, 500, 90, 7], [1000, 10, 10, 10], [5], [30, 30, 30]])
def test_targets(spark, sizes):
    names = [*"abc"[: len(sizes) - 1], None]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    want = shared(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3)
    assert [found[n] for n in names] == pytest.approx(want)


def test_rates_are_exponential_in_length_and_meet_the_target(spark):
    """Sources with very long documents, cut, kept, grown and grown as far as allowed."""
    rng = np.random.default_rng(4)
    ratios = [0.02, 0.5, 1.0, 1.7, 2.9, 3.0]
    x = [np.append(rng.integers(1, 300, 400), [5_000, 90_000]) / 300.0 for _ in ratios]
    rows = [(i, float(v), r, 2) for i, r in enumerate(ratios) for v in x[i]]
    found = mixing.balanced_rates(spark.createDataFrame(rows, "source_id long, x double, ratio double, n long"), 3).collect()
    b = {r.source_id: r.b for r in found}
    for i, ratio in enumerate(ratios):
        rate = lambda at: np.exp(np.minimum(at * x[i], np.log(3)))
        low, high = sorted([0.0, np.log(ratio) / x[i].min()])
        for _ in range(200):
            middle = (low + high) / 2
            short = (x[i] * rate(middle)).sum() < ratio * x[i].sum()
            low, high = (middle, high) if short else (low, middle)
        assert (x[i] * rate(b[i])).sum() == pytest.approx(ratio * x[i].sum(), rel=1e-5)
        assert rate(b[i]) == pytest.approx(rate(high), abs=0.02)


def test_copies_follow_length(spark):
    """A source that is cut loses its long documents first, and still meets its target."""
    rng = np.random.default_rng(6)
    sizes = {s: rng.integers(1, 200, 600) for s in "abc"}
    sizes["b"] = np.append(sizes["b"] * 4, 30_000)
    docs = [(s, "w " * int(n)) for s in "abc" for n in sizes[s]]
    docs = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "doc_id long, source string, text string")
    rows = mixing.mixed_copies(docs).toPandas()
    for target, part in rows.groupby("target"):
        assert (part["copies"] * part["size"]).sum() == pytest.approx(target, rel=0.01)
        if target < part["source_size"].iloc[0]:
            middle = part["size"].median()
            assert part[part["size"] > middle]["copies"].mean() < part[part["size"] <= middle]["copies"].mean()
