"""Nearest centres against a comparison of all pairs, with trees of one and of several levels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelhac.operators.nearest import nearest_centres


def _rows(seed: int):
    """Invented centres in crowds with far outliers and repeats, one group of a single centre, and points around them."""
    rng = np.random.default_rng(seed)
    crowd = np.concatenate([rng.normal(0, 1e-3, (90, 2)), rng.normal(5, 1, (60, 2)), [[1e6, 0.0], [0.0, -1e5]], np.ones((30, 2))])
    centres = [(1, i, x.tolist(), float(i % 5)) for i, x in enumerate(crowd)] + [(2, 7, [1.0, 1.0], 0.5)]
    points = [(1, int(rng.integers(len(crowd))), x.tolist()) for x in np.concatenate([crowd + 1e-4, rng.normal(3, 4, (80, 2))])]
    return centres, points + [(1, None, [0.5, 0.5]), (1, None, [1.0, 1.0]), (2, 7, [0.0, 0.0]), (2, None, [1.0, 0.0]), (3, None, [0.0, 0.0])]


@pytest.mark.parametrize("fanout", [4, 16, 1000])
def test_nearest_centres_match_all_pairs(spark, fanout):
    centres, points = _rows(fanout)
    got = nearest_centres(
        spark.createDataFrame(points, "year int, own long, x array<double>"),
        spark.createDataFrame(centres, "year int, label int, mean array<double>, spread double"),
        "year", 2, lambda square, spread: square + spread, fanout,
    ).select("year", "own", "x", "nearest.*").collect()
    want = []
    for year, own, x in points:
        others = [((x[0] - m[0]) ** 2 + (x[1] - m[1]) ** 2 + s, label) for y, label, m, s in centres if y == year and label != own]
        if others:
            want.append((year, own, x, *min(others)))
    order = lambda r: (r[0], -1 if r[1] is None else r[1], r[2])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_no_centres(spark):
    points = spark.range(3).select(F.lit(1).alias("year"), F.lit(None).cast("long").alias("own"), F.array(F.lit(0.0)).alias("x"))
    none = spark.createDataFrame([], "year int, label int, mean array<double>, spread double")
    assert nearest_centres(points, none, "year", 1, lambda square, _: square).count() == 0
