"""Per-year clustering queries against the matrix reference, plus their laws."""

import numpy as np
import pandas as pd
import pytest

from panelhac.plans import panel
from tests import reference_tree as ref
from tests.data import by_group, features, valid_points
from tests.helpers import data_dir

FEATURES = ["co2", "gdp"]


@pytest.fixture(scope="module")
def trees():
    """Reference tree of every year of the sf0.01 panel: year -> (points, merges)."""
    pts = valid_points(data_dir("sf0.01"))
    return {int(y): (part, ref.greedy_tree_matrix(features(part, FEATURES))) for y, part in by_group(pts, "year")}


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def _labels_frame(trees, leaf_cut):
    rows = []
    for year, (part, merges) in trees.items():
        lab = ref.labels(merges, len(part), leaf_cut)
        p = part.assign(label=lab)
        rows.append(p[p.label >= 0])
    return pd.concat(rows)[["index", "country", "year", "co2", "gdp", "label"]]


def test_job_rerun_replaces_years(spark, base, tmp_path):
    out = str(tmp_path / "labelled")
    first = panel.run_panel_clustering(spark, f"{base}/panel_text.parquet", out).count()
    again = panel.run_panel_clustering(spark, f"{base}/panel_text.parquet", out).count()
    assert first == again


def test_scatter_table_order(spark, base):
    got = panel.cluster_scatter_table(spark, base).toPandas()
    keys = list(zip(got.year, got.label_text.astype(int)))
    assert keys == sorted(keys)
    assert set(got.label_text.map(lambda s: s.isdigit())) == {True}


def test_read_period_outputs(spark, base):
    job = panel.job_rows(panel.panel_points(spark, base)).toPandas()
    back = panel.read_period_outputs(spark, base).toPandas()
    cols = ["country", "year", "co2", "gdp", "label"]
    expected = sorted(map(tuple, job[cols].values.tolist()))
    for layout in ("csv_year", "partitioned"):
        part = back[back.layout == layout]
        assert sorted(map(tuple, part[cols].values.tolist())) == expected
