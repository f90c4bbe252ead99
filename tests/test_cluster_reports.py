"""Reports on labelled rows against plain Python, and the panel's value tracing."""

import numpy as np
import pytest

from panelhac.operators import report
from panelhac.plans import panel, prepare
from tests.helpers import data_dir

#: Invented points: a repeated row, a cluster of one, a year with one label, and one without spread.
ROWS = [
    ("a", 2000, 0.0, 0.0, 0), ("a", 2000, 0.0, 0.0, 0), ("b", 2000, 1.0, 0.5, 0), ("c", 2000, 9.0, 9.0, 1),
    ("d", 2000, 5.0, 1.0, 2), ("e", 2000, 5.5, 1.0, 2), ("a", 2001, 1.0, 1.0, 0), ("b", 2001, 2.0, 1.0, 0),
    ("c", 2002, 3.0, 3.0, 0), ("d", 2002, 3.0, 3.0, 1),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(ROWS, "country string, year int, co2 double, gdp double, label int")


def test_flows_count_distinct_names(labelled):
    assert [tuple(r) for r in report.cluster_flows(labelled).collect()] == [(2000, 0, 0, 2)]


def test_quality_matches_all_pairs(labelled):
    got = {r.year: r for r in report.cluster_quality(labelled, ["co2", "gdp"]).collect()}
    for year in (2000, 2001, 2002):
        x = np.array([r[2:4] for r in ROWS if r[1] == year])
        label = np.array([r[4] for r in ROWS if r[1] == year])
        far = ((x[:, None] - x[None]) ** 2).sum(axis=2)
        widths = []
        for i, own in enumerate(label):
            same = (label == own) & (np.arange(len(x)) != i)
            b = min((far[i, label == k].mean() for k in set(label) - {own}), default=0)
            a = far[i, same].mean() if same.any() else None
            widths.append((b - a) / max(a, b) if a is not None and max(a, b) else 0)
        total = ((x - x.mean(axis=0)) ** 2).sum()
        within = sum(((x[label == k] - x[label == k].mean(axis=0)) ** 2).sum() for k in set(label))
        assert got[year].n_clusters == len(set(label))
        assert got[year].explained == (pytest.approx(1 - within / total) if total else None)
        assert got[year].silhouette == (pytest.approx(np.mean(widths)) if len(set(label)) > 1 else None)


def test_nearest_cluster_and_ties(spark, labelled):
    points = spark.createDataFrame([(2002, 3.0, 4.0), (2000, 9.0, 8.0), (1999, 1.0, 1.0)], "year int, co2 double, gdp double")
    got = {r.year: (r.label, r.distance) for r in report.nearest_clusters(points, labelled, ["co2", "gdp"]).collect()}
    assert got == {2002: (0, 1.0), 2000: (1, 1.0)}


def test_sources_agree_with_the_fills(spark):
    base = data_dir("sf0.001")
    rows = lambda df: sorted(map(tuple, df.select("country", "year", "co2", "gdp").collect()))
    traced = prepare.fill_provenance(spark, base).cache()
    assert rows(traced) == rows(prepare.prepare_panel(spark, base))
    own = traced.where("co2_from_country = country and gdp_from_country = country")
    assert rows(own) == rows(prepare.prepare_panel_entity_fill(spark, base))


def test_tracks_keep_matched_clusters_together(spark):
    base = data_dir("sf0.001")
    got = {(r.year, r.label): (r.track, r.first_year) for r in panel.cluster_tracks(spark, base).collect()}
    flows, want, tracks = {}, {}, 0
    for r in panel.cluster_flows(spark, base).collect():
        flows.setdefault(r.year, []).append((-r.n_areas, r.label, r.next_label))
    for year in sorted({y for y, _ in got}):
        partner = {}
        for _, label, following in sorted(flows.get(year - 1, [])):
            if label not in partner.values() and following not in partner:
                partner[following] = label
        for label in sorted(k for y, k in got if y == year):
            if label in partner:
                want[year, label] = want[year - 1, partner[label]]
            else:
                want[year, label], tracks = (tracks, year), tracks + 1
    assert tracks > 3 and got == want


def test_error_curve(spark):
    base = data_dir("sf0.001")
    curve = panel.cluster_error_curve(spark, base).toPandas()
    cut = panel.auto_cut(spark, base).toPandas().groupby("year").size()
    sse = panel.cluster_sse(spark, base).toPandas().groupby("year").sse.sum()
    tree = panel.dendrogram(spark, base).toPandas()
    for year, part in curve.groupby("year"):
        part = part.sort_values("k")
        assert part.k.tolist() == list(range(1, len(part) + 1)) and part.sse.iloc[-1] == 0
        assert (part.sse.diff().dropna() <= 1e-12).all()
        assert part.k[part.chosen].tolist() == [cut[year]]
        if len(part) > 1:
            assert np.isclose(part.sse.iloc[0], tree[tree.year == year].cost.max())
        if year in sse.index:
            assert np.isclose(part.sse[part.chosen].iloc[0], sse[year], rtol=1e-7, atol=1e-9)
