"""Map and code tables against pandas joins of the same rows."""

import pandas as pd

from panelhac.functions.palette import MAP_COLOURS
from panelhac.plans import panel, prepare
from tests.helpers import data_dir


def _codes(base):
    return pd.read_parquet(f"{base}/area_codes.parquet"), pd.read_parquet(f"{base}/name_overrides.parquet")


def test_cluster_map_table(spark):
    base = data_dir("sf0.01")
    labelled = panel.job_rows(panel.panel_points(spark, base)).toPandas()
    codes = panel.resolve_area_codes(spark, base).toPandas()
    world = pd.read_parquet(f"{base}/world_areas.parquet")
    world = world[(world.pop_est > 0) & (world.name != "Antarctica")]
    exp = labelled.merge(codes[codes.alpha_3.notna()], on="country").merge(
        world[["iso_a3", "name"]].rename(columns={"name": "map_name"}), left_on="alpha_3", right_on="iso_a3"
    )
    k = labelled.groupby("year").label.max() + 1
    exp["n_clusters"] = exp.year.map(k)
    exp["colour"] = exp.label.map(lambda v: MAP_COLOURS[v % 10])
    cols = ["year", "country", "iso_a3", "map_name", "label", "colour", "n_clusters"]
    got = panel.cluster_map_table(spark, base).toPandas()
    assert sorted(map(tuple, got[cols].values.tolist())) == sorted(map(tuple, exp[cols].values.tolist()))
    sizes = panel.cluster_sizes(spark, base).toPandas().set_index(["year", "label"]).n_rows.sort_index()
    assert (sizes.values == exp.groupby(["year", "label"]).size().sort_index().values).all()


def test_end_to_end_map_uses_prepared_rows(spark):
    base = data_dir("sf0.001")
    rows = prepare.wide_to_clusters(spark, base).toPandas()
    got = prepare.end_to_end_map_table(spark, base).toPandas()
    assert set(got.country) <= set(rows.country)
    assert (got.n_clusters >= got.label + 1).all()
