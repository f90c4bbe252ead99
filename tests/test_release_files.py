"""The files that preparation writes, and tables stored as folders of part files."""

import glob

from panelhac.plans.ingest import panel_ingest_stream
from panelhac.plans.prepare import run_prepare_panel, wide_to_clusters
from panelhac.plans.release import run_csv_release
from panelhac.session import table_path
from panelhac.sources.results import WRITE_OPTIONS
from tests.helpers import data_dir


def test_panel_file_starts_with_the_release_header(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path / "panel")
    run_prepare_panel(
        spark, table_path(base, "emission_wide"), table_path(base, "output_wide"), table_path(base, "area_codes"), out
    )
    with open(sorted(glob.glob(f"{out}/*.csv"))[0]) as f:
        assert f.readline() == ",Country Name,Year,Co2,Gdp\n"
    counts = spark.read.option("header", True).csv(f"{out}-missing")
    assert {r.table_name if "table_name" in counts.columns else r[0] for r in counts.collect()} == {
        "emission_wide", "output_wide"
    }


def test_stream_reads_single_files_and_folders_alike(spark, tmp_path):
    base = data_dir("sf0.001")
    single = sorted(panel_ingest_stream(spark, base).collect())
    spark.read.parquet(table_path(base, "panel_text")).repartition(3).write.parquet(str(tmp_path / "panel_text.parquet"))
    assert single and sorted(panel_ingest_stream(spark, str(tmp_path)).collect()) == single


def test_release_through_csv_files_changes_no_value(spark, tmp_path):
    base, names = str(tmp_path / "tables"), ("emission_wide", "output_wide", "area_codes")
    plain = spark.read.parquet(table_path(data_dir("sf0.001"), "area_codes")).limit(4).collect()
    odd = dict(zip([r["alpha_3"] for r in plain], ['Isle, "Far"', " Côte d'Or ", "back\\slash", ""]))
    for name in names:
        df = spark.read.parquet(table_path(data_dir("sf0.001"), name))
        if name == "output_wide":  # names made up for the test
            made_up = [(code, country) for code, country in odd.items()]
            extra = df.where("code is not null").limit(1).drop("country_name", "code").crossJoin(
                spark.createDataFrame(made_up, "code string, country_name string"))
            df = df.unionByName(extra)
        if name == "emission_wide":
            extra = df.limit(1).drop("country_name").crossJoin(
                spark.createDataFrame([(c,) for c in odd.values()], "country_name string"))
            df = df.unionByName(extra)
        df.write.parquet(table_path(base, name))
        spark.read.parquet(table_path(base, name)).write.options(**WRITE_OPTIONS).csv(f"{base}/{name}-csv")
    want = sorted(wide_to_clusters(spark, base).select("country", "year", "co2", "gdp", "label").collect())
    for _ in range(2):  # a second run replaces the first
        got = run_csv_release(spark, *(f"{base}/{name}-csv" for name in names), str(tmp_path / "out"))
        assert sorted(got.collect()) == want
    assert set(odd.values()) <= {r.country for r in want}
