"""The whole release through files, as its users run it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .panel import run_panel_clustering
from .prepare import run_prepare_panel


def run_csv_release(spark: SparkSession, emission_csv: str, output_csv: str, codes_csv: str, out: str) -> DataFrame:
    """Indicator CSV files in, panel CSV between, one labelled CSV folder per year out.

    Writes ``out/panel`` and ``out/panel-missing``, and publishes the clusters in
    ``out/labelled``, replacing what an earlier run left there.  The clusters
    come from the panel's text lines alone.  Returns the labelled rows read back.
    """
    run_prepare_panel(spark, emission_csv, output_csv, codes_csv, f"{out}/panel", "csv")
    return run_panel_clustering(spark, f"{out}/panel", f"{out}/labelled", "csv")
