"""Streaming jobs over a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path, table_path
from ..streaming.ingest import run_ingest
from ..streaming.live import run_live_clusters
from .panel import JOB_YEARS, label_points


def panel_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the panel lines into a typed panel table (and a quarantine) in a fresh
    folder, and return the panel table once every line has been read."""
    root = scratch_path(spark, "panel-ingest")
    # As a pattern the path may be one file or a folder of part files.
    panel = run_ingest(
        spark, table_path(base, "panel_tex[t]"), f"{root}/panel", f"{root}/quarantine", f"{root}/checkpoints"
    )
    return panel.select("index", "country", "year", "co2", "gdp")


def live_panel_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Stream the panel lines, keep each year's clusters current, and return them once every line has been read."""
    root = scratch_path(spark, "live-clusters")
    return run_live_clusters(spark, table_path(base, "panel_tex[t]"), root, label_points, JOB_YEARS)
