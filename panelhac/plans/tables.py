"""Loading the input tables of a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path
from ..sources.panel_text import read_panel_text, valid_rows
from ..sources.wide import read_wide


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def panel_lines(spark: SparkSession, base: str) -> DataFrame:
    """The panel text lines as five string columns."""
    return read_panel_text(spark, table_path(base, "panel_text"))


def panel_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid panel rows: ``index, country, year, co2, gdp``."""
    return valid_rows(panel_lines(spark, base))


def emission_wide(spark: SparkSession, base: str) -> DataFrame:
    return read_wide(spark, table_path(base, "emission_wide"))


def output_wide(spark: SparkSession, base: str) -> DataFrame:
    return read_wide(spark, table_path(base, "output_wide"))
