"""Jobs that build the panel from the two wide indicator tables, and their checks.

The emissions side is the unpivoted emissions table with zero cells dropped
and gaps filled; the output side keeps listed areas (or every row, for the
variant with groups), rescales by 1/10,000, drops zeros, fills and drops what
is still missing.  The sides are joined on exact name and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lookup, preparation, report
from ..operators.fill import forward_fill_global as fill_down
from ..session import saved, scratch_path, table_path
from ..sources import results
from ..sources.wide import read_wide, unpivot_years
from .panel import JOB_YEARS, LABELLED_COLUMNS, POINT_ORDER, FEATURES, map_rows
from .tables import emission_wide, output_wide, table
from ..operators import clustering

PREVIEW_YEAR = 2010


def count_missing(spark: SparkSession, base: str) -> DataFrame:
    """Missing cells (null or NaN) per column of both wide tables, plus totals."""
    e = preparation.count_missing(table(spark, base, "emission_wide"), "emission_wide")
    o = preparation.count_missing(table(spark, base, "output_wide"), "output_wide")
    return e.unionByName(o)


def unpivot_emissions(spark: SparkSession, base: str) -> DataFrame:
    """The emissions table in long form, missing cells kept."""
    return unpivot_years(emission_wide(spark, base), "country_name", "co2")


def drop_zero_cells(spark: SparkSession, base: str) -> DataFrame:
    """Long emissions without the cells written as zero."""
    return preparation.drop_zero_cells(unpivot_emissions(spark, base), "co2")


def forward_fill(spark: SparkSession, base: str) -> DataFrame:
    """Long emissions with gaps filled from the same area's earlier years."""
    return preparation.fill_series(drop_zero_cells(spark, base), "co2", "entity")


def forward_fill_global(spark: SparkSession, base: str) -> DataFrame:
    """Long emissions filled down the whole table sorted by area and year."""
    return preparation.fill_series(drop_zero_cells(spark, base), "co2", "global")


def _listed_output(spark: SparkSession, base: str) -> DataFrame:
    return lookup.filter_known_codes(output_wide(spark, base), table(spark, base, "area_codes"))


def prepare_gdp_series(spark: SparkSession, base: str) -> DataFrame:
    """Output per head of listed areas: long, zeros dropped, rescaled, filled, complete."""
    return preparation.output_series(_listed_output(spark, base))


def prepare_gdp_series_with_groups(spark: SparkSession, base: str) -> DataFrame:
    """As ``prepare_gdp_series`` but keeping group rows and unlisted areas."""
    return preparation.output_series(output_wide(spark, base))


def unknown_code_rows(spark: SparkSession, base: str) -> DataFrame:
    """Output rows the code filter removes."""
    return lookup.unknown_code_rows(output_wide(spark, base), table(spark, base, "area_codes"))


def series_join_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which (area, year) pairs exist in one series only."""
    left = forward_fill_global(spark, base).select("country_name", "year")
    right = prepare_gdp_series(spark, base).select("country_name", "year")
    cov = preparation.pair_coverage(left, right, ["country_name", "year"])
    return cov.select(F.col("country_name").alias("country"), "year", "side", "n_left", "n_right")


def build_panel(emission: DataFrame, output: DataFrame, area_codes: DataFrame | None, scope: str = "global") -> DataFrame:
    """The panel ``index, country, year, co2, gdp`` from two wide tables.

    ``area_codes=None`` keeps every output row (groups and unlisted areas).
    """
    if area_codes is not None:
        output = lookup.filter_known_codes(output, area_codes)
    co2 = preparation.emission_series(emission, scope)
    gdp = preparation.output_series(output, scope)
    return preparation.join_series(co2, gdp)


def run_prepare_panel(spark: SparkSession, emission_path: str, output_path: str, codes_path: str | None,
                      panel_out: str, fmt: str = "parquet", scope: str = "global"):
    """The preparation job: read both wide tables, profile missing cells, build and
    write the panel as one headed CSV folder.  Returns ``(panel, missing_counts)``."""
    emission = read_wide(spark, emission_path, fmt)
    output = read_wide(spark, output_path, fmt)
    raw_e = spark.read.parquet(emission_path) if fmt == "parquet" else emission
    raw_o = spark.read.parquet(output_path) if fmt == "parquet" else output
    missing = preparation.count_missing(raw_e, "emission_wide").unionByName(
        preparation.count_missing(raw_o, "output_wide")
    )
    options = results.TEXT_OPTIONS | {"header": "true"} if fmt == "csv" else {}
    codes = spark.read.options(**options).format(fmt).load(codes_path) if codes_path else None
    panel = build_panel(emission, output, codes, scope)
    results.write_panel_csv(panel, panel_out)
    missing.write.mode("overwrite").option("header", True).csv(f"{panel_out.rstrip('/')}-missing")
    return panel, missing


def prepare_panel(spark: SparkSession, base: str) -> DataFrame:
    """Listed-areas panel; the job also writes it as CSV into a fresh folder."""
    panel, _ = run_prepare_panel(
        spark, table_path(base, "emission_wide"), table_path(base, "output_wide"),
        table_path(base, "area_codes"), scratch_path(spark, "panel-csv"),
    )
    return panel


def prepare_panel_with_groups(spark: SparkSession, base: str) -> DataFrame:
    """Panel that keeps group rows and unlisted areas; also written as CSV."""
    panel, _ = run_prepare_panel(
        spark, table_path(base, "emission_wide"), table_path(base, "output_wide"), None,
        scratch_path(spark, "panel-groups-csv"),
    )
    return panel


def _panel(spark: SparkSession, base: str, with_codes: bool = True, scope: str = "global") -> DataFrame:
    codes = table(spark, base, "area_codes") if with_codes else None
    return build_panel(emission_wide(spark, base), output_wide(spark, base), codes, scope)


def prepare_panel_entity_fill(spark: SparkSession, base: str) -> DataFrame:
    """Listed-areas panel filled only within each area."""
    return _panel(spark, base, scope="entity")


def prepared_year_points(spark: SparkSession, base: str, year: int = PREVIEW_YEAR) -> DataFrame:
    """The prepared panel's points of one year, as the preparation's check plot shows."""
    return _panel(spark, base).where(F.col("year") == year).select("country", "co2", "gdp")


def cluster_prepared(panel: DataFrame, years=JOB_YEARS) -> DataFrame:
    """Cluster each year of a prepared panel, points ordered by country then index."""
    kept = panel.where(F.col("year").between(*years))
    return clustering.cluster_groups(kept, "year", ["country", "index"], FEATURES).select(*LABELLED_COLUMNS)


def wide_to_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Wide tables straight to yearly cluster labels."""
    return cluster_prepared(_panel(spark, base))


def group_panel_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Yearly clusters of the panel that keeps group rows."""
    return cluster_prepared(_panel(spark, base, with_codes=False))


def end_to_end_map_table(spark: SparkSession, base: str) -> DataFrame:
    """Wide tables to the cluster map table in one job."""
    return map_rows(spark, base, saved(wide_to_clusters(spark, base), "labelled"))


def group_placement(spark: SparkSession, base: str) -> DataFrame:
    """Regions, income groups and unlisted areas, each in its year's nearest cluster of areas.

    The placed rows do not shape the clusters.
    """
    areas = saved(_panel(spark, base), "panel")
    groups = _panel(spark, base, with_codes=False).where(F.col("year").between(*JOB_YEARS))
    groups = groups.join(areas.select("country").distinct(), "country", "left_anti")
    points = groups.select("index", "country", "year", "co2", "gdp")
    return report.nearest_clusters(points, saved(cluster_prepared(areas), "labelled"), FEATURES)


def _traced(wide: DataFrame, value: str, divisor: float | None = None) -> DataFrame:
    """A filled series with the area and year that each value was measured in."""
    long = preparation.long_series(wide, value, divisor)
    measured = F.struct(value, F.col("country_name").alias("country"), "year")
    long = long.withColumn("_from", F.when(F.col(value).isNotNull(), measured))
    filled = fill_down(long, "_from", preparation.series_order(value)).where(F.col("_from").isNotNull())
    return filled.select(
        F.col("country_name").alias("country"), "year", f"_from.{value}",
        F.col("_from.country").alias(f"{value}_from_country"), F.col("_from.year").alias(f"{value}_from_year"),
    )


def fill_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the panel with the area and year that its two values were measured in."""
    listed = _listed_output(spark, base).drop("code")
    co2 = _traced(emission_wide(spark, base), "co2")
    return co2.join(_traced(listed, "gdp", preparation.OUTPUT_DIVISOR), ["country", "year"])
