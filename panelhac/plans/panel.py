"""Jobs over the released panel text: parsing, per-year clustering and its reports.

Every function takes ``(spark, base)`` where ``base`` is a folder of parquet
tables, and returns a DataFrame.  Points of a year are the valid panel rows
ordered by country (code point), index, co2 and gdp; features are
``(co2, gdp)`` unscaled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering, lookup, report, tracks
from ..operators.closest import closest_pairs
from ..operators.ordering import positions
from ..operators.revisions import revised_values
from ..operators.suggestions import suggested_codes
from ..session import saved, scratch_path, table_path
from ..sources import panel_text, releases, results
from .tables import panel_lines, panel_points, table

POINT_ORDER = ["country", "index", "co2", "gdp"]
FEATURES = ["co2", "gdp"]
JOB_YEARS = (1965, 2018)
LABELLED_COLUMNS = ["index", "country", "year", "co2", "gdp", "label"]
JOB_COLUMNS = ["country", "year", "co2", "gdp", "label"]


def parse_panel_text(spark: SparkSession, base: str) -> DataFrame:
    """Every panel line with lenient typed columns; nothing dropped."""
    return panel_text.parse_panel(panel_lines(spark, base))


def panel_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot become points, with the first failing check."""
    return panel_text.quarantine(panel_lines(spark, base))


def index_panel_rows(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows numbered 0 .. n-1 within each year in point order."""
    rows = positions(panel_points(spark, base), POINT_ORDER, group_cols=["year"], name="row_id")
    return rows.select("year", "row_id", "index", "country", "co2", "gdp")


def group_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows per year."""
    return clustering.group_sizes(panel_points(spark, base), "year")


def dendrogram(spark: SparkSession, base: str) -> DataFrame:
    """Each year's full merge tree."""
    return clustering.dendrogram(panel_points(spark, base), "year", POINT_ORDER, FEATURES)


def node_members(spark: SparkSession, base: str) -> DataFrame:
    """Every tree node with every point below it."""
    return clustering.node_members(panel_points(spark, base), "year", POINT_ORDER, FEATURES)


def auto_cut(spark: SparkSession, base: str) -> DataFrame:
    """Each year's automatic cut: label, node and size."""
    return clustering.auto_cut(panel_points(spark, base), "year", POINT_ORDER, FEATURES)


def best_first_merge(spark: SparkSession, base: str) -> DataFrame:
    """Each year's closest pair of points, the first merge of its tree."""
    return closest_pairs(panel_points(spark, base), "year", POINT_ORDER, FEATURES, "country")


def label_points(points: DataFrame, leaf_cut: str = "split") -> DataFrame:
    """Cluster every year of a panel: ``index, country, year, co2, gdp, label``."""
    return clustering.cluster_groups(
        points, "year", POINT_ORDER, FEATURES, keep_cols=["index", "country", "year", "co2", "gdp"], leaf_cut=leaf_cut
    ).select(*LABELLED_COLUMNS)


def cluster_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Every valid row with its cluster, each year clustered separately."""
    return label_points(panel_points(spark, base))


def cluster_reference_cut(spark: SparkSession, base: str) -> DataFrame:
    """As ``cluster_by_period`` but with the original cut, which drops rows when a
    single point joins a year's tree last."""
    return label_points(panel_points(spark, base), leaf_cut="reference")


def pooled_panel_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All area-years of the job's years as one group, so that a label means the same in every year."""
    points = panel_points(spark, base).where(F.col("year").between(*JOB_YEARS)).withColumn("pool", F.lit(0))
    order = ["country", "year", "index", "co2", "gdp"]
    return clustering.cluster_groups(points, "pool", order, FEATURES, keep_cols=LABELLED_COLUMNS[:-1])


def job_rows(points: DataFrame, years=JOB_YEARS) -> DataFrame:
    """The clustering job's labelled rows: years in range, clustered per year."""
    kept = points.where(F.col("year").between(*years))
    return label_points(kept).select(*JOB_COLUMNS)


def run_panel_clustering(spark: SparkSession, panel_path: str, output_root: str, fmt: str = "parquet", years=JOB_YEARS) -> DataFrame:
    """The clustering job: panel text in, one headed CSV folder per year out.

    Folders hold ``country, year, co2, gdp, label``, and invalid lines lie beside
    them with their reason.  A run replaces all that earlier ones have published in
    ``output_root``, in one step at its end; see ``releases``.  Returns the rows
    that a reader finds.
    """
    raw = panel_text.read_panel_text(spark, panel_path, fmt)
    panel_text.quarantine(raw).write.parquet(f"{output_root.rstrip('/')}/quarantine-{uuid.uuid4().hex}")
    releases.publish(job_rows(panel_text.valid_rows(raw), years), output_root)
    return releases.read_published(spark, output_root)


def panel_clustering_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the clustering job into a fresh folder and return what it wrote."""
    return run_panel_clustering(spark, table_path(base, "panel_text"), scratch_path(spark, "panel-clustering"))


def release_update(spark: SparkSession, base: str) -> DataFrame:
    """Publish the earlier release, then the one that followed it, to one place; return what readers find."""
    out = scratch_path(spark, "panel-releases")
    run_panel_clustering(spark, table_path(base, "panel_text"), out)
    return run_panel_clustering(spark, table_path(base, "panel_next"), out)


def panel_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every value of the panel that the next release changed, added or withdrew."""
    earlier, later = (panel_text.parse_panel(panel_text.read_panel_text(spark, table_path(base, name)))
                      for name in ("panel_text", "panel_next"))
    return revised_values(earlier, later, ["country", "year"], FEATURES)


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    """The job's rows, written once so that reports which read them twice do not cluster twice."""
    return saved(job_rows(panel_points(spark, base)), "labelled")


def cluster_counts(spark: SparkSession, base: str) -> DataFrame:
    """Points and clusters per year of the job's rows."""
    return report.cluster_counts(_labelled(spark, base))


def _stats(spark: SparkSession, base: str) -> DataFrame:
    return report.cluster_stats(_labelled(spark, base), FEATURES)


def cluster_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Per year and label: points and mean co2 and gdp."""
    return _stats(spark, base).select("year", "label", "n_points", "co2_mean", "gdp_mean")


def cluster_sse(spark: SparkSession, base: str) -> DataFrame:
    """Per year and label: total squared error about the cluster mean."""
    return _stats(spark, base).select("year", "label", "sse")


def cluster_pair_costs(spark: SparkSession, base: str) -> DataFrame:
    """Per year, the linkage cost of merging every pair of final clusters."""
    return report.cluster_pair_costs(_stats(spark, base), FEATURES)


def resolve_area_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code of every panel area name, with the step that matched it."""
    return lookup.resolve_codes(panel_points(spark, base), table(spark, base, "area_codes"), table(spark, base, "name_overrides"))


def unresolved_areas(spark: SparkSession, base: str) -> DataFrame:
    """Panel area names without a code and their valid row counts."""
    points = panel_points(spark, base)
    codes = lookup.resolve_codes(points, table(spark, base, "area_codes"), table(spark, base, "name_overrides"))
    return lookup.unresolved_names(points, codes)


def area_code_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """The three likeliest codes for each panel area name without one, for completing the overrides by hand."""
    return suggested_codes(unresolved_areas(spark, base), table(spark, base, "area_codes"))


def filter_world_areas(spark: SparkSession, base: str) -> DataFrame:
    """Map rows that can be drawn."""
    return lookup.filter_world(table(spark, base, "world_areas"))


def audit_join_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Map codes against resolved panel codes, tagged by side."""
    world = lookup.filter_world(table(spark, base, "world_areas"))
    return lookup.code_coverage(world, resolve_area_codes(spark, base))


def map_rows(spark: SparkSession, base: str, labelled: DataFrame) -> DataFrame:
    codes = lookup.resolve_codes(labelled, table(spark, base, "area_codes"), table(spark, base, "name_overrides"))
    world = lookup.filter_world(table(spark, base, "world_areas"))
    return report.map_table(labelled, codes, world)


def cluster_map_table(spark: SparkSession, base: str) -> DataFrame:
    """Rows each yearly cluster map draws, with colour and the year's cluster count."""
    return map_rows(spark, base, _labelled(spark, base))


def cluster_flows(spark: SparkSession, base: str) -> DataFrame:
    """How many areas pass from each cluster to each cluster of the next year."""
    return report.cluster_flows(_labelled(spark, base))


def cluster_tracks(spark: SparkSession, base: str) -> DataFrame:
    """An identity for each cluster that lasts over the years, for maps that keep their colours."""
    labelled = _labelled(spark, base)
    return tracks.cluster_tracks(labelled.select("year", "label").distinct(), report.cluster_flows(labelled))


def cluster_error_curve(spark: SparkSession, base: str) -> DataFrame:
    """Each year's remaining error at every number of clusters, and which number the automatic cut chose."""
    return clustering.error_curve(panel_points(spark, base), "year", POINT_ORDER, FEATURES)


def cluster_population(spark: SparkSession, base: str) -> DataFrame:
    """Mapped areas, people and output per year, continent and cluster."""
    labelled = _labelled(spark, base)
    codes = lookup.resolve_codes(labelled, table(spark, base, "area_codes"), table(spark, base, "name_overrides"))
    return report.cluster_population(labelled, codes, lookup.filter_world(table(spark, base, "world_areas")))


def cluster_quality(spark: SparkSession, base: str) -> DataFrame:
    """How much of each year's spread its clusters explain, and how well they are separated."""
    return report.cluster_quality(_labelled(spark, base), FEATURES)


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Mapped rows per year and label."""
    return report.cluster_sizes(cluster_map_table(spark, base))


def cluster_scatter_table(spark: SparkSession, base: str) -> DataFrame:
    """Points of each yearly scatter plot, label as text, ordered by year and label."""
    return report.scatter_table(_labelled(spark, base))


def read_period_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Write the job's rows in both folder layouts and read all ``*.csv`` back."""
    rows = _labelled(spark, base)
    root = scratch_path(spark, "period-outputs")
    staged = f"{root}/rows"
    rows.write.parquet(staged)
    rows = spark.read.parquet(staged)
    results.write_csv_year(rows, f"{root}/csv_year")
    results.write_partitioned(rows, f"{root}/partitioned", "year")
    a = results.read_csv_year(spark, f"{root}/csv_year").select(F.lit("csv_year").alias("layout"), *JOB_COLUMNS)
    b = results.read_partitioned(spark, f"{root}/partitioned").select(F.lit("partitioned").alias("layout"), *JOB_COLUMNS)
    return a.unionByName(b)
