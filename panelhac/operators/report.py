"""Report tables drawn from labelled rows: counts, centroids, errors, maps and scatters.

All of them are aggregates with partial (map-side) aggregation, or joins of a
labelled table with small per-cluster or per-code tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.palette import label_colour
from ..session import saved
from .nearest import nearest_centres


def cluster_counts(labelled: DataFrame, group: str = "year", label: str = "label") -> DataFrame:
    """Points and clusters per group: ``n_clusters`` is 1 plus the largest label."""
    return labelled.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_points"), (F.max(label) + 1).cast("int").alias("n_clusters")
    )


def cluster_stats(labelled: DataFrame, features: Sequence[str], group: str = "year", label: str = "label") -> DataFrame:
    """Per cluster: ``n_points``, the mean of every feature (``<f>_mean``) and ``sse``.

    The squared error about the mean is ``n * var_pop`` summed over features,
    which Spark aggregates in one numerically stable pass.
    """
    n = F.count(F.lit(1))
    sse = None
    for f in features:
        term = F.var_pop(f) * n
        sse = term if sse is None else sse + term
    return labelled.groupBy(group, label).agg(
        n.alias("n_points"), *[F.avg(f).alias(f"{f}_mean") for f in features], sse.alias("sse")
    )


def cluster_pair_costs(stats: DataFrame, features: Sequence[str], group: str = "year", label: str = "label") -> DataFrame:
    """Cost of merging every pair of clusters ``a < b`` of a group, by the tree's linkage:
    ``sse_a + sse_b + n_a n_b / (n_a + n_b) * |mean_a - mean_b|^2``.

    ``stats`` has one row per cluster, so the self-join is over the cut's few
    clusters, not over points.
    """
    a = stats.select(group, F.col(label).alias("label_a"), *[F.col(c).alias(f"a_{c}") for c in ["n_points", "sse", *[f"{f}_mean" for f in features]]])
    b = stats.select(group, F.col(label).alias("label_b"), *[F.col(c).alias(f"b_{c}") for c in ["n_points", "sse", *[f"{f}_mean" for f in features]]])
    pairs = a.join(b, group).where(F.col("label_a") < F.col("label_b"))
    sq = None
    for f in features:
        d = F.col(f"a_{f}_mean") - F.col(f"b_{f}_mean")
        sq = d * d if sq is None else sq + d * d
    na, nb = F.col("a_n_points").cast("double"), F.col("b_n_points").cast("double")
    cost = F.col("a_sse") + F.col("b_sse") + na * nb / (na + nb) * sq
    return pairs.select(group, "label_a", "label_b", cost.alias("cost"))


def map_table(labelled: DataFrame, codes: DataFrame, world: DataFrame, group: str = "year", name_col: str = "country") -> DataFrame:
    """Rows a yearly cluster map draws.

    Each labelled row takes its name's code, then every drawable map row with
    that code; unmatched rows vanish.  ``n_clusters`` counts all the group's
    labels, mapped or not, and ``colour`` cycles through the palette.
    """
    n_clusters = labelled.groupBy(group).agg((F.max("label") + 1).cast("int").alias("n_clusters"))
    coded = labelled.join(codes.where(F.col("alpha_3").isNotNull()), name_col, "inner")
    drawn = coded.join(
        world.select(F.col("iso_a3"), F.col("name").alias("map_name")), F.col("alpha_3") == F.col("iso_a3"), "inner"
    )
    return drawn.join(n_clusters, group).select(
        group, name_col, "iso_a3", "map_name", "label", label_colour("label").alias("colour"), "n_clusters"
    )


def cluster_sizes(map_rows: DataFrame, group: str = "year") -> DataFrame:
    """Mapped rows per group and label."""
    return map_rows.groupBy(group, "label").agg(F.count(F.lit(1)).alias("n_rows"))


def scatter_table(labelled: DataFrame, x: str = "co2", y: str = "gdp", group: str = "year", name_col: str = "country") -> DataFrame:
    """Points of each yearly scatter plot with the label as text, ordered by group and label."""
    return labelled.orderBy(group, "label").select(
        group, F.col(x).alias("x"), F.col(y).alias("y"), name_col, F.col("label").cast("string").alias("label_text")
    )


def cluster_flows(labelled: DataFrame, group: str = "year", name_col: str = "country") -> DataFrame:
    """How many names pass from each label to each label of the next group value.

    Labels mean nothing across years; this table links them.  A name counts once
    per pair of labels, however many rows it has.
    """
    seen = labelled.select(group, "label", name_col).distinct()
    later = seen.select((F.col(group) - 1).alias(group), F.col("label").alias("next_label"), name_col)
    return seen.join(later, [group, name_col]).groupBy(group, "label", "next_label").agg(F.count("*").alias("n_areas"))


def cluster_population(labelled: DataFrame, codes: DataFrame, world: DataFrame, group: str = "year") -> DataFrame:
    """Mapped areas, people and output per group, continent and label.

    A map row counts once under every label that one of its code's rows has.
    """
    coded = labelled.join(codes, "country").select(group, "label", F.col("alpha_3").alias("iso_a3")).distinct()
    return world.join(coded, "iso_a3").groupBy(group, "continent", "label").agg(
        F.count("*").alias("n_areas"), F.sum("pop_est").alias("population"), F.sum("gdp_md_est").alias("output_md")
    )


def _centres(stats: DataFrame, features: Sequence[str], group: str) -> DataFrame:
    """Clusters as centres: the ``mean`` of the features and ``spread``, the mean squared error about it."""
    mean = F.array(*[f"{f}_mean" for f in features]).alias("mean")
    return stats.select(group, "label", mean, (F.col("sse") / F.col("n_points")).alias("spread"))


def cluster_quality(labelled: DataFrame, features: Sequence[str], group: str = "year") -> DataFrame:
    """Per group: ``n_clusters``, the share of the spread that they explain, and the mean silhouette.

    A row's mean squared distance to the rows of a cluster is its squared
    distance to their mean plus their own mean squared error, so rows are
    compared with clusters and never with each other.
    """
    stats = saved(cluster_stats(labelled, features, group), "clusters")
    rows = labelled.select(group, F.col("label").alias("own"), F.array(*features).alias("x"))
    rows = nearest_centres(rows, _centres(stats, features, group), group, len(features), lambda square, spread: square + spread)
    rows = rows.join(stats.withColumnRenamed("label", "own"), [group, "own"])
    n, gaps = F.col("n_points"), [F.col("x")[i] - F.col(f"{f}_mean") for i, f in enumerate(features)]
    a = (n * sum((gap * gap for gap in gaps), F.lit(0.0)) + F.col("sse")) / F.nullif(n - 1, F.lit(0))
    b = F.col("nearest.away")
    width = F.coalesce((b - a) / F.nullif(F.greatest(a, b), F.lit(0.0)), F.lit(0.0))
    within = stats.groupBy(group).agg(F.count("*").cast("int").alias("n_clusters"), F.sum("sse").alias("_within"))
    spread = sum((F.var_pop(f) * F.count("*") for f in features), F.lit(0.0))
    explained = 1 - F.col("_within") / F.nullif("_spread", F.lit(0.0))
    return (
        within.join(labelled.groupBy(group).agg(spread.alias("_spread")), group)
        .join(rows.groupBy(group).agg(F.avg(width).alias("silhouette")), group, "left")
        .select(group, "n_clusters", explained.alias("explained"), "silhouette")
    )


def nearest_clusters(points: DataFrame, labelled: DataFrame, features: Sequence[str], group: str = "year") -> DataFrame:
    """``points`` with the ``label`` of their group's nearest cluster mean and the ``distance`` to it.

    Equal distances go to the smaller label; points of groups without clusters vanish.
    """
    stats = saved(cluster_stats(labelled, features, group), "clusters")
    rows = points.select(group, F.struct(*points.columns).alias("row"), F.lit(None).cast("long").alias("own"), F.array(*features).alias("x"))
    found = nearest_centres(rows, _centres(stats, features, group), group, len(features), lambda square, _: F.sqrt(square))
    return found.select("row.*", F.col("nearest.label").cast("int").alias("label"), F.col("nearest.away").alias("distance"))
