"""Clusters followed over the years, so that each keeps its identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .ordering import positions


def matched_clusters(flows: DataFrame) -> DataFrame:
    """One-to-one partners of consecutive years: ``year, label, next_label``.

    Pairs are taken by ``n_areas`` descending, then label, then next label, if
    neither cluster has a partner yet.  A pair that is the first choice of both its
    clusters is always taken, so each round settles all such pairs at once.
    """
    open_ = saved(flows.select("year", "label", "next_label", F.struct(-F.col("n_areas"), "label", "next_label").alias("place")), "flows")
    taken = None
    while True:
        first = open_.groupBy("year", "label").agg(F.min("place").alias("left"))
        back = open_.groupBy("year", "next_label").agg(F.min("place").alias("right"))
        pairs = open_.join(first, ["year", "label"]).join(back, ["year", "next_label"]).where("place = left and place = right")
        pairs = saved(pairs.select("year", "label", "next_label"), "pairs")
        taken = pairs if taken is None else taken.unionByName(pairs)
        if pairs.isEmpty():
            return taken
        left = open_.join(pairs.select("year", "label"), ["year", "label"], "left_anti")
        open_ = saved(left.join(pairs.select("year", "next_label"), ["year", "next_label"], "left_anti"), "flows")


def cluster_tracks(clusters: DataFrame, flows: DataFrame) -> DataFrame:
    """The track of every cluster: ``year, label, track, first_year``.

    ``clusters`` holds the distinct ``year, label``; ``flows`` counts the areas that
    pass between clusters of consecutive years.  A cluster stays in the track of its
    partner in the year before, or starts a new one.  Tracks are numbered by their
    first year, then by their label in it.
    """
    before = matched_clusters(flows).select(
        (F.col("year") + 1).alias("year"), F.col("next_label").alias("label"), F.struct("year", "label").alias("from")
    )
    state = saved(clusters.select("year", "label").join(before, ["year", "label"], "left"), "tracks")
    state = state.select("year", "label", F.coalesce("from", F.struct("year", "label")).alias("from"))
    while True:
        # Each cluster points to an earlier one of its track; follow the pointers to the first.
        hop = state.select(F.struct("year", "label").alias("from"), F.col("from").alias("first"))
        linked = saved(state.join(hop, "from"), "tracks")
        state = linked.select("year", "label", F.col("first").alias("from"))
        if linked.where("first <> from").isEmpty():
            break
    starts = state.select("from").distinct()
    numbered = positions(starts, ["from"], name="track").select("from", F.col("track").cast("int").alias("track"))
    return state.join(numbered, "from").select("year", "label", "track", F.col("from.year").alias("first_year"))
