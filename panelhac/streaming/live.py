"""Yearly clusters that stay current while panel lines keep arriving.

Lines may come late, twice, or correct earlier ones.  For each area and year the
line with the highest index counts, whenever it arrives.  The current lines of a
year are stored with their clusters.  A delivery is compared with the years it
touches, and only years whose current lines changed are clustered and stored
again, whole.  One commit switches all of them and notes the delivery, so a
delivery that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import saved
from ..sources import releases
from ..sources.panel_text import PANEL_SCHEMA, RAW_SCHEMA, quarantine, valid_rows

LIVE_SCHEMA = T.StructType([*PANEL_SCHEMA.fields, T.StructField("label", T.IntegerType())])


def current_lines(lines: DataFrame) -> DataFrame:
    """Per country and year the line with the highest index; a null index is lowest, then co2 and gdp decide."""
    best = F.max(F.struct("index", "co2", "gdp")).alias("best")
    return lines.groupBy("country", "year").agg(best).select("best.index", "country", "year", "best.co2", "best.gdp")


def apply_delivery(lines: DataFrame, delivery: int, root: str, cluster: Callable[[DataFrame], DataFrame]) -> None:
    """Bring the clusters in ``root`` up to date with valid ``lines``; deliveries are numbered in order."""
    spark = lines.sparkSession
    folders, last = releases.committed(spark, root)
    if last is not None and delivery <= last:
        return
    new = saved(current_lines(lines), "delivery")
    touched = {str(r.year) for r in new.select("year").distinct().collect()} & folders.keys()
    columns = PANEL_SCHEMA.fieldNames()
    old = releases.read_folders(spark, root, [folders[y] for y in sorted(touched)], LIVE_SCHEMA, "parquet").select(*columns)
    merged = saved(current_lines(old.unionByName(new)), "current")
    same = [merged[c].eqNullSafe(F.col(f"old.{c}")) for c in columns]
    changed = merged.join(old.alias("old"), same, "left_anti").select("year").distinct()
    labelled = cluster(merged.join(changed, "year", "left_semi").select(*columns)).select(*LIVE_SCHEMA.fieldNames())
    written = releases.write_periods(labelled, root, fmt="parquet")
    releases.commit(spark, root, folders | written, delivery)


def run_live_clusters(
    spark: SparkSession, source: str, root: str, cluster: Callable[[DataFrame], DataFrame], years: tuple[int, int],
    source_format: str = "parquet", file_glob: str | None = None, files_per_delivery: int | None = None,
) -> DataFrame:
    """Read all lines that have arrived in ``source`` since the last run and return the current clusters.

    ``root`` keeps the clusters (``root/clusters``), invalid lines with their
    reason (``root/quarantine``) and how far the stream has been read.  ``cluster``
    adds ``label`` to the lines of whole years.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).format(source_format)
    for option, value in (("pathGlobFilter", file_glob), ("maxFilesPerTrigger", files_per_delivery)):
        if value:
            reader = reader.option(option, value)
    lines = reader.load(source)
    root = root.rstrip("/")

    def deliver(batch: DataFrame, number: int) -> None:
        kept = valid_rows(batch).where(F.col("year").between(*years))
        apply_delivery(kept, number, f"{root}/clusters", cluster)

    clusters = lines.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{root}/progress/clusters")
    rejected = quarantine(lines).writeStream.format("parquet").option("path", f"{root}/quarantine").option(
        "checkpointLocation", f"{root}/progress/quarantine"
    )
    for query in [w.trigger(availableNow=True).start() for w in (clusters, rejected)]:
        query.awaitTermination()
    return releases.read_published(spark, f"{root}/clusters", LIVE_SCHEMA, "parquet")
