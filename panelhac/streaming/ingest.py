"""Streaming ingest of panel text lines into a typed panel table and a quarantine.

Two Structured Streaming queries read the same source with the fixed
five-column string schema.  One appends valid, parsed rows to the panel
table; the other appends invalid lines with their reason to the quarantine.
Both use Spark's file sink, whose metadata log commits each micro-batch
exactly once, and each query has its own checkpoint, so a stopped job resumes
from its last committed batch with no line lost or written twice.  Readers of
the sink folders see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.panel_text import RAW_SCHEMA, quarantine, valid_rows


def start_ingest(
    spark: SparkSession,
    source: str,
    panel_out: str,
    quarantine_out: str,
    checkpoint_root: str,
    source_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
):
    """Start both streaming queries and return them.

    ``source`` is a folder of panel text files; ``file_glob`` restricts which
    file names in it are read.  With
    ``available_now`` the queries process what is there and stop.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).format(source_format)
    if source_format == "csv":
        reader = reader.option("header", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source).select(*RAW_SCHEMA.fieldNames())

    def sink(df: DataFrame, out: str, name: str):
        w = df.writeStream.format("parquet").option("path", out).option(
            "checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}"
        ).outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return [sink(valid_rows(lines), panel_out, "panel"), sink(quarantine(lines), quarantine_out, "quarantine")]


def run_ingest(spark: SparkSession, source: str, panel_out: str, quarantine_out: str, checkpoint_root: str,
               source_format: str = "parquet", max_files_per_trigger: int | None = None,
               file_glob: str | None = None) -> DataFrame:
    """Ingest everything available, wait for both queries and return the panel table."""
    queries = start_ingest(spark, source, panel_out, quarantine_out, checkpoint_root, source_format,
                          available_now=True, max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)
    for q in queries:
        q.awaitTermination()
    schema = valid_rows(spark.createDataFrame([], RAW_SCHEMA)).schema
    return spark.read.schema(schema).parquet(panel_out)
