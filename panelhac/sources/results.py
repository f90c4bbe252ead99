"""Labelled results on disk: headed CSV folders per period, and reading them back.

Two layouts are supported:

* ``partitioned``: Spark's own layout, ``<root>/<col>=<period>/part-*.csv``.
  Writes use dynamic partition overwrite, so a rerun replaces exactly the
  periods it writes, and the commit protocol only publishes complete files.
* ``csv_year``: one folder per period named ``csv_<period>`` whose files keep
  the period column, the layout the original job produced.  One partitioned
  write stages every period; the staged folders are then renamed.

CSV options keep text exactly: RFC-4180 quoting, no whitespace trimming, and
multi-line values allowed when reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Reads text as ``WRITE_OPTIONS`` writes it, with or without a header.  Missing cells are stood for by a sign
#: that no text holds, so that they are null and quoted empty ones are not.
TEXT_OPTIONS = {k: v for k, v in WRITE_OPTIONS.items() if k != "header"} | {"multiLine": "true", "nullValue": "\0"}
READ_OPTIONS = TEXT_OPTIONS | {"header": "true", "pathGlobFilter": "*.csv"}
LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("co2", T.DoubleType(), True),
        T.StructField("gdp", T.DoubleType(), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)


def write_partitioned(df: DataFrame, root: str, period_col: str = "year", keep_period: bool = False) -> None:
    """Write headed CSV under ``root/<period_col>=<value>/``, replacing only those periods.

    With ``keep_period`` the files also keep the period column: the folders are
    named after a copy of it (``period=<value>``) so every file stays
    self-describing.
    """
    writer_df = df
    part_col = period_col
    if keep_period:
        part_col = "period"
        writer_df = df.withColumn(part_col, F.col(period_col))
    (
        writer_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(part_col)
        .csv(root)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_csv_year(df: DataFrame, root: str, period_col: str = "year") -> list[int]:
    """Write ``root/csv_<period>/`` folders with all columns, one per period present.

    One job writes every period into a staging folder next to ``root``
    (partitioned on a copy of the period, so files keep the period column);
    each staged period folder is then renamed to ``csv_<period>``, a metadata
    operation.  A period whose folder already exists is rewritten from its
    staged files with Spark's overwrite mode instead.  Returns the periods written.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    staging = f"{root}.staging-{uuid.uuid4().hex}"
    df.withColumn("_period", F.col(period_col)).write.options(**WRITE_OPTIONS).partitionBy("_period").csv(staging)
    fs, _ = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(root))
    written = []
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("_period=")):
            continue
        period = name.split("=", 1)[1]
        target = jvm.org.apache.hadoop.fs.Path(f"{root}/csv_{period}")
        if fs.exists(target):
            spark.read.schema(df.schema).options(**READ_OPTIONS).csv(status.getPath().toString()).write.mode(
                "overwrite"
            ).options(**WRITE_OPTIONS).csv(target.toString())
        elif not fs.rename(status.getPath(), target):
            raise OSError(f"could not move {status.getPath()} to {target}")
        written.append(int(period) if period.lstrip("-").isdigit() else period)
    # The staging folder was created by this call; only its leftovers remain.
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return sorted(written)


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType = LABELLED_SCHEMA, period_col: str = "year") -> DataFrame:
    """Read ``*.csv`` files of the partitioned layout; the period comes from folder names."""
    file_schema = T.StructType([f for f in schema.fields if f.name != period_col])
    full = T.StructType(file_schema.fields + [schema[period_col]])
    df = spark.read.schema(full).options(**READ_OPTIONS).csv(root)
    return df.select(*[f.name for f in schema.fields])


def read_csv_year(spark: SparkSession, root: str, schema: T.StructType = LABELLED_SCHEMA) -> DataFrame:
    """Read ``*.csv`` files of every ``csv_<period>`` folder; the period comes from the files."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(f"{root.rstrip('/')}/csv_*")


def write_panel_csv(panel: DataFrame, path: str, names: Sequence[str] = ("", "Country Name", "Year", "Co2", "Gdp")) -> None:
    """Write the prepared panel as one headed CSV folder, index first.

    The header is the release format's ``,Country Name,Year,Co2,Gdp``.  It is
    written as a row: Spark would put the empty name of the first column in quotes,
    unless it wrote empty names of areas as missing ones.
    """
    cols = ["index", "country", "year", "co2", "gdp"]
    header = [[name or None] for name in names]

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(h, pa.string()) for h in header], cols)
        yield from batches

    text = panel.select(*[F.col(c).cast("string").alias(c) for c in cols])
    text.mapInArrow(headed, text.schema).write.mode("overwrite").options(**WRITE_OPTIONS | {"header": "false"}).csv(path)
