"""The released panel file: five text columns, read without trusting any of them.

Each line is ``index, area name, year, emissions, output/10,000``.  Files carry
their header as a data row, numbers may be padded or written as words, and
some lines repeat.  ``parse_panel`` converts every line leniently and keeps all
of them; ``quarantine`` names the first failing check of each unusable line;
``valid_rows`` keeps the rest, which are the points every clustering job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import is_finite, lenient_double, lenient_integer
from .results import TEXT_OPTIONS

RAW_COLUMNS = ["_c0", "_c1", "_c2", "_c3", "_c4"]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("co2", T.DoubleType(), True),
        T.StructField("gdp", T.DoubleType(), True),
    ]
)


def read_panel_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the panel lines with a fixed five-column string schema.

    ``fmt="csv"`` reads headerless CSV text files (the release format); the
    default reads the same columns from parquet.
    """
    if fmt == "csv":
        return spark.read.schema(RAW_SCHEMA).options(**TEXT_OPTIONS, header="false").csv(path)
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def _typed(df: DataFrame) -> list:
    return [
        lenient_integer("_c0", "bigint").alias("index"),
        F.col("_c1").alias("country"),
        lenient_integer("_c2", "int").alias("year"),
        lenient_double("_c3").alias("co2"),
        lenient_double("_c4").alias("gdp"),
    ]


def parse_panel(raw: DataFrame) -> DataFrame:
    """Every line as ``index, country, year, co2, gdp``; unconvertible text becomes null."""
    return raw.select(*_typed(raw))


def _reason(parsed: DataFrame) -> F.Column:
    return (
        F.when(F.col("year").isNull(), F.lit("year"))
        .when(F.col("country").isNull(), F.lit("country"))
        .when(~is_finite("co2"), F.lit("co2"))
        .when(~is_finite("gdp"), F.lit("gdp"))
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw columns, parsed columns and the first failing check (null when valid)."""
    parsed = raw.select(*RAW_COLUMNS, *_typed(raw))
    return parsed.withColumn("reason", _reason(parsed))


def quarantine(raw: DataFrame) -> DataFrame:
    """Lines that cannot become points: the five raw columns and the failing check."""
    return with_reason(raw).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def valid_rows(raw: DataFrame) -> DataFrame:
    """Lines that become points, parsed: ``index, country, year, co2, gdp``."""
    return (
        with_reason(raw)
        .where(F.col("reason").isNull())
        .select("index", "country", "year", "co2", "gdp")
    )
