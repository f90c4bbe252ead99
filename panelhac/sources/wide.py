"""Wide indicator tables: one row per area, one double column per year.

Year columns are every column whose name is ``y`` followed by digits; the
year is that number.  Cells are read as doubles and NaN becomes null, so the
rest of the library deals with a single kind of missing value.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import lenient_double, nan_to_null
from .results import TEXT_OPTIONS

YEAR_COLUMN = re.compile(r"^y(\d+)$")


def year_columns(df: DataFrame) -> list[str]:
    """Names of the year columns, in table order."""
    return [c for c in df.columns if YEAR_COLUMN.match(c)]


def read_wide(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a wide table; year columns as double with NaN turned to null.

    ``fmt="csv"`` reads a headed CSV file whose year columns are plain numbers
    (``1960``) or ``y1960`` and names them ``y1960``; a ``Country Name`` column
    becomes ``country_name``.  Cells that are no numbers count as missing.
    """
    if fmt == "csv":
        raw = spark.read.options(**TEXT_OPTIONS, header="true").csv(path)
        raw = raw.toDF(*[f"y{c}" if c.isdigit() else "country_name" if c == "Country Name" else c for c in raw.columns])
        number = lenient_double
    else:
        raw = spark.read.parquet(path)
        number = lambda c: F.col(c).cast("double")
    years = set(year_columns(raw))
    return raw.select(
        *[nan_to_null(number(c)).alias(c) if c in years else F.col(f"`{c}`") for c in raw.columns]
    )


def unpivot_years(df: DataFrame, id_cols, value_name: str, year_name: str = "year") -> DataFrame:
    """One row per input row and year column: ``id_cols, year, value``; missing cells kept."""
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    years = year_columns(df)
    long = df.select(*ids, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in years]).unpivot(
        ids, years, "_col", value_name
    )
    return long.select(
        *ids, F.substring("_col", 2, 16).cast("int").alias(year_name), F.col(value_name)
    )
