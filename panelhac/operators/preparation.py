"""Panel preparation: long series from wide tables, cleaning, filling and joining.

The preparation turns two wide tables (emissions per head, output per head)
into one ``country x year`` panel:

* unpivot every year column, keeping missing cells;
* drop cells written as zero ("not measured") but keep missing ones;
* rescale output by 1/10,000;
* fill gaps forward, down the whole sorted table (as the original
  preparation did) or within each area;
* inner-join the two series on exact name and year and number the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.wide import unpivot_years, year_columns
from .fill import forward_fill, forward_fill_global
from .ordering import positions

NAME = "country_name"
OUTPUT_DIVISOR = 10_000.0


def drop_zero_cells(df: DataFrame, value_col: str) -> DataFrame:
    """Remove cells equal to zero (either sign); keep missing cells."""
    return df.where(~F.col(value_col).eqNullSafe(F.lit(0.0)))


def rescale(df: DataFrame, value_col: str, divisor: float = OUTPUT_DIVISOR) -> DataFrame:
    return df.withColumn(value_col, F.col(value_col) / F.lit(divisor))


def series_order(value_col: str, entity: str = NAME) -> list:
    """Sort order of a long series: entity (code point), year, value with nulls last."""
    return [F.col(entity).asc(), F.col("year").asc(), F.col(value_col).asc_nulls_last()]


def long_series(wide: DataFrame, value_col: str, divisor: float | None = None) -> DataFrame:
    """``country_name, year, value``: unpivoted, zero cells dropped, optionally rescaled."""
    long = unpivot_years(wide, NAME, value_col)
    if divisor is not None:
        long = rescale(long, value_col, divisor)
    return drop_zero_cells(long, value_col)


def fill_series(long: DataFrame, value_col: str, scope: str = "global") -> DataFrame:
    """Fill gaps of a long series: ``scope="global"`` down the whole sorted table,
    ``"entity"`` only from the same area's earlier rows."""
    if scope == "global":
        return forward_fill_global(long, value_col, series_order(value_col))
    if scope == "entity":
        return forward_fill(long, value_col, NAME, [F.col("year").asc(), F.col(value_col).asc_nulls_last()])
    raise ValueError(f"unknown fill scope {scope!r}")


def emission_series(emission_wide: DataFrame, scope: str = "global") -> DataFrame:
    """The emissions side of the panel: ``country_name, year, co2`` (nulls may remain)."""
    return fill_series(long_series(emission_wide, "co2"), "co2", scope)


def output_series(output_wide: DataFrame, scope: str = "global") -> DataFrame:
    """The output side: ``country_name, year, gdp`` rescaled, filled, missing rows dropped."""
    long = long_series(output_wide.select(NAME, *year_columns(output_wide)), "gdp", OUTPUT_DIVISOR)
    return fill_series(long, "gdp", scope).where(F.col("gdp").isNotNull())


def join_series(co2: DataFrame, gdp: DataFrame) -> DataFrame:
    """Inner join on exact name and year, numbered, then rows without co2 dropped.

    ``index`` is the 0-based position ordered by country, year, co2 (nulls
    last), gdp, assigned before the drop, so it can have gaps.
    """
    joined = co2.join(gdp, [NAME, "year"], "inner").select(
        F.col(NAME).alias("country"), "year", "co2", "gdp"
    )
    order = [F.col("country").asc(), F.col("year").asc(), F.col("co2").asc_nulls_last(), F.col("gdp").asc()]
    numbered = positions(joined, order, name="index")
    return numbered.where(F.col("co2").isNotNull()).select("index", "country", "year", "co2", "gdp")


def count_missing(df: DataFrame, table_name: str) -> DataFrame:
    """Missing cells (null, or NaN in float columns) per column, plus a ``'*'`` total row.

    One aggregate pass over the table; the result has one row per column.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f.name))
    counts = df.agg(*exprs) if exprs else df.sparkSession.createDataFrame([], "x int")
    names = [f.name for f in df.schema.fields]
    long = counts.unpivot([], names, "column_name", "n_missing")
    total = long.agg(F.sum("n_missing").cast("bigint").alias("n_missing")).select(
        F.lit("*").alias("column_name"), "n_missing"
    )
    return long.unionByName(total).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("n_missing").cast("bigint")
    )


def pair_coverage(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples on either side, tagged ``both``/``left_only``/``right_only``
    with the number of rows on each side."""
    keys = list(keys)
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_left"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_right"))
    both = lc.join(rc, keys, "full")
    side = (
        F.when(F.col("n_left").isNotNull() & F.col("n_right").isNotNull(), F.lit("both"))
        .when(F.col("n_left").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return both.select(
        *keys,
        side.alias("side"),
        F.coalesce("n_left", F.lit(0)).cast("bigint").alias("n_left"),
        F.coalesce("n_right", F.lit(0)).cast("bigint").alias("n_right"),
    )
