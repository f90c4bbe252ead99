"""Area codes: filtering listed areas, resolving names to codes, and join audits.

Lookups are joins against key tables reduced to one row per key, so a name
never multiplies rows.  The code list grows with the data, so the joins are
left to the optimizer: adaptive execution broadcasts a side only once its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .preparation import pair_coverage

EXCLUDED_MAP_AREA = "Antarctica"


def _code_keys(area_codes: DataFrame) -> DataFrame:
    """Lower-cased alpha_3 codes and common names: what a listed code may look like."""
    by_code = area_codes.select(F.lower("alpha_3").alias("_key"))
    by_common = area_codes.where(F.col("common_name").isNotNull()).select(F.lower("common_name").alias("_key"))
    return by_code.union(by_common).distinct()


def filter_known_codes(wide: DataFrame, area_codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Rows whose code is a listed alpha_3 code or common name (ignoring case).

    Group rows (regions, income groups), unlisted areas and rows without a code
    are removed.
    """
    keys = _code_keys(area_codes)
    return wide.join(keys, F.lower(F.col(code_col)) == keys["_key"], "left_semi")


def unknown_code_rows(wide: DataFrame, area_codes: DataFrame, code_col: str = "code", name_col: str = "country_name") -> DataFrame:
    """The rows ``filter_known_codes`` drops: ``name, code`` (code null where absent)."""
    keys = _code_keys(area_codes)
    dropped = wide.join(keys, F.lower(F.col(code_col)) == keys["_key"], "left_anti")
    return dropped.select(name_col, code_col)


def resolve_codes(names: DataFrame, area_codes: DataFrame, overrides: DataFrame, name_col: str = "country") -> DataFrame:
    """Code of every distinct name: official name, then common name (both ignoring
    case), then an exact manual override; the smallest code wins a tie.

    Returns ``name_col, alpha_3, matched_by`` with nulls for names that resolve
    by no step.
    """
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    by_name = area_codes.groupBy(F.lower("name").alias("_k1")).agg(F.min("alpha_3").alias("_c1"))
    by_common = (
        area_codes.where(F.col("common_name").isNotNull())
        .groupBy(F.lower("common_name").alias("_k2"))
        .agg(F.min("alpha_3").alias("_c2"))
    )
    by_override = overrides.groupBy(F.col("name").alias("_k3")).agg(F.min("alpha_3").alias("_c3"))
    low = F.lower(F.col(name_col))
    joined = (
        distinct.join(by_name, low == by_name["_k1"], "left")
        .join(by_common, low == by_common["_k2"], "left")
        .join(by_override, F.col(name_col) == by_override["_k3"], "left")
    )
    matched = (
        F.when(F.col("_c1").isNotNull(), F.lit("name"))
        .when(F.col("_c2").isNotNull(), F.lit("common_name"))
        .when(F.col("_c3").isNotNull(), F.lit("override"))
    )
    return joined.select(
        F.col(name_col), F.coalesce("_c1", "_c2", "_c3").alias("alpha_3"), matched.alias("matched_by")
    )


def unresolved_names(rows: DataFrame, resolved: DataFrame, name_col: str = "country") -> DataFrame:
    """Names that got no code, with how many rows carry each."""
    missing = resolved.where(F.col("alpha_3").isNull()).select(name_col)
    return rows.join(missing, name_col, "left_semi").groupBy(name_col).agg(F.count(F.lit(1)).alias("n_rows"))


def filter_world(world: DataFrame) -> DataFrame:
    """Map rows that can be drawn: positive population and not the excluded polar area."""
    return world.where((F.col("pop_est") > 0) & ~F.col("name").eqNullSafe(F.lit(EXCLUDED_MAP_AREA)))


def code_coverage(map_codes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every distinct code on the map or among resolved codes, tagged by side."""
    left = map_codes.select("iso_a3")
    right = resolved.where(F.col("alpha_3").isNotNull()).select(F.col("alpha_3").alias("iso_a3"))
    return pair_coverage(left, right, ["iso_a3"]).select("iso_a3", "side")
