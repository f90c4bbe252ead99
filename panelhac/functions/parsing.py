"""Lenient text-to-number conversion that never fails a job.

Spark's ANSI casts raise on bad input, and ``try_cast`` alone accepts forms a
data file should not (hex floats, ``1d``, stray whitespace).  These
expressions first trim spaces, check the text against an explicit grammar and
only then cast, so anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Decimal number with an optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(col: Column | str) -> Column:
    return F.trim(F.col(col) if isinstance(col, str) else col)


def lenient_integer(col: Column | str, type_name: str = "bigint") -> Column:
    """Integer text to ``type_name``; null for anything else or for overflow."""
    t = _trimmed(col)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def lenient_double(col: Column | str) -> Column:
    """Decimal text to double; ``inf``, ``-inf``, ``infinity`` and ``nan`` in any case
    give the matching non-finite values; anything else gives null."""
    t = _trimmed(col)
    low = F.lower(t)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
    )


def is_finite(col: Column | str) -> Column:
    """True for a non-null, non-NaN, finite double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
