"""Cluster colours of the yearly maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The map's ten cluster colours, by label modulo 10.
MAP_COLOURS = [
    "firebrick",
    "darkcyan",
    "goldenrod",
    "deepskyblue",
    "orchid",
    "limegreen",
    "lightpink",
    "black",
    "orange",
    "green",
]


def label_colour(label: Column | str) -> Column:
    """Colour of a label, cycling through ``MAP_COLOURS``."""
    c = F.col(label) if isinstance(label, str) else label
    palette = F.array(*[F.lit(x) for x in MAP_COLOURS])
    return F.element_at(palette, (F.pmod(c, F.lit(len(MAP_COLOURS))) + 1).cast("int"))
