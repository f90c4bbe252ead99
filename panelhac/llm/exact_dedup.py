"""Exact deduplication by merging runs of digests up a tree.

Every input partition starts as a run of its own: its distinct digests, each
with the smallest id and the number of rows.  In each round, runs whose numbers
differ in one digit trade rows, so that afterwards that digit of a row's run is
a digit of its digest.  A run lies in one partition, where the pieces it got are
merged in the order of their digests, and equal neighbours become one entry.
After the last round every digest lies in one place.  Copies are thus merged near where
they are read, and no task ever gets the rows of a large group of copies: the
answer travels back to them by run and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved


def normalised(text: Column) -> Column:
    """White space of ASCII runs together to one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _in_order(runs: DataFrame, key: list[str], size: Column) -> DataFrame:
    """Sort each run by digest and make one entry of equal neighbours: the smallest id and the rows.

    A smallest structure can only be kept while reading in order, so Spark sorts
    the runs here and does not hash them; it also puts null ids last.
    """
    first = F.min(F.struct(F.col("keep_id").isNull().alias("none"), "keep_id"))
    return runs.groupBy("run", *key).agg(first.alias("first"), size.alias("group_size")).select(
        "run", *key, "first.keep_id", "group_size"
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 64, rounds: int = 2
) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if their normalised forms have the same SHA-256 and, as a
    second witness, the same length and 64-bit hash.  The smallest id of a group
    stays.  Rows that repeat an id with an equal text count singly and share
    their fate.  Null ids come last; a group of null ids only keeps them all.
    """
    text = normalised(docs[text_col])
    key = ["text_sha256", "length", "witness"]
    rows = saved(
        docs.select(docs[id_col].alias("doc_id"), text.alias("t")).select(
            "doc_id",
            F.sha2(F.col("t").cast("binary"), 256).alias("text_sha256"),
            F.octet_length("t").alias("length"),
            F.xxhash64("t").alias("witness"),
            F.pmod(F.spark_partition_id(), F.lit(fan_in**rounds)).cast("long").alias("run"),
        ),
        "digests",
    )
    first = _in_order(rows.withColumnRenamed("doc_id", "keep_id"), key, F.count("*"))
    merged = first
    for i in range(rounds):
        unit = fan_in**i
        old = F.floor(F.col("run") / unit) % fan_in
        new = F.pmod(F.shiftright("witness", 8 * i), F.lit(fan_in))
        traded = merged.withColumn("run", (F.col("run") + (new - old) * unit).cast("long")).repartition("run")
        merged = _in_order(traded, key, F.sum("group_size"))
    found = first.select("run", *key).join(merged.drop("run"), key)
    return rows.join(found, ["run", *key]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
