"""Mixing sources to target shares of the words, by entropy balancing.

Every document gets a rate: how often the mix should hold it on average.  Among
all rates up to the most copies allowed that give each source its target of
words, those closest to one in relative entropy are exponential in the
document's length: a source is cut or grown with as few documents changed as can
be.  Newton's method finds the multiplier of every source from sums over the
corpus; the rates are then rounded to whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import positions
from ..session import saved, ship_package

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, ceiling: float = 3.0) -> DataFrame:
    """Add ``source_id`` and ``target`` to rows of ``source``, ``source_size`` (words) and more.

    Sources take the weights in turn, ordered by code point with null last, and
    share the words of all by weight.  No target exceeds ``ceiling`` times the
    source's size; what that leaves is shared among the others in the same way.
    """
    ranked = positions(sources, [F.col("source").asc_nulls_last()], name="source_id")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    ranked = saved(ranked.withColumn("weight", weight), "sources")
    most = F.col("source_size") * F.lit(float(ceiling))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, held = 0.0, -1
    while True:
        over = most <= F.lit(level) * F.col("weight")
        full = ranked.agg(
            F.count_if(over), F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if full[0] == held or not full[2]:
            break
        held, level = full[0], (total - (full[1] or 0.0)) / full[2]
    return ranked.withColumn("target", F.least(most, F.lit(level) * F.col("weight"))).drop("weight")


def tilted(b: Column, x: Column, most: float) -> Column:
    """Rate of a document of length ``x`` under the multiplier ``b``."""
    return F.least(F.exp(b * x), F.lit(float(most)))


def balanced_rates(lengths: DataFrame, most: float, tolerance: float = 1e-6, most_steps: int = 60) -> DataFrame:
    """The multiplier ``b`` by ``source_id``, with which the rates ``tilted`` meet the source's target.

    ``lengths`` counts the documents (``n``) of each source by ``x``, their
    length over the source's mean, and repeats ``ratio``, the source's target
    over its size, which is ``most`` at most.  Newton's steps go by the logarithm
    of the words taken.  The rate of the shortest document bounds the multiplier,
    and a step that leaves what is left between the bounds halves it instead.
    """
    goal = F.log("ratio")
    edge = goal / F.col("x")
    # A source that grows as far as allowed takes all of every document, the shortest included.
    start = F.when(F.col("ratio") > most * (1 - tolerance), edge).otherwise(goal)
    fit = lengths.groupBy("source_id", "ratio").agg(F.min("x").alias("x")).select(
        "source_id", start.alias("b"), F.least(edge, F.lit(0.0)).alias("low"), F.greatest(edge, F.lit(0.0)).alias("high")
    )
    for _ in range(most_steps):
        rate, words = tilted(F.col("b"), F.col("x"), most), F.col("n") * F.col("x")
        sums = lengths.join(fit, "source_id").groupBy("source_id", "b", "low", "high").agg(
            F.log(F.sum(words * rate) / F.sum(words * F.col("ratio"))).alias("miss"),
            (F.sum(F.when(rate < most, words * rate * F.col("x")).otherwise(0.0)) / F.sum(words * rate)).alias("slope"),
        )
        done = F.abs("miss") < tolerance
        low = F.when(F.col("miss") < 0, F.col("b")).otherwise(F.col("low"))
        high = F.when(F.col("miss") > 0, F.col("b")).otherwise(F.col("high"))
        step = F.col("b") - F.col("miss") / F.nullif("slope", F.lit(0.0))
        inside = F.coalesce((step > low) & (step < high), F.lit(False))
        fit = saved(
            sums.select(
                "source_id", F.when(done, F.col("b")).when(inside, step).otherwise((low + high) / 2).alias("b"),
                low.alias("low"), high.alias("high"), done.alias("done"),
            ),
            "multipliers",
        )
        if fit.where("not done").isEmpty():
            break
    return fit.select("source_id", "b")


def _rounded(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies, longest document first; each decision carries on the words owed by those before."""
    rows = rows.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True])
    copies, owed = [], 0.0
    left, planned = float(rows["size"].sum()), float((rows["size"] * rows["rate"]).sum())
    for size, rate, draw in zip(rows["size"], rows["rate"], rows["draw"]):
        owed += rate * size
        left -= size
        planned -= rate * size
        n = int(owed / size + draw)
        # What a long document takes too much or too little, the rest must be able to make up for.
        if n * size - owed > planned:
            n -= 1
        elif owed - n * size > most * left - planned and (n + 1) * size - owed <= owed - n * size:
            n += 1
        copies.append(min(max(n, 0), most))
        owed -= copies[-1] * size
    return rows.assign(copies=copies)[["doc_id", "size", "source_size", "target", "copies"]]


def mixed_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=WEIGHTS,
    most_copies: int = 3,
    group_rows: int = 20_000,
) -> DataFrame:
    """How many copies of each document the mix takes: ``copies``, with ``doc_id``, ``size`` in words,
    ``source_size`` and the source's ``target``.

    Documents without words (null or empty texts) are taken once and count
    nothing.  Rows that repeat an id are decided one by one.  The same rows give
    the same copies in every run.
    """
    ship_package(docs.sparkSession)
    sized = saved(
        docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size")),
        "sizes",
    )
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("filled")),
        weights, most_copies,
    )
    known = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    known = known.drop("source", "_source").withColumn("x", F.expr("size * filled / nullif(source_size, 0)"))
    full = known.where("size > 0")
    counted = full.groupBy("source_id", "x", F.expr("target / source_size").alias("ratio")).agg(F.count("*").alias("n"))
    fit = balanced_rates(saved(counted, "lengths"), most_copies)
    groups = F.ceil(F.col("filled") / F.lit(group_rows))
    chosen = (
        full.join(fit, "source_id")
        .withColumn("rate", tilted(F.col("b"), F.col("x"), most_copies))
        .withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), groups))
        .select("doc_id", "size", "source_size", "target", "rate", "draw", "source_id", "part")
        .groupBy("source_id", "part")
        .applyInPandas(
            lambda rows: _rounded(rows, most_copies),
            "doc_id long, size long, source_size long, target double, copies int",
        )
    )
    empty = known.where("size = 0").select("doc_id", "size", "source_size", "target", F.lit(1).alias("copies"))
    return chosen.unionByName(empty)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixed_copies`` takes it.

    Rows that repeat an id are all taken as often as the one taken most.
    """
    copies = mixed_copies(docs, id_col, text_col, source_col).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"))
    return (
        rows.join(copies.where("copies > 0"), F.col("id").eqNullSafe(F.col("doc_id")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
