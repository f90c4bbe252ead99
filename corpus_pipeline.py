"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of the session, the documents left by the stage before
and the folder of tables.  Its result is written as Parquet and read again as
the next one's documents.  All stages but the last return the documents they
keep, with all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhac.llm import exact_dedup, mixing, near_dedup, toxicity, window_packing
from panelhac.plans.tables import table
from panelhac.session import saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labelled ones."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.character_model(docs)
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"), model)
    rows = docs.select("text", F.struct("*").alias("row"))
    return toxicity.with_toxicity(rows, model, lexicon).where("toxicity < 0.5").select("row.*")


def _kept(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents that ``decided`` keeps; those without an id stay."""
    dropped = decided.where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal up to white space; rows that repeat its id stay too."""
    return _kept(docs, exact_dedup.duplicate_groups(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word shingles.

    Rows that repeat its id stay too.
    """
    return _kept(docs, near_dedup.near_duplicates(docs, shingle=5, percent=80))


def to_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.mixed_documents(docs)


def into_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: pieces of documents with their token ids, in windows of 1024."""
    return window_packing.window_pieces(docs, window=1024)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", to_source_weights),
    ("packing", into_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


