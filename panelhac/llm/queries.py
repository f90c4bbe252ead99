"""The corpus operators applied to whole tables, each with its production parameters."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table
from . import (
    best_fit_packing,
    collocations,
    decontamination,
    embedding_dedup,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    sharding,
    toxicity,
    warc,
    window_packing,
)


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def best_fit_rows(spark: SparkSession, base: str) -> DataFrame:
    """All documents as rows of 2048 token ids, packed tightly without mixing their attention."""
    return best_fit_packing.packed_rows(table(spark, base, "documents"), length=2048)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with the same text up to white space, and which of each stays."""
    return exact_dedup.duplicate_groups(table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of the dictionaries."""
    docs = table(spark, base, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    dictionaries = language.language_dictionaries(docs.where(~held_out))
    return language.with_language(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "accepted"
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out of the lexicon."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held_out = _fold(F.col("doc_id"), 5) == 0
    labelled = docs.where(~held_out).join(table(spark, base, "labels").select("doc_id", "toxic"), "doc_id")
    model = toxicity.character_model(docs)
    scored = toxicity.with_toxicity(docs, model, toxicity.learn_lexicon(labelled, model), name="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to web archives, repeated payloads as revisits, and read back."""
    page = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1)
    return warc.archived(table(spark, base, "pages")).select(
        page("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).cast("long").alias("refers_to"), "verified",
    )


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of one label that nearly coincide, as groups."""
    return embedding_dedup.near_vectors(table(spark, base, "embeddings"), cosine=0.98)


def shuffled_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffled_into_shards(table(spark, base, "documents"), shards=40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mixed_copies(table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def window_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies in windows of 1024 token ids."""
    return window_packing.window_pieces(table(spark, base, "documents"), window=1024).drop("ids")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(table(spark, base, "documents"), shingle=2, percent=80)


def leaked_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document also stands in a benchmark item, and in which ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return decontamination.with_leaks(docs, table(spark, base, "benchmark"), window=10).select(
        "doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "leaks.longest",
    )


def common_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, over all documents."""
    return collocations.collocations(table(spark, base, "documents").select("text", "lang"), least=30, top=2000)


def reference_sql(name: str) -> str:
    """DuckDB SQL in ``sql/`` that states what a query returns, for tests."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
