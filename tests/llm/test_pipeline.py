"""The pipeline's stages on odd rows; all texts, insults included, are made up for the test."""

import time

import numpy as np
import pytest

import corpus_pipeline
from panelhac.llm import language, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _id string, _at int, row string, toxicity double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with toxic ones, exact and near copies, nulls, repeated rows, very long words and clashing columns."""
    rng = np.random.default_rng(2)
    text = lambda n: " ".join(rng.choice("calm blue stone river cloud seven moon tall grey leaf".split(), n) + rng.integers(0, 99, n).astype(str).astype(object))
    texts = [text(60) for _ in range(40)]
    texts += [f"{text(20)} {w} {text(20)}" for w in ["idiot"] * 12]
    texts += [texts[0].replace(" ", "  "), texts[1] + " end", None, "", "x" * 300_000, "9z" * 100_000, texts[2]]
    rows = [(i, t, "en", ["a", "b", None][i % 3], 1, "id", 5, "r", 0.9) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3]]
    base = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(40 <= i < 52)) for i in range(52)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    return str(base)


def test_each_stage_takes_effect_and_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, folder)
        if number < 4:
            assert kept.schema.names == docs.schema.names
            left[name] = sorted(r.doc_id for r in kept.collect())
            assert all((r._id, r._at, r.row, r.toxicity) == ("id", 5, "r", 0.9) for r in kept.collect())
        docs = kept
    everything = sorted([*range(59), 3, 3])
    clean = [i for i in everything if not 40 <= i < 52]
    assert left["toxicity"] == clean
    assert left["exact_dedup"] == [i for i in clean if i not in (52, 55, 58)]
    assert left["near_dedup"] == [i for i in clean if i not in (52, 53, 55, 58)]
    assert set(left["source_mix"]) <= set(left["near_dedup"]) and 54 in left["source_mix"]
    assert {r.doc_id for r in docs.collect()} == set(left["source_mix"])


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_long_words_take_linear_time():
    restore = toxicity.Restorer(np.zeros((64, 64, 64), np.float32), {"idiot": 0.9})
    begun = time.monotonic()
    for word in ("aB3x" * 50_000, "a" + "1" * 200_000, "b.1" * 60_000):
        restore(word)
    assert time.monotonic() - begun < 60


def test_signs_are_no_letters():
    classify = language.Classifier({"a": b"the house", "b": b"das haus"})
    assert [classify(t)[0] for t in ("½", "²³ ①②", "12")] == [language.UNKNOWN] * 3


def test_shards_carry_all_columns(spark, folder):
    rows = sharding.shuffled_into_shards(spark.read.parquet(f"{folder}/documents.parquet"), shards=4).collect()
    assert len(rows) == 61 and {(r._at, r.row) for r in rows} == {(5, "r")}
