"""Leaks, phrases and hard negatives against SQL and plain Python; all texts and vectors built here are made up."""

import random
import re

import duckdb
import numpy as np
import pytest

from panelhac.llm import collocations, decontamination, hard_negatives, queries
from tests.helpers import data_dir, same_rows

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, leaks int, row_id string, shard string, score int"


def stated(name, **tables):
    con = duckdb.connect()
    for table, rows in tables.items():
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{rows}'")
    return con.execute(queries.reference_sql(name)).df()


@pytest.mark.parametrize("query, name, scale", [
    (queries.common_phrases, "collocations", "sf0.01"),
    (queries.common_phrases, "collocations", "odd"),
    (queries.leaked_passages, "leaked_passages", "sf0.001"),
])
def test_queries_match_sql(spark, query, name, scale):
    base = data_dir(scale)
    want = stated(name, **{t: f"{base}/{t}.parquet" for t in ("documents", "benchmark")})
    got = query(spark, base).toPandas()
    assert len(want) and same_rows(got[list(want.columns)], want) is None


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, 1, "x", "y", 2) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def leaky():
    """Items of all lengths, and texts that hold parts of them."""
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("ax ay a1 éx éy bX bY dx".split()) + rng.choice(["", ".", ", ", "-"]) for _ in range(n))
    items = [text(n) for n in (1, 3, 5, 9, 10, 11, 14, 30, 30, 60)] + [None, "", "!!"]
    items += items[3:5]
    texts = []
    for _ in range(150):
        words = WORDS.findall(rng.choice(items) or "")
        texts.append(text(rng.randrange(40)) + " " + " ".join(words[rng.randrange(len(words) + 1) // 2 :]) + " " + text(3))
    return items, [*texts, None, "", "...", text(30_000) + items[7]]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 200, "shard_bytes": 3000}])
def test_every_shared_window_is_found(spark, leaky, options):
    items, texts = leaky
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.with_leaks(documents(spark, texts), benchmark, **options).collect()
    assert len(found) == len(texts) and all(r.row_id == "x" for r in found)
    split = lambda t: WORDS.findall((t or "").lower())
    windows = {}
    for number, item in enumerate(map(split, items)):
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            windows.setdefault(tuple(item[i : i + size]), set()).add(str(number))
    for r in found:
        words, hit, names = split(texts[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(words[i : i + size])]
        assert {w for s in r.leaks.spans for w in range(s.start, s.start + s.length)} == hit
        assert (r.leaks.n_words, r.leaks.items) == (len(words), sorted(names))


def test_longest_match_and_removal(spark):
    item = " ".join(f"w{i}" for i in range(40))
    texts = ["so " + item[:100] + "! so", " ".join(item.split()[:9]), "W0-W1 " + item[6:], None]
    docs, benchmark = documents(spark, texts), spark.createDataFrame([(None, item)], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in decontamination.with_leaks(docs, benchmark).collect()}
    assert [found[i].longest for i in range(4)] == [len(item[:100].split()) - (item[100] != " "), 0, 40, 0]
    assert found[2].items == [""]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [1, 3]
    assert decontamination.without_leaks(docs, benchmark).columns == docs.columns
    assert decontamination.without_leaks(docs, benchmark.where("false")).count() == 4
    assert decontamination.with_leaks(docs.where("false"), benchmark).count() == 0


@pytest.mark.parametrize("shard_words", [40, 3_000_000])
def test_phrases_of_several_shards_add_up(spark, shard_words):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("New new york city hall is in the".split()) + rng.choice(["", "", "", ".", "\n"]) for _ in range(60))
             for _ in range(30)] + [None, "", " . ", "york " * 5000]
    docs = documents(spark, texts, None)
    want = {"": 0}
    for text in texts:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").lower()):
            words = [w for w in re.split("[ \t]+", piece) if w]
            want[""] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    phrase = " ".join(words[i : i + size])
                    want[phrase] = want.get(phrase, 0) + 1
    found = collocations.phrase_counts(docs, least=5, shard_words=shard_words).collect()
    got = {r.phrase: r.n for r in found}
    assert {r.lang for r in found} == {"und"} and len(found) == len(got)
    # Words that are in no frequent pair of a shard's texts still count.
    assert got == {p: n for p, n in want.items() if n >= 5 or p == ""}
    assert collocations.collocations(docs.where("false")).count() == 0


def test_negatives_of_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 9, 4) / 4).tolist(), int(i % 3)) for i in range(120)]
    rows += [(200, None, 1), (201, [1.0, None, 0.0, 0.0], 1), (202, [float("nan")] * 4, 0), (None, [1.0] * 4, 0), (203, [1.0], 0),
             (204, [1.0] * 4, None), (205, [], 1), (7, rows[7][1], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as rank", "2 as score")
    got = hard_negatives.hard_negatives(vectors, "row_id % 10 = 0", positives=3, negatives=4, anchor_block=5, row_block=30).collect()
    sound = [(i, np.floor(256 * np.array(v)), k) for i, v, k in rows if i is not None and i < 120]
    want = []
    for a, x, k in sound[:120:10]:
        scored = sorted((-int(x @ y), i, m) for i, y, m in sound if i != a)
        for p, positive, _ in [s for s in scored if s[2] == k][:3]:
            fit = [s for s in scored if s[2] != k and -30 * p <= -100 * s[0] <= -90 * p][:4]
            want += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(fit, 1)]
    assert want and sorted(map(tuple, got)) == sorted(want)
    assert hard_negatives.hard_negatives(vectors.where("false"), "true").count() == 0
