"""Corpus operators against plain Python on small rows made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelhac.llm import (
    best_fit_packing, embedding_dedup, exact_dedup, language, mixing, near_dedup, sharding, tokens, toxicity, warc,
    window_packing,
)

SCHEMA = "doc_id long, text string, source string, shard string"
WORDS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, nulls, empty, blank and very long texts."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("red blue stone river cloud seven moon tall".split()) + str(rng.randrange(60)) for _ in range(n))
    rows = [text(rng.randrange(1, 300)) for _ in range(60)]
    rows += [rows[0].replace(" ", "\t ", 1), rows[0], rows[1] + " end", rows[2] + " end", None, None, "", " \n", "One", "one", text(9000)]
    return spark.createDataFrame([(i, t, [None, "a", "b", "c"][i % 4], "x") for i, t in enumerate(rows)], SCHEMA).repartition(4).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_exact_groups(docs):
    norm = {r.doc_id: re.sub("[\x20\x09-\x0d]+", " ", r.text or "") for r in docs.collect()}
    for i, r in by_id(exact_dedup.duplicate_groups(docs)).items():
        same = [j for j in norm if norm[j] == norm[i]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), min(same) == i)


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_groups_match_all_pairs(docs, shingle):
    sets = {}
    for r in docs.collect():
        w = WORDS.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = by_id(near_dedup.near_duplicates(docs, shingle=shingle))
    assert links and {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_windows_hold_every_id_once(docs):
    encode = tokens.encoding().encode_ordinary
    ids = {r.doc_id: [*encode(r.text or ""), 0] for r in docs.collect()}
    pieces = window_packing.window_pieces(docs, window=64).collect()
    for i, want in ids.items():
        own = sorted((p.start, p) for p in pieces if p.doc_id == i)
        assert b"".join(p.ids for _, p in own) == np.array(want, "<u2").tobytes()
        assert all(p.ids_crc32 == zlib.crc32(np.array(want[s : s + p.length], "<u4")) for s, p in own)
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert [used[s] for s in sorted(used)][:-1] == [64] * (len(used) - 1)


def test_ids_of_markers_and_long_white_space(spark):
    """The texts are made up for the test."""
    texts = ["a <|endoftext|> b", "<|endoftext|>" * 2, " " * 1_000_000 + "a", "It's 10 o'clock,\n\n  é 東京 😀 "]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = tokens.tokenised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text").collect()
    found = {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in rows}
    assert found[0] == [64, 220, 50256, 275, 0]
    assert [found[i] == [*whole.encode(t).ids, 0] for i, t in enumerate(texts)] == [True] * len(texts)


def test_best_fit_rows_hold_every_id_once(docs):
    encode = tokens.encoding().encode_ordinary
    found = {}
    for r in best_fit_packing.packed_rows(docs, length=128).collect():
        row = np.frombuffer(r.ids, "<u2")
        assert len(row) == 128 and r.cu_seqlens[-1] == r.used
        for d, s, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found.setdefault(d, []).append((s, row[a:b].tolist()))
    assert {d: sum((x for _, x in sorted(p)), []) for d, p in found.items()} == {
        r.doc_id: [*encode(r.text or ""), 0] for r in docs.collect()
    }


def test_shards_are_exact_and_complete(docs):
    rows = sharding.shuffled_into_shards(docs, shards=7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(sharding.permuted(np.arange(1001), 1001, (1,))) == list(range(1001))


def test_few_rows_among_very_many_reach_all_shards_alike():
    rng, room = np.random.default_rng(5), np.full(40, 10**9)
    single = sum(sharding._drawn(rng, room, 1) for _ in range(4000))
    assert single.sum() == 4000 and 55 < single.min() and single.max() < 145
    many = np.array([sharding._drawn(rng, room, 40_000) for _ in range(300)])
    assert (many.sum(axis=1) == 40_000).all()
    assert many.mean(axis=0) == pytest.approx(1000, abs=10) and many.std() == pytest.approx(31.2, rel=0.03)
    small = [[f(good, bad, 30) for _ in range(20_000)] for good, bad in [(50, 20), (3, 900)]
             for f in (rng.hypergeometric, lambda *x: sharding._hypergeometric(rng, *x))]
    for a, b in (small[:2], small[2:]):
        assert np.bincount(a, minlength=31) / 20_000 == pytest.approx(np.bincount(b, minlength=31) / 20_000, abs=0.02)
    assert sharding._drawn(rng, np.array([10**9, 5, 0]), 10**9 + 5).tolist() == [10**9, 5, 0]


def test_mix_meets_targets(docs):
    rows = mixing.mixed_copies(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {r.doc_id: len(WORDS.findall(r.text or "")) for r in docs.collect()}
    assert all(0 <= r.copies <= 3 for r in rows)
    for target in {r.target for r in rows if r["size"] < 9000} - {r.target for r in rows if r["size"] == 9000}:
        assert sum(r.copies * r["size"] for r in rows if r.target == target) == pytest.approx(target, rel=0.03)


def test_archives_round_trip(spark):
    pages = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "é" * 200_000, 5: ""}
    df = spark.createDataFrame([(i, f"http://x/ {i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    rows = {int(r.record_id[10:-1]): r for r in warc.archived(df).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: "<urn:page:3>", 2: "<urn:page:5>", 3: None, 4: None, 5: None}
    assert all(r.verified and r.payload_bytes == len((pages[i] or "").encode()) for i, r in rows.items())
    assert rows[4].payload.decode() == pages[4] and rows[1].payload is None


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 32))
    rows = [*base, *(base[:20] + 0.1 * rng.standard_normal((20, 32))), base[0], 2 * base[1], np.zeros(32)]
    rows = [(i, x.astype(float).tolist(), i % 2) for i, x in enumerate(rows)] + [(90, None, 1), (91, [1.0, None], 1), (92, [float("nan")], 0)]
    cos = lambda x, y: np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y)
    sound = [r for r in rows if r[0] < 62]
    links = [(a, b) for a, x, k in sound for b, y, m in sound if a < b and k == m and cos(x, y) >= 0.98]
    want = components([r[0] for r in rows], links)
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert links and {r.vec_id: r.component_id for r in found} == want
    assert {r.vec_id: r.n_links for r in found} == {i: sum(i in x for x in links) for i in want}


def test_language_by_compression():
    known = {"a": b"the house and the river run over the hill " * 3, "b": b"das haus und der fluss gehen den berg hinab " * 3}
    classify = language.Classifier(known)
    assert classify("THE RIVER and the house")[0] == "a" and classify("der Fluss und das Haus")[0] == "b"
    assert classify("12 !")[0] == classify(None)[0] == language.UNKNOWN


def test_disguised_words_are_restored(spark):
    """The insults and their spellings are made up for the test."""
    texts = [(f"a quiet {w} by the sea {i}", int(w != "day")) for i in range(12) for w in ("stupid", "idiot", "day", "day")]
    labelled = spark.createDataFrame(texts, "text string, toxic int")
    model = toxicity.character_model(labelled)
    lexicon = toxicity.learn_lexicon(labelled, model)
    restore = toxicity.Restorer(model)
    for text in ("what an 1d10t", "you i d i o t", "stuuupid", "Idiot!"):
        assert {"idiot", "stupid"} & restore(text), text
    rows = spark.createDataFrame([("stupid 1d10t",), ("a quiet day",), (None,), ("",)], "text string")
    scores = [r.toxicity for r in toxicity.with_toxicity(rows, model, lexicon).collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.5


def test_every_disguise_counts(spark):
    """The insults and their spellings are made up for the test."""
    texts = [(f"a quiet {w} by the sea {i}", int(w != "day")) for i in range(12) for w in ("stupid", "idiot", "day", "day")]
    labelled = spark.createDataFrame(texts, "text string, toxic int")
    model = toxicity.character_model(labelled)
    lexicon = toxicity.learn_lexicon(labelled, model)
    disguises = [
        "1 d 1 0 t", "i d 1 o t", "idi07", "$tup1d", '"1d10t"', "*1d10t*", "you-1d10t", "(1d10t)", "idiiot", "sttupid",
        '"1 d 1 0 7"', "*i-d-1-0-7*", "1dii07", "i d i i 0 7", "a 1 d 1 0 7", '"$$tuup1d"', "1d-107!",
    ]
    clean = ["a quiet day in 1907, (by the sea) at 10 a.m.!", "a b c 1 2 3", "all too good"]
    rows = spark.createDataFrame([(f"by the {d} sea",) for d in disguises] + [(c,) for c in clean], "text string")
    scores = {r.text: r.toxicity for r in toxicity.with_toxicity(rows, model, lexicon).collect()}
    assert [d for d in disguises if scores[f"by the {d} sea"] < 0.5] == []
    assert [c for c in clean if scores[c] >= 0.5] == []


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (exact_dedup.duplicate_groups(none), near_dedup.near_duplicates(none), window_packing.window_pieces(none),
                   best_fit_packing.packed_rows(none), sharding.shuffled_into_shards(none), mixing.mixed_copies(none)):
        assert result.count() == 0
