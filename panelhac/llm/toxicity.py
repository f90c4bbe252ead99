"""Toxicity of texts whose offensive words may be disguised.

Disguised writing is taken as a noisy channel: someone meant a word and wrote
digits for letters, drew letters out, or set them apart.  Each odd stretch of
text is a lattice of the letters it may stand for; the Viterbi path under a
character model of the corpus restores the word.  The restored text is scored by
a lexicon of words and word beginnings learned from labelled documents.
"""

from __future__ import annotations

import functools
import re
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved, ship_package

#: Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
#: Costs, in nats, of writing a sign for a letter, drawing a letter out, and putting a sign in between.
SIGN, DRAWN, BETWEEN = 1.0, 0.5, 2.0
#: How often in a row the spelling of a known word may repeat a sign; longer runs are left to the character model.
MOST_REPEATED = 12
#: Lengths of the word beginnings that are looked up besides whole words.
STEMS = (4, 5, 6, 7)

_CODES = 64
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[223:256] = np.arange(27, 60)

_LETTER = r"[^\W\d_]"
_SIGN = "[" + re.escape("".join(STANDS_FOR)) + "]"
_MARK = rf"(?:{_LETTER}|{_SIGN})"
_WORDS = re.compile(rf"{_LETTER}+")
#: Letters and signs in a row, and the same with punctuation in between.
_RUNS = re.compile(rf"{_MARK}+")
_JOINED = re.compile(rf"(?:{_MARK}|[.*_-])+")
#: Letters and signs set apart one by one.
_APART = re.compile(rf"(?<![^\W_])(?<!{_SIGN}){_MARK}(?:[ .*_-]{_MARK}){{2,}}(?!{_MARK})")
_GAPS = re.compile(r"[ .*_-]+")
#: What makes a run worth decoding: a sign, or a letter written twice.
_ODD = re.compile(rf"{_SIGN}|({_LETTER})\1")


def _codes(text: str) -> np.ndarray:
    return _CODE[np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8)]


@functools.lru_cache(maxsize=10_000)
def _code(letter: str) -> int:
    return int(_codes(letter)[0])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over all texts; 64 x 64 x 64 at any size."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CODES**3, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for lo in range(0, len(texts), 256):
                c = _codes("  ".join(t.as_py() or "" for t in texts.slice(lo, 256)) + "  ")
                total += np.bincount((c[:-2] * _CODES + c[1:-1]) * _CODES + c[2:], minlength=_CODES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = docs.select(text_col).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    grams = np.full(_CODES**3, 0.1)
    grams[counts["gram"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    grams = grams.reshape(_CODES, _CODES, _CODES)
    return np.log(grams / grams.sum(axis=2, keepdims=True)).astype(np.float32)


def restored(odd: str, model: np.ndarray) -> str:
    """The likeliest word behind an odd stretch of lower-case text.

    A state of the lattice is the last two letters; each sign may be a letter, a
    repetition of the last one, or nothing.
    """
    # A path is its cost, its last letter and the path before that letter, so that long stretches take linear time.
    paths = {(0, 0): (0.0, ("", None))}
    for char in odd:
        nxt: dict[tuple[int, int], tuple[float, tuple]] = {}
        letters = STANDS_FOR.get(char, char if char.isalpha() else "")
        price = SIGN if char in STANDS_FOR else 0.0
        for (a, b), (cost, word) in paths.items():
            steps = []
            for letter in letters:
                code = _code(letter)
                steps.append(((b, code), cost + price - model.item(a, b, code), (letter, word)))
                if word[0] == letter:
                    steps.append(((a, b), cost + price + DRAWN, word))
            if not char.isalpha():
                steps.append(((a, b), cost + BETWEEN * (char in STANDS_FOR), word))
            for state, total, path in steps:
                if state not in nxt or total < nxt[state][0]:
                    nxt[state] = (total, path)
        paths = nxt
    word = min(((cost - float(model[a, b, 0]), word) for (a, b), (cost, word) in paths.items()), key=lambda x: x[0])[1]
    found = []
    while word[1] is not None:
        found.append(word[0])
        word = word[1]
    return "".join(reversed(found))


def _spellings(word: str) -> str:
    """Pattern of all ways to write ``word`` with signs for letters and letters drawn out."""
    signs = lambda letter: "".join(s for s, letters in STANDS_FOR.items() if letter in letters)
    runs = ((m[1], len(m[0])) for m in re.finditer(r"(.)\1*", word))
    return "".join(f"[{re.escape(letter + signs(letter))}]{{{n},{n + MOST_REPEATED}}}" for letter, n in runs)


class Restorer:
    """The distinct words of a text, those behind disguises included.

    A disguise may have several readings.  The likeliest one is taken, and besides
    it each of the ``known`` features (see ``features``) that the stretch can be
    read as, however rare its letters are.
    """

    def __init__(self, model: np.ndarray, known: Iterable[str] = ()):
        self.model = model
        spelled = [(f.rstrip("-"), _spellings(f.rstrip("-")), f.endswith("-")) for f in known]
        around = rf"{_SIGN}{{0,{MOST_REPEATED}}}"
        self.whole = [(w, re.compile(around + p + ("" if stem else rf"{around}\Z"))) for w, p, stem in spelled]
        self.inside = [(w, re.compile(p)) for w, p, _ in spelled]
        self.token = functools.lru_cache(maxsize=100_000)(self._token)
        self.apart = functools.lru_cache(maxsize=10_000)(self._apart)
        self.remembered = lambda call, odd: call(odd) if len(odd) < 100 else call.__wrapped__(odd)

    def _read(self, odd: str) -> set[str]:
        return set(_WORDS.findall(restored(odd, self.model)))

    def _token(self, token: str) -> frozenset[str]:
        """Words that a stretch without white space may hide."""
        words: set[str] = set()
        stretches = {*_RUNS.findall(token), *(_GAPS.sub("", x) for x in _JOINED.findall(token))} - {""}
        for odd in stretches:
            if _ODD.search(odd) and _WORDS.search(odd):
                words |= self._read(odd)
                if not odd.isalpha():
                    words.update(w for w, p in self.whole if p.match(odd))
        return frozenset(words)

    def _apart(self, spaced: str) -> frozenset[str]:
        """Words of letters set apart; where one ends and the next begins is not written."""
        odd = _GAPS.sub("", spaced)
        if not _WORDS.search(odd):
            return frozenset()
        return frozenset(self._read(odd) | {w for w, p in self.inside if p.search(odd)})

    def __call__(self, text: str | None) -> set[str]:
        low = (text or "").lower()
        words = set(_WORDS.findall(low))
        for token in filter(_ODD.search, set(low.split())):
            words |= self.remembered(self.token, token)
        for spaced in set(_APART.findall(low)):
            words |= self.remembered(self.apart, spaced)
        return words


def features(words: set[str]) -> set[str]:
    """Whole words, and beginnings marked by a hyphen."""
    return words | {w[:n] + "-" for w in words if len(w) > 3 for n in STEMS if len(w) >= n}


def learn_lexicon(
    labelled: DataFrame, model: np.ndarray, text_col: str = "text", label_col: str = "toxic", sample: int = 12_000,
    least_docs: int = 5, least_new: int = 2, least_precision: float = 0.7,
) -> dict[str, float]:
    """Features that give toxic texts away, each with the chance that a text holding it is toxic.

    At most ``sample`` labelled texts are used: distinct ones, lowest hashes
    first.  A feature needs ``least_docs`` toxic texts.  Features are chosen one by
    one, and each has to explain ``least_new`` toxic texts that no earlier one
    does, so that words which merely share a text with an offence are not taken
    for one.
    """
    ship_package(labelled.sparkSession)
    keyed = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")
    )
    chosen = keyed.groupBy("h").agg(F.max("toxic").alias("toxic")).orderBy("h").limit(sample)
    rows = keyed.select("h", "text").join(chosen, "h").dropDuplicates(["h"])
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                part = batch.slice(lo, 64)
                found = [sorted(features(restore(t.as_py()))) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(found, pa.list_(pa.string()))], ["h", "toxic", "found"]
                )

    seen = saved(rows.select("h", "text", "toxic").mapInArrow(run, "h long, toxic int, found array<string>"), "features")
    single = seen.select("h", "toxic", F.explode("found").alias("feature"))
    telling = single.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where(
        (F.col("bad") >= least_docs) & (F.col("bad") >= least_precision * F.col("n"))
    )
    counts = {r.feature: (r.bad, r.n) for r in telling.collect()}
    docs: dict[str, set[int]] = {f: set() for f in counts}
    for r in single.where("toxic = 1").join(telling.select("feature"), "feature").toLocalIterator():
        docs[r.feature].add(r.h)
    lexicon = {}
    while docs:
        # Most texts explained; of equal ones the shorter feature, which also covers words not seen yet.
        best = max(docs, key=lambda f: (len(docs[f]) * counts[f][0] / counts[f][1], -len(f), f))
        if len(docs[best]) < least_new:
            break
        lexicon[best] = (counts[best][0] + 0.5) / (counts[best][1] + 1)
        covered = docs.pop(best)
        docs = {f: left for f, d in docs.items() if len(left := d - covered) >= least_new}
    return lexicon


def score(words: set[str], lexicon: dict[str, float], base: float = 0.02) -> float:
    """Chance that at least one of the features found makes the text toxic."""
    clean = 1 - base
    for feature in features(words) & lexicon.keys():
        clean *= 1 - lexicon[feature]
    return 1 - clean


def with_toxicity(
    docs: DataFrame, model: np.ndarray, lexicon: dict[str, float], text_col: str = "text", name: str = "toxicity"
) -> DataFrame:
    """All rows and columns of ``docs`` with the score ``name``, from 0 to 1; a column of that name is replaced.

    Null and empty texts get the lowest score.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model, lexicon))

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, lexicon = shared.value
        restore = Restorer(model, lexicon)
        for batch in texts:
            yield batch.map(lambda t: score(restore(t), lexicon))

    return docs.withColumn(name, scored(text_col))
