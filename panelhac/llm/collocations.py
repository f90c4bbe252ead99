"""Phrases whose words belong together, counted with an FM-index per shard of texts.

Texts are cut into pieces at punctuation, and a million words or so of pieces make a
shard.  Its index is the Burrows-Wheeler transform of the word ids, sorted as deep
as the longest phrase.  All places where a phrase begins are an interval there.
One step to the left extends the intervals of all phrases at once by every word
that comes before them, so phrases of each length are counted without looking at
the text again, and each knows the phrase without its first and without its last
word.

The counts of all shards are summed.  A phrase can only be frequent if its word
pairs are, so shards first report their pairs, learn which of them are frequent
everywhere together, and then list only phrases made of those.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved, ship_package
from .shingles import mixed
from .suffixes import suffix_array
from .words import byte_set, chunks, split_words, text_bytes

#: Bytes that end a piece: line breaks and ``! , . : ; ?``.
BREAKS = byte_set((10, 13), (33, 33), (44, 44), (46, 46), (58, 59), (63, 63))
LETTERS = ~BREAKS & ~byte_set((9, 9), (32, 32))


class Shard(NamedTuple):
    """An FM-index; word 0 is the mark between pieces."""

    transform: np.ndarray
    words: list[str]
    groups: np.ndarray

    def packed(self) -> list[bytes]:
        return [zlib.compress(x, 1) for x in (
            self.transform.astype(np.uint32).tobytes(), " ".join(self.words).encode(), self.groups.astype(np.uint16).tobytes()
        )]

    @staticmethod
    def unpacked(transform: bytes, words: bytes, groups: bytes) -> Shard:
        ids, spelled, owners = map(zlib.decompress, (transform, words, groups))
        return Shard(np.frombuffer(ids, np.uint32).astype(np.int64), spelled.decode().split(" "), np.frombuffer(owners, np.uint16))


def _shards(texts: pa.Array, groups: np.ndarray, longest: int, shard_words: int) -> Iterator[Shard]:
    """Indexes of all words of ``texts``; equal words of different ``groups`` are told apart."""
    data, offsets = text_bytes(texts)
    found, begin = split_words(data, offsets, LETTERS)
    if not len(found):
        return
    coded = found.dictionary_encode()
    text = np.searchsorted(offsets, begin, "right") - 1
    piece = np.searchsorted(np.flatnonzero(BREAKS[data]), begin) + text
    keys = groups[text] * len(coded.dictionary) + coded.indices.to_numpy()
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    lo = 0
    while lo < len(keys):
        # A shard ends where a piece does.
        cut = np.searchsorted(starts, lo + shard_words, "right")
        hi = max(int(starts[cut - 1]), lo) if cut < len(starts) else len(keys)
        hi = hi if hi > lo else int(starts[cut]) if cut < len(starts) else len(keys)
        kinds, ids = np.unique(keys[lo:hi], return_inverse=True)
        inner = starts[(starts >= lo) & (starts < hi)] - lo
        marked = np.append(np.insert(ids + 1, inner, 0), 0)
        order = suffix_array(marked, longest)
        group, word = np.divmod(kinds, len(coded.dictionary))
        spelled = coded.dictionary.take(pa.array(word)).cast(pa.large_string()).to_pylist()
        yield Shard(marked[order - 1], spelled, group)
        lo = hi


class Intervals:
    """Phrases of a shard, from one word to ``longest``.

    ``ids[n - 1][i]`` is the phrase of ``n`` words at the ``i``-th place in sorted
    order, and ``whole[n - 1][i]`` tells whether it lies within a piece.
    """

    def __init__(self, shard: Shard, longest: int):
        # The place that follows each place in the text, one word to the right.
        self.after = np.argsort(shard.transform, kind="stable")
        self.first = shard.transform[self.after]
        self.ids = [self._numbered(np.diff(self.first, prepend=-1) != 0)]
        self.whole = [self.first > 0]
        for _ in range(longest - 1):
            rest = self.ids[-1][self.after]
            self.ids.append(self._numbered((np.diff(rest, prepend=-1) != 0) | (np.diff(self.first, prepend=-1) != 0)))
            self.whole.append(self.whole[0] & self.whole[-1][self.after])

    @staticmethod
    def _numbered(new: np.ndarray) -> np.ndarray:
        return np.cumsum(new) - 1

    def counted(self, length: int, where: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The first place and the count of each phrase of ``length`` words at the places ``where`` holds."""
        inside = self.whole[length - 1] if where is None else where
        starts = np.flatnonzero(np.diff(self.ids[length - 1], prepend=-1))
        counts = np.diff(starts, append=len(self.first))
        kept = inside[starts]
        return starts[kept], counts[kept]

    def words(self, places: np.ndarray, length: int) -> np.ndarray:
        """The words of the phrases at ``places``, read off step by step."""
        read = []
        for _ in range(length):
            read.append(self.first[places] - 1)
            places = self.after[places]
        return np.stack(read, axis=1)


def _pair_hashes(shard: Shard, groups: list[str], pairs: np.ndarray) -> np.ndarray:
    """64-bit hashes of word pairs that are the same in every shard."""
    spelled = pd.util.hash_array(np.array(shard.words, object), categorize=False)
    own = pd.util.hash_array(np.array(groups, object), categorize=False)[shard.groups]
    with np.errstate(over="ignore"):
        return mixed(mixed(own[pairs[:, 0]] + mixed(spelled[pairs[:, 0]])) * np.uint64(3) + spelled[pairs[:, 1]]).view(np.int64)


def phrase_counts(
    docs: DataFrame, least: int = 30, longest: int = 4, text_col: str = "text", group_col: str = "lang",
    no_group: str = "und", shard_words: int = 1_500_000,
) -> DataFrame:
    """How often each word and each phrase up to ``longest`` words occurs: ``lang``, ``phrase``, ``n``.

    Only rows with ``n`` of at least ``least`` are returned, and one for the empty
    phrase, whose count is that of all words.  Words lie between spaces and tabs,
    A-Z as a-z; phrases do not reach over punctuation or line breaks.  Null texts
    are empty, and a null group is ``no_group``.
    """
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi in chunks(batch.column(0), 8 * shard_words):
                part = batch.slice(lo, hi - lo)
                coded = part.column(1).dictionary_encode()
                names = coded.dictionary.to_pylist()
                for shard in _shards(part.column(0), coded.indices.to_numpy().astype(np.int64), longest, shard_words):
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(fields, (number, names, *shard.packed())))]
                    )
                    number += 1

    fields = ["shard", "names", "transform", "words", "groups"]
    texts = docs.select(docs[text_col], F.coalesce(docs[group_col].cast("string"), F.lit(no_group)))
    shards = saved(
        texts.mapInArrow(index, "shard long, names array<string>, transform binary, words binary, groups binary"), "shards"
    )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, names, *packed = (c[row].as_py() for c in batch.columns)
                shard = Shard.unpacked(*packed)
                found = Intervals(shard, 2)
                places, counts = found.counted(2)
                hashes = _pair_hashes(shard, names, found.words(places, 2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), number)), pa.array(hashes), pa.array(counts)], ["shard", "pair", "n"]
                )

    # The sum goes back to every shard that has the pair.
    everywhere = F.sum("n").over(Window.partitionBy("pair"))
    known = shards.mapInArrow(pairs, "shard long, pair long, n long").withColumn("all", everywhere)
    known = known.where(F.col("all") >= least).select("shard", "pair")

    def phrases(shard: pa.Table, frequent: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        _, names, *packed = (shard.column(c)[0].as_py() for c in fields)
        shard = Shard.unpacked(*packed)
        found = Intervals(shard, longest)
        names, spelled = np.array(names, object), np.array(shard.words, object)
        places, counts = found.counted(2)
        known = np.isin(_pair_hashes(shard, names, found.words(places, 2)), frequent.column("pair").to_numpy())
        pair_known = np.zeros(found.ids[1][-1] + 1, bool)
        pair_known[found.ids[1][places[known]]] = True
        alive = found.whole[0]
        totals = np.bincount(shard.groups[found.first[alive] - 1], minlength=len(names))
        used = totals > 0
        langs, texts, sums = [names[used]], [np.full(used.sum(), "", object)], [totals[used]]
        good, ahead = pair_known[found.ids[1]], np.arange(len(found.first))
        for length in range(1, longest + 1):
            if length > 1:
                alive = alive & good[ahead]
                ahead = found.after[ahead]
            places, counts = found.counted(length, alive)
            words = found.words(places, length)
            text = spelled[words[:, 0]]
            for i in range(1, length):
                text = text + " " + spelled[words[:, i]]
            langs.append(names[shard.groups[words[:, 0]]])
            texts.append(text)
            sums.append(counts)
        return pa.table({
            "lang": pa.array(np.concatenate(langs), pa.string()), "phrase": pa.array(np.concatenate(texts), pa.string()),
            "n": pa.array(np.concatenate(sums)),
        })

    counted = shards.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(phrases, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, **options) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most.

    ``a`` is how often the phrase occurs and ``n`` the number of words.  Cutting the
    phrase in two gives parts that occur ``l`` and ``r`` times, and the score
    ``2000000 * a / (l + r)``, rounded down; the cut with the lowest score counts, of
    equal ones the first.  Phrases that lie in a longer one which occurs at least
    ``covered`` percent as often are left out.  ``rank`` goes by score, then ``a``,
    then the phrase.  For further options and odd input see ``phrase_counts``.
    """
    counts = saved(phrase_counts(docs, least, **options), "phrases")
    size = F.size(F.split("phrase", " "))
    found = counts.withColumn("size", size).where("size > 1").withColumnRenamed("n", "a")
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cut = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "l_part": F.expr("substring_index(phrase, ' ', k)"), "r_part": F.expr("substring_index(phrase, ' ', k - size)")
    })
    cut = cut.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).withColumn(
        "score", F.expr("cast(a as decimal(38, 0)) * 2000000 div (l + r)")
    )
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = found.where("size > 2").withColumn("words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("end", F.explode(F.sequence("words", "size"))).select(
        "lang", F.expr("substring_index(substring_index(phrase, ' ', end), ' ', -words)").alias("phrase"), "a"
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
