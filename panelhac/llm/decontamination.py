"""Benchmark passages in training texts, found with suffix arrays of the training words.

The texts of a task are taken in shards of a few megabytes.  All places of a
shard are sorted by the words that follow them, and each suffix of each benchmark
item is looked up there by binary search: the places that begin with its first
``window`` words lie side by side.  Words that no item has cannot be part of a
match, so runs of other words are all that a suffix array holds.  The longest
verbatim match at each place found comes from the sorted suffixes of the items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import saved, ship_package
from .suffixes import suffix_array
from .words import byte_set, chunks, split_words, text_bytes

#: Digits, letters, and every byte of characters outside ASCII.
LETTERS = byte_set((48, 57), (65, 90), (97, 122), (128, 255))
LEAKS = "struct<n_words: long, spans: array<struct<start: long, length: long>>, items: array<string>, longest: long>"
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def _shared(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words, ``limit`` at most, are the same from ``i`` on in ``a`` and from ``j`` on in ``b``."""
    same = np.zeros(len(i), np.int64)
    more = np.arange(len(i))
    while len(more):
        ahead = same[more, None] + np.arange(16)
        # Both arrays end with a mark that the other does not hold.
        equal = a[np.minimum(i[more, None] + ahead, len(a) - 1)] == b[np.minimum(j[more, None] + ahead, len(b) - 1)]
        run = np.where(equal.all(axis=1), 16, equal.argmin(axis=1))
        same[more] += run
        more = more[(run == 16) & (same[more] < limit[more])]
    return np.minimum(same, limit)


def _place(order, words, query, starts, limit, after: bool) -> np.ndarray:
    """Where the ``limit`` words from ``starts`` on in ``query`` belong among the sorted suffixes of ``words``."""
    lo, hi = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
    while (lo < hi).any():
        mid = (lo + hi) // 2
        at = order[np.minimum(mid, len(order) - 1)]
        n = _shared(words, at, query, starts, limit)
        next_word = words[np.minimum(at + n, len(words) - 1)], query[np.minimum(starts + n, len(query) - 1)]
        less = np.where(n == limit, after, next_word[0] < next_word[1])
        lo, hi = np.where((lo < hi) & less, mid + 1, lo), np.where((lo < hi) & ~less, mid, hi)
    return lo


class Items(NamedTuple):
    """Benchmark items ready for the search: their words end to end, and every window of them."""

    ids: list[str]
    vocabulary: pa.Array
    words: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray


def _items(rows: pa.Table, window: int) -> Items:
    ids, owner = np.unique(np.array(rows.column(0).to_pylist(), object), return_inverse=True)
    data, offsets = text_bytes(rows.column(1).combine_chunks())
    found, begin = split_words(data, offsets, LETTERS)
    coded = found.dictionary_encode()
    bounds = np.searchsorted(begin, offsets)
    # A mark of -2 stands before and after each item.
    words = np.insert(coded.indices.to_numpy().astype(np.int64), [0, *bounds[1:]], -2)
    first, n = bounds[:-1] + np.arange(1, len(offsets)), np.diff(bounds)
    size = np.minimum(n, window)
    windows = np.where(n > 0, n - size + 1, 0)
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return Items(
        ids.tolist(), coded.dictionary, words, suffix_array(words, int(n.max(initial=1))), np.repeat(first, windows) + place,
        np.repeat(size, windows), np.repeat(owner, windows),
    )


def _runs(ids: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words inside one text, a mark of -1 after each, and the place of every entry in ``ids``."""
    known = np.concatenate([ids >= 0, [False]])
    edge = np.zeros(len(ids) + 1, bool)
    edge[bounds] = True
    begin = np.flatnonzero(known[:-1] & (~np.concatenate([[False], known[:-2]]) | edge[:-1]))
    end = np.flatnonzero(known[:-1] & (~known[1:] | edge[1:])) + 1
    long_enough = end - begin >= shortest
    begin, sizes = begin[long_enough], (end - begin)[long_enough] + 1
    ends = np.cumsum(sizes)
    place = np.arange(sizes.sum()) + np.repeat(begin - ends + sizes, sizes)
    words = ids[np.minimum(place, len(ids) - 1)]
    words[ends - 1] = -1
    return words, place


def _leaks(texts: pa.Array, before: pa.StructArray, items: Items, window: int) -> pa.StructArray:
    """``before``, the matches of each text with earlier items, together with those of ``items``."""
    data, offsets = text_bytes(texts)
    found, begin = split_words(data, offsets, LETTERS)
    bounds = np.searchsorted(begin, offsets)
    ids = pc.index_in(found, value_set=items.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    words, place = _runs(ids, bounds, int(items.sizes.min(initial=window)))
    change = np.zeros(len(ids) + 1, np.int64)
    longest = before.field("longest").to_numpy(zero_copy_only=False).copy()
    listed = before.field("items").to_pylist()
    spans = before.field("spans")
    if len(spans.flatten()):
        starts = spans.flatten().field("start").to_numpy() + bounds[pc.list_parent_indices(spans).to_numpy()]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + spans.flatten().field("length").to_numpy(), -1)
    if len(words):
        order = suffix_array(words, window)
        lo, hi = (_place(order, words, items.words, items.starts, items.sizes, after) for after in (False, True))
        some = np.flatnonzero(lo < hi)
        # Equal windows of several items share their places.
        _, first, group = np.unique(lo[some] * (window + 1) + items.sizes[some], return_index=True, return_inverse=True)
        low, count, size = lo[some][first], (hi - lo)[some][first], items.sizes[some][first]
        at = order[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        np.add.at(change, place[at], 1)
        np.add.at(change, place[at] + np.repeat(size, count), -1)
        doc = np.searchsorted(bounds, place[at], "right") - 1
        hits = np.unique(doc * len(first) + np.repeat(np.arange(len(first)), count)) if len(at) else at
        owners = np.split(items.owners[some][np.argsort(group, kind="stable")], np.cumsum(np.bincount(group))[:-1])
        cuts = np.flatnonzero(np.diff(hits // max(len(first), 1), prepend=-1))
        for one in np.split(hits, cuts[1:]) if len(hits) else ():
            row = one[0] // len(first)
            new = np.unique(np.concatenate([owners[g] for g in one % len(first)]))
            listed[row] = sorted({*listed[row], *(items.ids[i] for i in new)})
        begins = np.unique(at)
        no_limit = np.full(len(begins), len(items.words))
        near = _place(items.order, items.words, words, begins, no_limit, False)
        for neighbour in (np.maximum(near - 1, 0), np.minimum(near, len(items.order) - 1)):
            length = _shared(items.words, items.order[neighbour], words, begins, no_limit)
            np.maximum.at(longest, np.searchsorted(bounds, place[begins], "right") - 1, length)
    hit = np.cumsum(change[:-1]) > 0
    edge = np.zeros(len(ids) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(hit & (~np.concatenate([[False], hit[:-1]]) | edge[:-1]))
    end = np.flatnonzero(hit & (~np.concatenate([hit[1:], [False]]) | edge[1:])) + 1
    row = np.searchsorted(bounds, start, "right") - 1
    pieces = pa.StructArray.from_arrays([pa.array(start - bounds[row]), pa.array(end - start)], fields=list(_SPAN))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds).astype(np.int32)), pieces)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), lists, pa.array(listed, pa.list_(pa.string())), pa.array(longest)],
        ["n_words", "spans", "items", "longest"],
    )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_id: str = "item_id",
    item_text: str = "text", name: str = "leaks", block_bytes: int = 32 << 20, shard_bytes: int = 8 << 20,
) -> DataFrame:
    """All rows and columns of ``docs`` with ``name``: what each text shares with the items of ``benchmark``.

    ``n_words`` counts the text's words; ``spans`` are the stretches of words that
    lie in a shared window; ``items`` are the ids of the items that such windows
    come from, in order of their text; ``longest`` is the length in words of the
    longest verbatim match.  A window is ``window`` words of an item in a row, or
    a whole item that is shorter.  Words are runs of letters and digits, A-Z as
    a-z.  Null and empty texts and items match nothing.  Items that repeat an id
    count as one; one without an id is listed as an empty string.  A column
    ``name`` in ``docs`` is replaced.

    Items are searched for in blocks of about ``block_bytes``, so that every task
    holds one block at a time, however long the benchmark is.
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    tests = benchmark.select(
        F.coalesce(benchmark[item_id].cast("string"), F.lit("")), benchmark[item_text].alias("text")
    ).where("text is not null")
    blocks = -(-(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    kept = [c for c in docs.columns if c != name]
    found = docs.select(
        *kept, F.from_json(F.lit('{"n_words": 0, "spans": [], "items": [], "longest": 0}'), LEAKS).alias(name)
    )
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(name, found.schema[name].dataType)])
    text_at = kept.index(text_col)
    for block in range(max(blocks, 1)):
        # Without any items this pass still counts the words.
        rows = tests.where(F.pmod(F.xxhash64("text"), F.lit(max(blocks, 1))) == block).toArrow()
        shared = sc.broadcast(_items(rows, window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo, hi in chunks(batch.column(text_at), shard_bytes):
                    part = batch.slice(lo, hi - lo)
                    leaks = _leaks(part.column(text_at), part.column(len(kept)), shared.value, window)
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], leaks], [*kept, name])

        if block:
            found = saved(found, "leaks")
        found = found.mapInArrow(run, schema)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window with the benchmark; see ``with_leaks``."""
    name = "_leaks" + "_" * max(map(len, docs.columns))
    return with_leaks(docs, benchmark, name=name, **options).where(F.size(f"{name}.spans") == 0).drop(name)
