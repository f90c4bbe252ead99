"""Near duplicates by shared word shingles, found with SuperMinHash.

SuperMinHash lets every element of a set bid for the slots of a signature in an
order of its own, with a bid that grows from turn to turn.  Bids of one set are
thereby spread evenly over the slots, which lowers the variance against
independent hashes, and bidding stops as soon as no later bid can win.

Signatures only propose: documents that agree in a band of slots are candidates,
and links hold after a comparison of the full sets.  First each document is held
against one partner, which joins most groups of copies.  Documents that share a
band but not yet a group, and whose signatures are alike, then meet in one place
with their full sets.  There every such pair is compared, unless links found
before already join it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved, ship_package
from .blocks import compare_in_blocks
from .components import components
from .shingles import mixed, shingle_chunks, shingle_sets

#: Slots of a signature and how many make a band: at a similarity of 0.8 two
#: sets share none of 32 bands three times in a million.
SLOTS, BAND = 160, 5
#: Estimates stray from a similarity of 0.8 by 0.032 (one standard deviation); this is almost five.
SLACK = 0.15
#: Shingles of the documents that are compared in full at a time; each document counts for 1,024 more.
BLOCK = 1 << 20


def super_minhash(elements: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signatures of the sets ``elements[bounds[i]:bounds[i + 1]]`` of 64-bit hashes, one row each.

    A slot holds its lowest bid: the turn in the upper byte, a fraction below.
    All sets bid at once; a set drops out when its highest slot beats every bid
    of the next turn.  Slots of an empty set stay at the maximum.
    """
    lowest = np.full((len(bounds) - 1, slots), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    state, order = elements, None
    for turn in range(slots):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        bid = (state >> np.uint64(8)) | (np.uint64(turn) << np.uint64(56))
        pick = turn + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(slots - turn) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(state))
        if turn:
            slot = order[rows, pick]
            order[rows, pick] = order[:, turn]
        else:
            slot = pick
        np.minimum.at(lowest.reshape(-1), owner * slots + slot, bid)
        bidding = ((lowest.max(axis=1) >> np.uint64(56)) > turn)[owner]
        if not bidding.any():
            break
        if not turn:  # each element's own order of the slots, with its first pick swapped to the front
            owner, state, pick = owner[bidding], state[bidding], pick[bidding]
            order = np.tile(np.arange(slots, dtype=np.int16), (len(state), 1))
            order[np.arange(len(state)), pick] = 0
        elif bidding.mean() < 0.7:
            owner, state, order = owner[bidding], state[bidding], order[bidding]
    return lowest


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set (``f1``, ``f2``), the hashes of its
    ``bands`` and the lowest byte of each slot (``slots``)."""
    weights = mixed(np.arange(1, BAND + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, bounds in shingle_chunks(batch.column(1), shingle):
                signature = super_minhash(found, bounds)
                grouped = mixed(signature).reshape(len(signature), -1, BAND) * weights
                band = mixed(grouped.sum(axis=2, dtype=np.uint64) + np.arange(SLOTS // BAND, dtype=np.uint64))
                filled = np.diff(bounds) > 0
                sums = [np.concatenate([[0], np.cumsum(mixed(x), dtype=np.uint64)]).astype(np.uint64)[bounds]
                        for x in (found, found ^ weights[0])]
                ids = batch.column(0).slice(at, len(filled))
                at += len(filled)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(bounds)), *(pa.array(np.diff(x).view(np.int64)) for x in sums),
                     pa.array([x if f else [] for x, f in zip(band.view(np.int64), filled)], pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in signature.astype(np.uint8)], pa.binary())],
                    ["doc_id", "n_shingles", "f1", "f2", "bands", "slots"],
                )

    pair = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col])
    return pair.mapInArrow(
        run, "doc_id long, n_shingles long, f1 long, f2 long, bands array<long>, slots binary"
    )


def _id_filter(ids: DataFrame, bits: int = 1 << 24) -> np.ndarray:
    """A bit per hash of an id, in 2 MB at any size of ``ids``; other ids pass by chance only."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    words = ids.select((place / 32).cast("int").alias("w"), (F.lit(1).cast("long") * F.expr(
        f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {bits}) % 32 as int))")).alias("b"))
    out = np.zeros(bits // 32, np.uint32)
    found = words.groupBy("w").agg(F.bit_or("b").alias("b")).toPandas()
    out[found["w"].to_numpy()] = found["b"].to_numpy().astype(np.uint32)
    return out


def full_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Shingle sets (``found``: sorted 64-bit hashes) of the documents in ``ids``, and by chance of a few others."""
    spark, bits = docs.sparkSession, 1 << 24
    wanted = spark.sparkContext.broadcast(_id_filter(ids, bits))
    pair = docs.select(
        docs[id_col].cast("long").alias("doc_id"), docs[text_col],
        F.pmod(F.xxhash64(docs[id_col].cast("long")), F.lit(bits)).alias("place"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((wanted.value[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1))
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                sets = [x.tobytes() for x in shingle_sets(part.column(1), shingle)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["doc_id", "found"])

    return pair.mapInArrow(run, "doc_id long, found binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets share at least ``percent`` per cent of their union."""
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("found").alias("y")), "b").join(
        sets.select(F.col("doc_id").alias("a"), F.col("found").alias("x")), "a"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


class _Block:
    """Rows of one pair of blocks, and which of them may be linked across components."""

    def __init__(self, rows: pa.Table, side: np.ndarray, percent: int):
        self.ids, self.parts, self.sizes = (rows.column(c).to_numpy() for c in ("doc_id", "component_id", "n_shingles"))
        self.slots = np.frombuffer(b"".join(rows.column("slots").to_pylist()), np.uint8).reshape(len(self.ids), -1)
        self.side, self.percent = side, percent

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each row with its partners of other components."""
        both = self.side.any()
        others = np.flatnonzero(self.side == both)
        for i in np.flatnonzero(self.side == 0).tolist():
            js = others if both else others[i + 1 :]
            low, high = np.minimum(self.sizes[js], self.sizes[i]), np.maximum(self.sizes[js], self.sizes[i])
            js = js[(self.parts[js] != self.parts[i]) & (100 * low >= self.percent * high)]
            js = js[(self.slots[js] == self.slots[i]).mean(axis=1) >= self.percent / 100 - SLACK]
            if len(js):
                yield i, js

    def joining(self, groups: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Pairs ``a``, ``b`` that connect the ``groups`` of rows as all linked candidates do, and no more than that takes."""
        pairs = []
        for i, js in self.candidates():
            js = linked(i, js[groups[js] != groups[i]])
            joined, first = np.unique(groups[js], return_index=True)
            if len(joined):
                pairs += [(self.ids[i], x) for x in self.ids[js[first]]]
                groups[np.isin(groups, joined)] = groups[i]
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["a", "b"])


def _neighbourhoods(percent: int):
    """Connects all rows that are candidates of one another."""

    def compare(rows: pa.Table, side: np.ndarray) -> Iterator[pa.RecordBatch]:
        return _Block(rows, side, percent).joining(np.arange(rows.num_rows), lambda i, js: js)

    return compare


def _links(percent: int):
    """Connects components by links that hold on the full sets."""

    def compare(rows: pa.Table, side: np.ndarray) -> Iterator[pa.RecordBatch]:
        block = _Block(rows, side, percent)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("found")]

        def linked(i: int, js: np.ndarray) -> np.ndarray:
            if not len(js):
                return js
            own, others = sets[i], np.concatenate([sets[j] for j in js])
            hits = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
            shared = np.add.reduceat(hits, np.cumsum(block.sizes[js]) - block.sizes[js], dtype=np.int64)
            return js[100 * shared >= percent * (block.sizes[js] + len(own) - shared)]

        return block.joining(np.unique(block.parts, return_inverse=True)[1], linked)

    return compare


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept``.

    Two documents are linked if their sets of ``shingle``-word shingles share at
    least ``percent`` per cent of their union.  Null and empty texts are linked
    with nothing.  Rows that repeat an id have the same component; rows with a
    null id stay alone and are kept.
    """
    ship_package(docs.sparkSession)
    signed = saved(signatures(docs, id_col, text_col, shingle), "signatures")
    same = ["n_shingles", "f1", "f2"]
    # Equal sets are one class, which its smallest id stands for.
    classes = saved(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "classes"
    )
    stand_ins = signed.join(classes.select("doc_id", *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"])
    bands = stand_ins.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    members = saved(bands.join(shared.select("band", "a"), "band"), "members")

    sets = saved(full_sets(docs, members.select("doc_id").distinct(), id_col, text_col, shingle).dropDuplicates(["doc_id"]), "sets")
    nearest = members.groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a")).where("a < b").select("a", "b")
    links = saved(confirmed(nearest, sets, percent), "confirmed")
    joined = saved(components(links), "components")
    own_part = F.coalesce("component_id", "doc_id").alias("component_id")
    parts = members.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("band", "doc_id", own_part)
    split = parts.groupBy("band").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi"))
    described = stand_ins.select("doc_id", "n_shingles", "slots")
    unsettled = parts.join(split.where("lo < hi").select("band"), "band").join(described, "doc_id")
    near = compare_in_blocks(
        unsettled, "band", "doc_id", _neighbourhoods(percent), "a long, b long", settled="component_id"
    )
    places = components(near).select(F.col("id").alias("doc_id"), F.col("component_id").alias("place"))
    rows = (
        places.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("place", "doc_id", own_part)
        .join(described, "doc_id").join(sets, "doc_id")
    )
    more = compare_in_blocks(
        rows, "place", "doc_id", _links(percent), "a long, b long", BLOCK, F.col("n_shingles") + BLOCK // 1024, "component_id"
    )
    joined = saved(components(links.unionByName(more)), "components")

    named = classes.withColumnRenamed("doc_id", "id").join(joined, "id", "left")
    named = named.select(*same, F.coalesce("component_id", "id").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.select("doc_id", *same)
        .join(named, same, "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
