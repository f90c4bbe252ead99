"""Packing by best-fit decreasing: pieces of documents put into rows with the least room that still holds them.

Each task packs the documents it reads, in lots of bounded size, so nothing is
exchanged.  The search for the fullest row that still has room is a walk
through a segment tree over capacities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..session import ship_package
from .tokens import ID_TYPE, token_batches


class Capacities:
    """Open rows by free room; ``take(n)`` gives the row with the least room of at least ``n``."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what has more room lies beyond the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of indexes into ``sizes``, none above ``length`` in sum; longest first, each to its tightest row."""
    open_rows, rows = Capacities(length), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        row, room = open_rows.take(sizes[i]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        open_rows.put(row, room - sizes[i])
    return rows


NAMES = ["sequence_id", "ids", "used", "cu_seqlens", "position_resets", "doc_ids", "doc_starts"]
TYPES = [pa.int64(), pa.binary(), pa.int32(), *[pa.list_(pa.int32())] * 2, *[pa.list_(pa.int64())] * 2]


def packed_rows(
    docs: DataFrame,
    length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    pad_id: int = 0,
    lot_tokens: int = 4_000_000,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Rows of an id matrix with ``length`` columns, and what attention needs to keep documents apart.

    ``ids`` holds one matrix row as little-endian unsigned 16-bit ids, padded
    with ``pad_id`` beyond ``used``.  ``cu_seqlens`` lists the borders of the
    pieces from 0 to ``used``; positions count from 0 again at each of
    ``position_resets``, which includes the start of the padding.  ``doc_ids``
    and ``doc_starts`` tell which document, and which of its ids, a piece starts
    with.  Documents longer than a row are split into full rows and a rest; no
    id is lost.  Null and empty texts have just ``end_id``; rows that repeat an
    id are packed one by one.
    """
    ship_package(docs.sparkSession)

    def pack(lot: list[tuple[int | None, int, np.ndarray]], first: int) -> pa.RecordBatch:
        rows = []
        for members in best_fit([len(x) for _, _, x in lot], length):
            pieces = [lot[i] for i in members]
            ids = np.full(length, pad_id, ID_TYPE)
            ends = np.cumsum([len(x) for _, _, x in pieces]).tolist()
            ids[: ends[-1]] = np.concatenate([x for _, _, x in pieces])
            borders = [0, *ends]
            resets = borders if ends[-1] < length else borders[:-1]
            rows.append((first + len(rows), ids.tobytes(), ends[-1], borders, resets,
                         [d for d, _, _ in pieces], [s for _, s, _ in pieces]))
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), TYPES)], NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, lot = TaskContext.get().partitionId() << 33, 0, []
        for doc_ids, texts in token_batches(batches, end_id, tokenizer_dir):
            for doc_id, ids in zip(doc_ids.to_pylist(), texts):
                lot += [(doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= lot_tokens:
                    out = pack(lot, first)
                    first, held, lot = first + out.num_rows, 0, []
                    yield out
        if lot:
            yield pack(lot, first)

    pair = docs.select(docs[id_col].cast("long"), docs[text_col])
    return pair.mapInArrow(
        run,
        "sequence_id long, ids binary, used int, cu_seqlens array<int>, position_resets array<int>,"
        " doc_ids array<long>, doc_starts array<long>",
    )
