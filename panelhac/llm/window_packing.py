"""Packing by concatenation: documents laid end to end and cut into windows of fixed length.

The place of a document in the endless stream of ids is the number of ids in
earlier tasks plus those before it in its own task.  A first pass tokenises the
texts and counts; the totals, one number per task, are summed up in order; a
second pass cuts each document where windows end.  No document moves between
machines, and only the window at a task's border has pieces from two tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .tokens import ID_TYPE, tokenised


def window_pieces(
    docs: DataFrame,
    window: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """The pieces of documents that fill windows of ``window`` ids, with the ids.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (16-bit), ``ids_crc32`` (of the ids in 32 bits),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its
    window).  Every document ends with ``end_id``, so that an empty or null text
    still has one id.  Rows that repeat an id are packed one by one.  All windows
    are full except the last.
    """
    tokens = saved(tokenised(docs, id_col, text_col, end_id, tokenizer_dir), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    starts = dict(zip((r.part for r in totals), np.cumsum([0, *(r.n for r in totals)]).tolist()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            doc_ids, blobs, parts, firsts = (batch.column(c) for c in ("doc_id", "ids", "part", "part_start"))
            for doc_id, blob, part, first in zip(doc_ids.to_pylist(), blobs, parts.to_pylist(), firsts.to_pylist()):
                ids = np.frombuffer(blob.as_buffer(), ID_TYPE)
                place, at = starts[part] + first, 0
                while at < len(ids):
                    sequence, offset = divmod(place + at, window)
                    piece = ids[at : at + window - offset]
                    crc = zlib.crc32(piece.astype("<u4"))
                    rows.append((doc_id, at, len(piece), piece.tobytes(), crc, len(ids), sequence, offset))
                    at += len(piece)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return tokens.mapInArrow(cut, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names))


def full_windows(pieces: DataFrame, window: int = 1024, pad_id: int = 0) -> DataFrame:
    """The windows themselves: ``sequence_id``, ``ids`` padded to ``window``, and ``used`` ids of it."""
    joined = F.aggregate(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))), F.lit(b""), lambda a, x: F.concat(a, x["ids"])
    )
    pad = F.lit(np.full(window, pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.substring(F.concat(joined, pad), 1, window * ID_TYPE.itemsize).alias("ids"), F.sum("length").alias("used")
    )
