"""Token ids of whole documents, as compact binary columns."""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ..session import ship_package

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The binary columns hold little-endian unsigned 16-bit ids; the vocabulary has 50,257.
ID_TYPE = np.dtype("<u2")
#: White space of this length is left to the slower tokenizer: tiktoken's split fails on a million characters of it.
LONG_BLANK = 100_000
_BLANK = re.compile(r"\s+")


@functools.lru_cache(maxsize=2)
def encoding(folder: str | None = None) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary of ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=2)
def encoder(folder: str | None = None) -> Callable[[str], list[int]]:
    """Ids of a text as ``byte_bpe_50k.json`` in ``folder`` defines them.

    tiktoken gives the same ids several times as fast, except for texts that hold
    an added token, such as an end marker, or very long white space.
    """
    fast = encoding(folder).encode_ordinary
    whole = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    added = [token.content for token in whole.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or (
            len(text) >= LONG_BLANK and max(map(len, _BLANK.findall(text)), default=0) >= LONG_BLANK
        ):
            return whole.encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode


def token_batches(
    batches: Iterator[pa.RecordBatch], end_id: int, folder: str | None = None
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids of the rows (first column: id, second: text), each text closed by ``end_id``; a null text is empty."""
    encode = encoder(folder)
    for batch in batches:
        texts = batch.column(1)
        for lo in range(0, batch.num_rows, 256):
            ids = [
                np.frombuffer(array("H", [*encode(t.as_py() or ""), end_id]), np.uint16)
                for t in texts.slice(lo, 256)
            ]
            yield batch.column(0).slice(lo, 256), ids


def tokenised(docs: DataFrame, id_col: str, text_col: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, its ids, and where they start among those of its task.

    ``part`` numbers the task and ``part_start`` counts the ids that the task
    produced before; both only hold for the evaluation that computed them, so
    write the result before using them.
    """
    ship_package(docs.sparkSession)
    pair = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for doc_ids, ids in token_batches(batches, end_id, folder):
            sizes = np.array([len(x) for x in ids], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(sizes), pa.array(starts),
                 pa.array(np.full(len(ids), part, np.int32))],
                ["doc_id", "ids", "doc_tokens", "part_start", "part"],
            )

    return pair.mapInArrow(run, "doc_id long, ids binary, doc_tokens long, part_start long, part int")
