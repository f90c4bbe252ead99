"""Language identification by compression.

For each language, excerpts of its documents become a raw dictionary for
zstandard.  A text is encoded with every dictionary; the one that leaves the
fewest bytes names its language.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, without digits and punctuation."""
    words = _OTHER.sub(" ", (text or "").lower()).strip()
    # Fractions and raised or circled digits count as word characters, but are no letters.
    return words.encode() if any(map(str.isalpha, words)) else b""


def language_dictionaries(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", excerpts: int = 256, excerpt_chars: int = 768
) -> dict[str, bytes]:
    """One dictionary for each language, from at most ``excerpts`` texts of it and ``excerpt_chars`` of each.

    The texts are dealt into ``excerpts`` bins by hash, and the text with the
    lowest hash of each bin is taken, so the sample is bounded and repeatable.
    Rows without text or language are left out.
    """
    text = F.col(text_col)
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - excerpt_chars) / 2)).cast("int")
    hashed = labelled.where(text.isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text).alias("h"),
        F.substring(text, middle, F.lit(excerpt_chars)).alias("text"),
    )
    taken = hashed.groupBy("lang", F.pmod("h", F.lit(excerpts)).alias("bin")).agg(F.min(F.struct("h", "text")).alias("t"))
    found: dict[str, list[bytes]] = {}
    for row in sorted(taken.select("lang", "t.h", "t.text").collect()):
        found.setdefault(row.lang, []).append(letters(row.text))
    return {lang: b" ".join(parts) for lang, parts in found.items() if any(parts)}


class Classifier:
    """Compares the sizes of a text under the dictionaries of all languages."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3, block: int = 2048):
        self.block, self.packers = block, {}
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.packers[lang] = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin: how much smaller, relatively, the best encoding is than the second best.

        All of the text counts: it is encoded in blocks, each with a fresh dictionary.
        """
        data = letters(text)
        if not data or not self.packers:
            return UNKNOWN, 0.0, 0.0
        blocks = [data[i : i + self.block] for i in range(0, len(data), self.block)]
        sizes = sorted((sum(len(p.compress(b)) for b in blocks), lang) for lang, p in self.packers.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, 1.0
        margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], min(1.0, 0.5 + 5 * margin), margin


@functools.lru_cache(maxsize=2)
def _classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> Classifier:
    return Classifier(dict(dictionaries))


def with_language(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text", least_margin: float = 0.02
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``accepted``.

    A narrow margin, below ``least_margin``, still names the closest language but
    rejects it in ``accepted``.  Texts that are null or have no letter are
    ``und``, as is everything if there are no dictionaries.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classifier(model.value)
        for batch in batches:
            lang, score, margin = zip(*[classify(t.as_py()) for t in batch.column(1)]) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(margin, pa.float64()),
                 pa.array([m >= least_margin for m in margin], pa.bool_())],
                ["doc_id", "lang_pred", "score", "margin", "accepted"],
            )

    pair = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col])
    return pair.mapInArrow(run, "doc_id long, lang_pred string, score double, margin double, accepted boolean")
