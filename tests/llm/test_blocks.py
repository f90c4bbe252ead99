"""Crowded buckets: every pair of rows meets once, except those that need no comparison."""

import pyarrow as pa
import pytest

from panelhac.llm.blocks import compare_in_blocks


def pairs_that_meet(rows, side):
    ids, both = rows.column("id").to_pylist(), side.any()
    met = [sorted((a, b)) for i, a in enumerate(ids) for j, b in enumerate(ids)
           if (side[i] < side[j] if both else i < j)]
    if met:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*met)], ["a", "b"])


@pytest.mark.parametrize("settled", [None, "part"])
def test_blocks_cover_all_open_pairs(spark, settled):
    rows = [(i, i % 3 == 0, 7 if i % 5 else i) for i in range(90)] + [(i, None, i) for i in (90, 91)]
    members = spark.createDataFrame([(i, int(bool(b)), p) for i, b, p in rows], "id long, bucket int, part long")
    met = [tuple(r) for r in compare_in_blocks(
        members, "bucket", "id", pairs_that_meet, "a long, b long", block_size=8, settled=settled
    ).collect()]
    part = {i: p for i, _, p in rows}
    open_pairs = {(a, b) for a, x, _ in rows for b, y, _ in rows
                  if a < b and bool(x) == bool(y) and (settled is None or part[a] != part[b])}
    assert len(met) == len(set(met)) and open_pairs <= set(met)
    if settled is None:
        assert open_pairs == set(met)
