"""Components of made-up links against a walk over them."""

import random

import pytest

from panelhac.llm.components import components


def _links(seed: int) -> list[tuple[int, int]]:
    """A long chain in random order, a hub with many spokes, random small groups, repeated links and links of ids to themselves."""
    rng = random.Random(seed)
    chain = rng.sample(range(1000, 2000), 150)
    links = list(zip(chain, chain[1:])) + [(5000, rng.randrange(4000, 6000)) for _ in range(200)]
    links += [(x, x + rng.randrange(3)) for x in rng.sample(range(-300, 300), 200)]
    links += links[:40]
    rng.shuffle(links)
    return links


def _walked(links: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        open_ids = [start]
        while open_ids:
            x = open_ids.pop()
            if x not in found:
                found[x] = start
                open_ids += near[x]
    return found


@pytest.mark.parametrize("chunk", [7, 60, 1 << 20])
def test_components_match_a_walk(spark, chunk):
    links = _links(chunk)
    got = components(spark.createDataFrame(links, "a long, b long").repartition(5), chunk=chunk).collect()
    assert len(got) == len({r.id for r in got}) and {r.id: r.component_id for r in got} == _walked(links)


def test_nothing_linked(spark):
    assert components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0
