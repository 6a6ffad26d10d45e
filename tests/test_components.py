"""Components equal those found by walking the links, however many tasks share the work."""

from __future__ import annotations

import random

import pytest

from loanlens.operators import components


def walked(links):
    neighbours = {}
    for a, b in links:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(neighbours):
        waiting = [] if node in found else [node]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = node
                waiting += neighbours[at]
    return found


@pytest.mark.parametrize("at_once", [components.LINKS_AT_ONCE, 40])
def test_components_equal_walks(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    draw = random.Random(2)
    chain = list(range(-300, 0))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(draw.randrange(900), draw.randrange(900)) for _ in range(500)] + [(5000, n) for n in range(5001, 5100)]
    links += links[:20]
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(6)).collect()
    want = walked([link for link in links if link[0] != link[1]])
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
