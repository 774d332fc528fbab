"""Connected components against a plain search, on random graphs."""

from __future__ import annotations

import random

import pytest

from quarry.llm.components import connected_components


def plain_components(edges):
    """The smallest node that each other node reaches."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return sorted((node, low) for node, low in found.items() if node != low)


def random_edges():
    rng = random.Random(4)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]


@pytest.mark.parametrize("edges", [
    [], [(7, 7)], random_edges(),
    [(k, k + 1) for k in range(40)],
    [(500, k) for k in range(100)] + [(k + 600, 50) for k in range(100)],
], ids=["none", "loop", "random", "path", "two hubs"])
def test_same_as_plain_search(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "node bigint, parent bigint"))
    assert sorted(map(tuple, found.collect())) == plain_components(edges)
