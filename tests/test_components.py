"""Connected components against a one-node-at-a-time union of the same links."""

from __future__ import annotations

import random

from joinery.functions.components import connected_components


def expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            lo, hi = sorted((find(a), find(b)))
            parent[hi] = lo
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, 500 + i) for i in range(1, 60)]
    loose = [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)]
    links = chain + star + loose + [(7, 7), (None, 8), (3, None), (100, 101)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    rows = found.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == expected(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
