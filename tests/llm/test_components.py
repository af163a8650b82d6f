"""Connected components against a plain search, also for graphs that chain thousands of nodes."""

from __future__ import annotations

import random

from slopefit.llm import components


def plain(edges: list[tuple]) -> dict[int, int]:
    name = {n: n for e in edges for n in e if e[0] != e[1]}

    def root(n: int) -> int:
        while name[n] != n:
            n = name[n]
        return n

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            name[high] = low
    return {n: root(n) for n in name}


def test_components_in_few_levels(spark, monkeypatch):
    """A chain with rising ids, one with random ones, a star, a ring, random edges, loops and repeats."""
    rng = random.Random(1)
    mixed = rng.sample(range(10_000, 20_000), 500)
    edges = [(i, i + 1) for i in range(1000)] + list(zip(mixed, mixed[1:])) + [(30_500, 30_000 + i) for i in range(1000)]
    edges += [(40_000 + i, 40_000 + (i + 1) % 50) for i in range(50)] + [(rng.randrange(50_000, 50_300), rng.randrange(50_000, 50_300)) for _ in range(200)]
    edges += [(60_000, 60_000), (7, 8), (8, 7), (-5, -9)]
    written = []
    write = components.cut
    monkeypatch.setattr(components, "cut", lambda df, name: written.append(name) or write(df, name))
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == plain(edges) and len(found) == len(plain(edges))
    assert written.count("pointers") <= 12


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
