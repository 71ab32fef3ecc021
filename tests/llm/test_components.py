"""Connected components of paths, stars, cliques and random graphs against a plain search."""

import random

import pytest

from webtrace.llm.components import connected_components


def plain_components(edges):
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("small_graph", [15, 1000])
def test_components(spark, small_graph):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)]
    edges += [(i, j) for i in range(300, 308) for j in range(300, 308)]
    edges += [(rng.randint(400, 480), rng.randint(400, 480)) for _ in range(50)] + [(1, 2), (2, 1), (1, 2)]
    found = connected_components(spark.createDataFrame([*edges, (7, None), (9, 9)], "a long, b long"),
                                 small_graph=small_graph).collect()
    expected = plain_components([e for e in edges if e[0] != e[1]])
    assert sorted(r.node for r in found) == sorted(expected)
    least = {}
    for r in found:
        least[r.component] = min(least.get(r.component, r.node), r.node)
    assert all(least[r.component] == expected[r.node] for r in found)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
