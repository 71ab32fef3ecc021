"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from webtrace.llm.tables import stored

SMALL_GRAPH = 100_000


def _search(batches):
    """Components of a small graph by union-find: every node with the root of its tree."""
    parent: dict = {}

    def root(node):
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parent[root(a)] = root(b)
    nodes = list(parent)
    if nodes:
        yield pa.RecordBatch.from_pydict({"node": nodes, "to": [root(n) for n in nodes]})


def connected_components(links: DataFrame, a: str = "a", b: str = "b", small_graph: int = SMALL_GRAPH) -> DataFrame:
    """Map every node that has a link to one common node of its component: columns ``node``, ``component``.

    Each round sends a node to the neighbour (or itself) that comes first in a random order of that
    round, then shrinks the graph to the nodes that were chosen. About a third or more of the nodes
    go each round, whatever the graph's shape, so the number of rounds grows with the logarithm of
    the node count. A node's neighbours are never gathered: the choice is a minimum, combined before
    the shuffle, so a hub with very many links stays cheap. Once at most ``small_graph`` links are left,
    one task finishes them. Every round is written to the shared checkpoint folder. Links with a null
    end and links from a node to itself are ignored.
    """
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b")).distinct())
    rounds: list[DataFrame] = []
    while edges.count() > small_graph:
        order = F.lit(len(rounds))
        ends = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        nearest = F.min(F.struct(F.xxhash64("b", order).alias("h"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", order).alias("h"), F.col("a").alias("node"))
        chosen = stored(ends.groupBy("a").agg(nearest.alias("first"))
                        .select(F.col("a").alias("node"), F.least(F.col("first"), own)["node"].alias("to")))
        rounds.append(chosen)
        left, right = (chosen.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b"))
        edges = stored(edges.join(left, "a").join(right, "b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .where(F.col("a") != F.col("b")).distinct())
    kind = edges.schema["a"].dataType
    components = edges.coalesce(1).mapInArrow(_search, StructType([StructField("node", kind), StructField("to", kind)]))
    while rounds:
        later = components.select(F.col("node").alias("to"), F.col("to").alias("component"))
        components = stored(rounds.pop().join(later, "to", "left")
                            .select("node", F.coalesce("component", "to").alias("to")))
    return components.select("node", F.col("to").alias("component"))
