"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's smallest node.

    Alternates two steps until no edge changes: link every node's larger
    neighbours to its smallest one, then link its smaller neighbours and the
    node itself to the smallest. Both are a grouped minimum joined back to
    the edges, so a node with very many neighbours is never gathered in one
    task. The number of rounds grows with the logarithm of the graph's size.
    """
    current = _ordered(edges)
    state = None
    while True:
        current = stored(_small_star(_large_star(current)), "components")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node (a) to the smaller one (b)."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _ordered(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(linked.union(smallest.select("a", F.col("m").alias("b"))))
