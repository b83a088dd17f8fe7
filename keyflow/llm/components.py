"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import store


def _link_to_smallest(edges: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it. The minimum is
    aggregated before the shuffle, and a join (not a window) brings it back, so a node
    with very many neighbours does not fill one task."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    linked = edges.join(smallest, "a")
    if keep_larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
        smallest.select("a", F.col("root").alias("b"))
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a``, ``b``) the smallest node that it can
    reach, as rows ``node, root``.

    Alternates two steps until nothing changes: larger neighbours are linked to the
    smallest neighbour, then smaller ones are. Each round stores its edges; their number
    never exceeds that of the first round, and the rounds grow with the logarithm of the
    longest path. Loops and repeated edges are allowed. Nodes must not be null.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _link_to_smallest(both, keep_larger_only=True).where("a <> b").distinct()
        small = _link_to_smallest(large, keep_larger_only=False).where("a <> b").distinct()
        edges = store(small, "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
