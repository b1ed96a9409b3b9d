"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.session import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each node, folded map-side first."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long).

    The component is its smallest node.  Alternating star contraction: each
    node's neighbours are re-linked to the smallest of them until every tree
    is a star.  Every round is two aggregations and joins over the shrinking
    edge table, which is stored in the shared folder; nothing reaches the
    driver but one sum.  Self-loops, repeats and null ends are ignored; an empty
    table gives an empty result.
    """
    current = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a > b").distinct(), "edges")
    before = None
    while True:
        # larger neighbours, and the node itself, point to the smallest neighbour
        both = current.union(current.select("b", "a"))
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        # smaller neighbours, and the node itself, point to the smallest neighbour
        least = _least_neighbour(large)
        small = large.join(least, "a")
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())
        current = materialize(small, "edges")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
