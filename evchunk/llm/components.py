"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evchunk.llm.storage import stored


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]


def _point_larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it or the node knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _point_smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a`` is above ``b`` in every link."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    among_neighbours = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return among_neighbours.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node in ``links`` (``a``, ``b``), the component named by its smallest node.

    Alternates two steps that keep components intact and pull nodes towards the
    smallest one, until every node points straight at it.  The number of rounds
    grows with the logarithm of the longest chain.  Each round is written to the
    shared scratch folder.  Links from a node to itself are ignored.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = stored(links.where("a <> b").select(a, b).distinct(), "component-links")
    before = _signature(current)
    while before[0]:
        current = stored(_point_smaller_to_smallest(_point_larger_to_smallest(current)), "component-links")
        now = _signature(current)
        if now == before:
            break
        before = now
    # The smallest node of a component points at nothing and so has no row as ``a``.
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
