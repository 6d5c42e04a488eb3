"""Connected components by alternating large-star and small-star steps.

Each round rewires every link towards the smallest node seen next to it: the
large-star step hangs the greater neighbours of a node on its smallest
neighbour, the small-star step hangs the node and its smaller neighbours on the
smallest of them.  Distances shrink geometrically, so the number of rounds
grows with the logarithm of the longest chain and there is no limit on it.
Minimums combine map-side and the joins are inner joins that adaptive execution
can split, so a node with very many links is no single task's work.  Each
round's links are written to the folder that the cluster shares, which keeps
the lineage one round deep and lets a lost executor be replaced; the links of
the round before are then deleted, so the disk never holds more than two rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inscribe.sources.stored import discard, written


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for nodes that are linked through shared keys.

    ``edges`` holds ``(node, key)`` pairs; nodes without a key are absent.
    ``component`` is the smallest node of the component.
    """
    e = written(edges.select(F.col(node).alias("n"), F.col(key).alias("k")).filter(
        F.col("n").isNotNull() & F.col("k").isNotNull()).distinct(), "component_keys")
    links = e.join(e.groupBy("k").agg(F.min("n").alias("first")), "k").select("n", "first")
    components = linked_components(links, "n", "first")
    return (
        e.select("n").distinct().join(components.withColumnRenamed("node", "n"), "n", "left")
        .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
    )


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` of every node of ``links``, pairs of nodes in any order.

    ``component`` is the smallest node that can be reached.  Pairs of a node
    with itself and pairs with a NULL are ignored.
    """
    stars = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct(), "component_links")
    before = None
    while (state := _state(stars)) != before:
        before, last = state, stars
        stars = written(_small_star(_large_star(last)), "component_links")
        discard(last)
    roots = stars.select("v").distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("component")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(nearest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(nearest.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Changes whenever a link does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
