"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Parts that the neighbours of one vertex are dealt into, so that a vertex with very many of them is joined by as many tasks.
PARTS = 256


def _with_least(links: DataFrame, vertex: str, near: str) -> DataFrame:
    """Add each vertex's smallest neighbour (``least``) to all its links."""
    dealt = links.withColumn("part", F.pmod(F.xxhash64(near), F.lit(PARTS)))
    least = dealt.groupBy(vertex).agg(F.min(near).alias("least"), F.collect_set("part").alias("parts"))
    return dealt.join(least.select(vertex, "least", F.explode("parts").alias("part")), [vertex, "part"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex of its neighbourhood."""
    both = edges.union(edges.select("low", "high")).toDF("vertex", "near")
    return (_with_least(both, "vertex", "near").filter("near > vertex")
            .select(F.col("near").alias("high"), F.least("vertex", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    moved = F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high"))
    return _with_least(edges, "high", "low").select(moved.alias("high"), F.col("least").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex (``component``) of every vertex (``node``) that has an edge.

    ``edges`` holds two id columns; direction, repeats, loops and NULLs don't
    matter. Both steps only aggregate and join on vertices, so no component
    is ever gathered in one place, and the number of rounds grows with the
    logarithm of the longest path. Each round is checkpointed; the driver
    sees only a count and a checksum, which stop the loop once they repeat.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    current = edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct())
        seen, current = state, _small_star(_large_star(current)).checkpoint()
