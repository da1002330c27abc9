"""Connected components of an edge list, as iterated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_iterations: int = 10_000) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex id of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label, which roughly halves path lengths per round. Each round's labels
    are checkpointed to the shared folder, so lineage stays short and a lost
    executor only repeats the current round. Only the number of changed
    labels reaches the driver. Rounds continue until no label changes; if
    ``max_iterations`` rounds pass first, an error is raised rather than a
    partial labelling returned. Returns ``vertex`` and ``component``.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    labels = (both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label"))
              .withColumnRenamed("a", "vertex").checkpoint(eager=True))
    for _ in range(max_iterations):
        spread = (both.join(labels.withColumnRenamed("vertex", "b"), "b")
                  .groupBy("a").agg(F.min("label").alias("n_label"))
                  .withColumnRenamed("a", "vertex"))
        merged = (labels.join(spread, "vertex", "left")
                  .select("vertex", F.least("label", F.coalesce("n_label", "label")).alias("label")))
        hop = merged.select(F.col("vertex").alias("label"), F.col("label").alias("jump"))
        jumped = (merged.join(hop, "label", "left")
                  .select("vertex", F.least("label", F.coalesce("jump", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "vertex")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_iterations} rounds")
