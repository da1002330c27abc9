"""Mixtures of sources by hierarchical token budgets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.common import bounded_broadcast, join_null_safe

#: Ranges that a source's random order is cut into to find where its budget ends.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words between white space, as the measure of a document's tokens."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"\S+")).cast("long")


def budgets(leaves: DataFrame, levels: Sequence[str], total: Column, weights: Mapping[str, Mapping[str, float]], epochs: int) -> DataFrame:
    """Share ``total`` tokens out over the tree whose levels are columns of ``leaves``.

    At each node the budget goes to the children by weight (1 unless given),
    but no child gets more than ``epochs`` times the tokens below it. What a
    child can't use goes to its siblings by weight; only what a whole family
    can't use returns to the level above. Adds ``budget``.
    """
    given = leaves.withColumn("budget", total.cast("double"))
    for i, level in enumerate(levels):
        table = F.create_map(*(F.lit(x) for pair in weights.get(level, {}).items() for x in pair)) if weights.get(level) else None
        weight = F.coalesce(F.get(F.map_values(table), F.array_position(F.map_keys(table), F.col(level)).cast("int") - 1), F.lit(1.0)) if table is not None else F.lit(1.0)
        nodes = given.groupBy(*levels[:i + 1]).agg(F.first("budget").alias("budget"), (F.sum("tokens") * epochs).cast("double").alias("room")).withColumn("weight", weight.cast("double"))
        family = Window.partitionBy(*levels[:i]) if i else Window.partitionBy(F.lit(0))
        by_need = family.orderBy(F.col("room") / F.col("weight"), level)
        spent = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        # Filling by weight, the common level is the highest that any number of filled siblings allows.
        filled = nodes.withColumn("level", (F.col("budget") - spent) / waiting).withColumn("level", F.max("level").over(family))
        own = filled.select(*levels[:i + 1], F.least("room", F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))).alias("budget"))
        given = join_null_safe(given.drop("budget"), own, levels[:i + 1])
    return given.withColumn("budget", F.floor(F.col("budget") + 1e-6))


def mix(documents: DataFrame, levels: Sequence[str], share: float = 0.8, weights: Mapping[str, Mapping[str, float]] | None = None, epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents so that every source gets its share of the tokens.

    ``levels`` are columns from the top of the tree to the sources; NULL is a
    value of its own. The mixture has ``share`` of all tokens, as far as
    sources can give them in ``epochs`` passes. Each pass over a source is in
    a random order of its own, seeded by ``seed``; the last one ends before
    the document that would exceed the budget. Adds ``n_tokens`` and
    ``copies``, the number of passes that include the document (0: left out).
    Documents without words are in every full pass and the last one's prefix.

    Orders are by hash, so a pass ends at a hash value. It is found from sums
    over ranges of hashes and then inside one range, which bounds the rows
    that any task has to sort, also for a source with most of the documents.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    # The documents' own columns wait in one, so that their names can't clash with those below.
    given = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("n_tokens", "copies"))).alias("given")
    tagged = documents.select(given, "doc_id", word_count(F.col("text")).alias("n_tokens"), *(F.coalesce(F.col(level).cast("string"), F.lit("\0")).alias(name) for level, name in zip(levels, names)))
    narrow = tagged.select("doc_id", "n_tokens", *names).checkpoint()
    leaves = narrow.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    total = F.lit((leaves.agg(F.sum("tokens")).first()[0] or 0) * share)
    named = {name: (weights or {}).get(level, {}) for level, name in zip(levels, names)}
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(epochs)).cast("long")
    planned = budgets(leaves, names, total, named, epochs).withColumn("passes", passes).withColumn(
        "rest", F.col("budget") - F.col("passes") * F.col("tokens")).select(*names, "passes", "rest").checkpoint()
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), F.col("passes")), 1)
    span = 63 - RANGE_BITS
    ordered = narrow.join(bounded_broadcast(planned), names).withColumn("place", place).withColumn("range", F.shiftright("place", span))
    running = Window.partitionBy(*names).orderBy("range")
    ranges = ordered.groupBy(*names, "range", "rest").agg(F.sum("n_tokens").alias("tokens")).withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
    last = ranges.filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest"))).select(*names, "range", "before").checkpoint()
    inside = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (ordered.join(bounded_broadcast(last), [*names, "range"]).withColumn("sum", F.col("before") + F.sum("n_tokens").over(inside))
            .groupBy(*names).agg(F.min(F.when(F.col("sum") > F.col("rest"), F.col("place"))).alias("end")))
    cuts = planned.join(ends, names, "left").select(*names, "passes", F.coalesce("end", F.lit(2**63 - 1)).alias("end"), "rest").checkpoint()
    extra = ((F.col("rest") > 0) & (place < F.col("end"))).cast("long")
    return tagged.join(bounded_broadcast(cuts), names).select("given.*", "n_tokens", (F.col("passes") + extra).alias("copies"))
