"""Join shapes that Spark has no single operator for, written as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookback(anchors: DataFrame, facts: DataFrame, key: str, anchor_date: str, ts: str,
                  days: int) -> DataFrame:
    """Facts joined to their key's anchor when they fall in ``[anchor - days, anchor)``.

    Bounds are midnights: a fact at midnight ``days`` before is in, one on the
    anchor day is out. ``anchors`` holds one row per key. The facts are the
    streamed side of an inner equi-join with a range filter, so adaptive
    execution can split a key that holds a large share of the facts.
    """
    start = F.date_sub(anchor_date, days).cast("timestamp_ntz")
    end = F.col(anchor_date).cast("timestamp_ntz")
    a = anchors.withColumnRenamed(key, "__ak")
    cond = (F.col(key) == F.col("__ak")) & (F.col(ts) >= start) & (F.col(ts) < end)
    return facts.join(a, cond, "inner").drop("__ak")


def lookback_counts(anchors: DataFrame, facts: DataFrame, key: str, anchor_date: str, ts: str,
                    days: int, name: str = "n") -> DataFrame:
    """Every anchor row with the number of its facts in ``[anchor - days, anchor)`` (0 when none).

    Facts are counted per key after the inner join (partial aggregation
    first), and the one-row-per-key counts are joined back to the anchors.
    """
    counts = (join_lookback(anchors.select(key, anchor_date), facts.select(key, ts), key, anchor_date, ts, days)
              .groupBy(key).agg(F.count(F.lit(1)).alias(name)))
    return (anchors.join(counts, key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")))


def join_self_band(df: DataFrame, id_col: str, exact_key: str, block_key: str, date_col: str,
                   days: int) -> DataFrame:
    """Pairs ``a.id < b.id`` with equal ``exact_key``, or equal ``block_key`` and dates at most ``days`` apart.

    Columns come back suffixed ``_a`` and ``_b`` plus ``by_exact`` (true when
    the exact keys match). The OR is split into two disjoint equi-joins:
    one on ``exact_key``, and one on ``block_key`` and a date bucket of
    ``days + 1`` days, each b row offered to its own and both neighbouring
    buckets, keeping only pairs whose exact keys differ (NULL-safe). No
    nested-loop join is planned.
    """
    a = df.select([F.col(c).alias(f"{c}_a") for c in df.columns])
    b = df.select([F.col(c).alias(f"{c}_b") for c in df.columns])
    ida, idb = F.col(f"{id_col}_a"), F.col(f"{id_col}_b")
    exact = (a.join(b, (F.col(f"{exact_key}_a") == F.col(f"{exact_key}_b")) & (ida < idb))
             .withColumn("by_exact", F.lit(True)))
    width = days + 1
    a_bucket = F.floor(F.unix_date(F.col(f"{date_col}_a")) / width).cast("long")
    b_bucket = F.floor(F.unix_date(F.col(f"{date_col}_b")) / width).cast("long")
    a2 = a.withColumn("__bucket_a", a_bucket)
    b2 = b.withColumn("__bucket_b", F.explode(F.array(b_bucket - 1, b_bucket, b_bucket + 1)))
    on = (F.col(f"{block_key}_a") == F.col(f"{block_key}_b")) & (F.col("__bucket_a") == F.col("__bucket_b"))
    band = (a2.join(b2, on).drop("__bucket_a", "__bucket_b")
            .filter((ida < idb)
                    & (F.abs(F.datediff(F.col(f"{date_col}_b"), F.col(f"{date_col}_a"))) <= days)
                    & ~F.col(f"{exact_key}_a").eqNullSafe(F.col(f"{exact_key}_b")))
            .withColumn("by_exact", F.lit(False)))
    return exact.unionByName(band)


def lookup_nested(left: DataFrame, right: DataFrame, local: str, foreign: str, as_: str,
                  fields: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Attach the matching right rows to each left row as an array of structs, empty when none.

    Elements hold ``fields`` in that order and are sorted by ``sort_by``.
    The right side is grouped on its key before the join, so the join is
    one-to-one and unmatched right rows appear nowhere.
    """
    sort_fields = list(sort_by) + [f for f in fields if f not in sort_by]
    grouped = (right.filter(F.col(foreign).isNotNull()).groupBy(F.col(foreign).alias("__key"))
               .agg(F.sort_array(F.collect_list(F.struct(*sort_fields))).alias("__items")))
    reordered = F.transform("__items", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    element = ",".join(f"{f}:{right.schema[f].dataType.simpleString()}" for f in fields)
    empty = F.array().cast(f"array<struct<{element}>>")
    joined = left.join(grouped, left[local] == grouped["__key"], "left")
    return joined.withColumn(as_, F.coalesce(reordered, empty)).drop("__key", "__items")


def interval_counts(anchors: DataFrame, facts: DataFrame, key: str, anchor_date: str, ts: str, days: int, name: str = "n") -> DataFrame:
    """Every anchor with the number of its key's facts in ``[anchor - days, anchor)`` (0 when none); a key may have many anchors.

    Facts are counted by day first, as bounds are midnights. Time is cut into
    buckets of ``days`` days. An interval touches two of them, so each anchor
    looks into two buckets of its key instead of all its facts. Anchor rows
    that agree in key and date are counted once and share the result.
    """
    day = F.unix_date(F.to_date(ts))
    daily = facts.filter(F.col(key).isNotNull()).groupBy(F.col(key), day.alias("__day")).agg(F.count("*").alias("__n")).withColumn(
        "__bucket", F.floor(F.col("__day") / days))
    end = F.unix_date(anchor_date)
    dates = anchors.select(key, anchor_date).filter(F.col(key).isNotNull()).distinct().withColumn("__end", end)
    asked = dates.withColumn("__bucket", F.explode(F.array_distinct(F.array(F.floor((F.col("__end") - days) / days), F.floor((F.col("__end") - 1) / days)))))
    inside = asked.join(daily, [key, "__bucket"]).filter((F.col("__day") >= F.col("__end") - days) & (F.col("__day") < F.col("__end")))
    counts = inside.groupBy(key, anchor_date).agg(F.sum("__n").alias(name))
    return anchors.join(counts, [key, anchor_date], "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def full_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join in which NULL keys match each other; each key column comes back once, from whichever side has the row."""
    other = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    merged = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys]
    return left.join(other, on, "full").select(*merged, *(c for c in [*left.columns, *right.columns] if c not in keys))
