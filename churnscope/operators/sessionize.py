"""Gap-based sessionization that never puts one account's whole history in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.scalar import ntz_micros

MICROS_PER_MINUTE = 60_000_000


def gap_sessions(events: DataFrame, key: str, ts: str, gap_minutes: int = 30,
                 bucket_minutes: int = 60, unique_id: str | None = None) -> DataFrame:
    """Cut each key's events into sessions separated by more than ``gap_minutes`` of silence.

    A session starts at a key's first event and at every event more than the
    gap after the previous one; an event exactly the gap later stays in the
    session. Returns ``key``, ``session_start``, ``session_end`` (first and
    last timestamp) and ``events``.

    Events are windowed per (key, time bucket) rather than per key, so a key
    holding a large share of all events is spread over many tasks. What a
    bucket needs from earlier buckets, the previous event time and the last
    session start, comes from a table with one row per non-empty bucket.

    With ``unique_id``, rows sharing that id are copies and count once; they
    are removed inside the same (key, bucket) partitioning, without a shuffle
    of their own.
    """
    bucket_us = bucket_minutes * MICROS_PER_MINUTE
    gap_us = gap_minutes * MICROS_PER_MINUTE
    cols = [F.col(key).alias("__k"), F.col(ts).alias("__t")]
    if unique_id:
        cols.append(F.col(unique_id).alias("__id"))
    e = (events.select(*cols)
         .withColumn("__us", ntz_micros("__t"))
         .withColumn("__b", F.floor(F.col("__us") / F.lit(bucket_us)).cast("long"))
         .repartition("__k", "__b"))
    # Every step below groups or windows by (key, bucket) plus more columns, so this one
    # shuffle serves them all.
    if unique_id:
        e = e.dropDuplicates(["__k", "__b", "__us", "__id"])

    # Equal timestamps of a key collapse into one row with a count, so the
    # order inside every window below is unique and the same in each window.
    e = e.groupBy("__k", "__b", "__us").agg(F.min("__t").alias("__t"), F.count(F.lit(1)).alias("__c"))

    in_bucket = Window.partitionBy("__k", "__b").orderBy("__us")
    e = e.withColumn("__prev", F.lag("__us").over(in_bucket))

    per_bucket = e.groupBy("__k", "__b").agg(F.max("__us").alias("__last"))
    by_key = Window.partitionBy("__k").orderBy("__b")
    per_bucket = per_bucket.withColumn("__prev_last", F.lag("__last").over(by_key))

    e = e.join(per_bucket.select("__k", "__b", "__prev_last"), ["__k", "__b"])
    prev = F.coalesce(F.col("__prev"), F.col("__prev_last"))
    e = e.withColumn("__start", F.when(prev.isNull() | (F.col("__us") - prev > gap_us), F.col("__us")))
    e = e.withColumn("__open", F.max("__start").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    starts = (e.groupBy("__k", "__b").agg(F.max("__start").alias("__bmax"))
              .withColumn("__carried", F.max("__bmax").over(
                  by_key.rowsBetween(Window.unboundedPreceding, -1)))
              .select("__k", "__b", "__carried"))
    e = e.join(starts, ["__k", "__b"])
    session = F.coalesce(F.col("__open"), F.col("__carried"))
    out = (e.groupBy("__k", session.alias("__s"))
           .agg(F.min("__t").alias("session_start"), F.max("__t").alias("session_end"),
                F.sum("__c").alias("events")))
    return out.select(F.col("__k").alias(key), "session_start", "session_end", "events")
