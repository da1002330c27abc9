"""Shards of limited size by extendible hashing of document keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators.common import bounded_broadcast

#: UTF-8 bytes of text that a shard holds at most.
SHARD_BYTES = 64 * 1024 * 1024
#: Columns that lead documents to their shards; the names are unlikely in documents.
ENTRY, TASK = "entry (of the directory)", "task (that writes the shard)"
#: What is read back of a shard, also if there is none.
READ_SCHEMA = "doc_id long, text string, shard string, shard_bytes long"


def _prefix(depth: int, key_hash: Column | None = None) -> Column:
    """The first ``depth`` bits of the key's hash."""
    return F.shiftrightunsigned(F.col("hash") if key_hash is None else key_hash, 64 - depth) if depth else F.lit(0).cast("long")


def plan_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """The directory that leads from the first bits of a key's hash to its shard, and how many bits it reads.

    The directory starts with as many bits as the total size asks for. Of
    its buckets, only those above ``limit`` bytes are split on another bit,
    until all fit; one that holds a single key can't be split and is kept as
    it is. Returns ``entry``, ``shard`` (``s`` and the bucket's bits) and
    ``shard_bytes``. Rounds work on one small row per key.
    """
    sizes = documents.select(F.xxhash64("doc_id").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")).groupBy("hash").agg(F.sum("bytes").alias("bytes")).checkpoint()
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth, left, buckets = max(0, math.floor(math.log2(max(1, total / limit)))), sizes, []
    while True:
        loads = left.groupBy(_prefix(depth).alias("bits")).agg(F.sum("bytes").alias("shard_bytes"), F.min("hash").alias("first"), F.max("hash").alias("last")).checkpoint()
        full = (F.col("shard_bytes") > limit) & (F.col("first") < F.col("last"))
        buckets.append((depth, loads.filter(~full).select("bits", "shard_bytes")))
        over = loads.filter(full).select("bits")
        if over.isEmpty():
            break
        left, depth = left.withColumn("bits", _prefix(depth)).join(over, "bits", "left_semi").drop("bits"), depth + 1
    entries = None
    for own, found in buckets:
        name = F.concat(F.lit("s"), F.lpad(F.bin("bits"), own, "0") if own else F.lit(""))
        spread = 1 << (depth - own)
        part = found.select(F.explode(F.sequence(F.col("bits") * spread, F.col("bits") * spread + (spread - 1))).alias("entry"), name.alias("shard"), "shard_bytes")
        entries = part if entries is None else entries.union(part)
    return entries, depth


def write_shards(documents: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write documents to one subfolder of ``folder`` for each shard, all columns kept.

    A document's shard depends on its doc_id only; rows that repeat one, or
    have none, stay together. NULL text takes no bytes. Columns named
    ``shard`` or ``shard_bytes`` are replaced. Each shard is written by a task
    of its own.
    """
    directory, depth = plan_shards(documents, limit)
    names = directory.select("shard").distinct()
    # One row per shard, so one task can number them.
    numbers = names.withColumn(TASK, F.row_number().over(Window.orderBy("shard")) - 1).checkpoint()
    entries = directory.join(bounded_broadcast(numbers), "shard").withColumnRenamed("entry", ENTRY)
    dealt = documents.drop("shard", "shard_bytes").withColumn(ENTRY, _prefix(depth, F.xxhash64("doc_id"))).join(bounded_broadcast(entries), ENTRY)
    dealt.repartitionById(max(1, numbers.count()), F.col(f"`{TASK}`")).drop(ENTRY, TASK).write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which shard holds each document: ``doc_id``, ``n_bytes``, ``shard`` and ``shard_bytes``, read from the files."""
    return spark.read.schema(READ_SCHEMA).option("basePath", folder).parquet(folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("shard").cast("string").alias("shard"), "shard_bytes")
