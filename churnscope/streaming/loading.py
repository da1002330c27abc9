"""Incremental loading of document collections that arrive as appended batch files.

Each new file in the landing folder is read once (file stream source),
copies of an id already loaded are dropped (streaming deduplication on the
id), and rows go to Spark's file sink, whose commit log makes every
micro-batch visible exactly once. Restarting with the same checkpoint
resumes after the last committed batch, so no row is written twice and
none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnscope.streaming.source import read_stream


def stream_collection(spark: SparkSession, landing: str, schema: T.StructType, key: str,
                      target: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Load every file that has arrived in ``landing`` into ``target`` once per ``key``; return the target.

    The deduplication state keeps every id seen (a copy may arrive at any
    time); run with the RocksDB state store provider for large collections.
    """
    rows = read_stream(spark, landing, schema, files_per_batch).dropDuplicates([key])
    query = (rows.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(target))
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target)
