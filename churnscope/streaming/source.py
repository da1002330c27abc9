"""File-stream source for tables that arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnscope.sources.store import _fs


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream: every new file in the folder ``path`` is read once, in arrival order.

    ``path`` may also name a single Parquet file, which is then streamed as
    the only file of its folder that matches its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hpath = _fs(spark, path)
    if path.endswith(".parquet") and fs.isFile(hpath):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
