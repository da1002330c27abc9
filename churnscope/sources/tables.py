"""Readers for the eight input tables and the other supported formats.

Every reader applies a declared schema, so a file that drifts from its
declared types fails loudly instead of silently changing column types, and
no reader ever infers a schema from the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema.

    Filters and projections applied later are pushed into the scan by Catalyst.
    """
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return scan_table(spark, table_path(folder, name), schemas.TABLES[name])


def load_many(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several known tables at once, keyed by table name."""
    return {name: load(spark, folder, name) for name in names}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder: an empty field is NULL, booleans are True/False.

    Quoting follows RFC 4180 (a doubled quote inside a quoted field), and
    fields may span lines, so names with commas, quotes or line breaks
    survive the round trip.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder that ``scan_csv`` reads back unchanged.

    NULL is written as an empty field; an empty string would be written as a
    quoted empty field and read back as an empty string.
    """
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", False)
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def scan_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a document collection stored as JSON Lines; a missing field reads as NULL."""
    return spark.read.schema(schema).json(path)


def apply_defaults(df: DataFrame, defaults: Mapping[str, tuple[object, T.DataType]]) -> DataFrame:
    """Add columns that the input omits, filled with a default value.

    A column that is present keeps its values, explicit NULLs included, the
    way a column default only applies when a load leaves the column out.
    """
    missing = {c: F.lit(v).cast(t) for c, (v, t) in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def project(df: DataFrame, cols: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename columns in one step: ``{output_name: source}``."""
    return df.select([(F.col(src) if isinstance(src, str) else src).alias(out)
                      for out, src in cols.items()])


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Bulk-append rows to a table folder, creating it on first use.

    Replacing a table is done through ``store.ResultStore``, which writes a
    new version instead of deleting the old one.
    """
    df.write.format(fmt).mode("append").save(path)
