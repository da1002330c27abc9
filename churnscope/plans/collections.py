"""Stored collections that grow or are built from raw rows: batches, JSON documents, monthly usage, activity by customer."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.scalar import month_start
from churnscope.operators.common import drop_copies, estimated_bytes
from churnscope.operators.joins import full_join_null_safe
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore, committed_versions
from churnscope.sources.tables import apply_defaults, scan_documents

#: What the usage table holds for a measure that no source reports.
USAGE_DEFAULTS = {"login_count": (0, T.IntegerType()), "feature_usage": (0, T.IntegerType()), "session_mins": (0, T.DecimalType(10, 2))}
FEATURE_EVENTS = ["feature_click", "report_generated", "export_done"]
#: Buckets of the activity tables, and the least number of tasks that share the rows of one bucket when it is written.
ACTIVITY_BUCKETS, WRITERS = 64, 4
#: Bytes of a table for which each bucket gets another task, so that a busy account's rows fit a task at any size.
WRITER_BYTES = 256 * 2**20


class AppendedCollection:
    """A stored collection that takes batches, which may overlap and be repeated, and keeps each row once.

    Each batch is a folder of its own that is only read once Spark has
    committed it, so rows already stored are never rewritten. Loading a batch
    again changes nothing, and one that stopped half way is simply loaded anew.
    Rows that share ``key`` must share ``time`` too. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, time: str):
        self.spark, self.root, self.schema, self.key, self.time = spark, root, schema, key, time

    def rows_of(self, batch: str) -> DataFrame | None:
        """Rows that a loaded batch added, or None if it isn't loaded."""
        found = committed_versions(self.spark, self.root, f"batch={batch}")
        return self.spark.read.schema(self.schema).parquet(found[0]) if found else None

    def read(self) -> DataFrame:
        """All rows stored so far."""
        found = committed_versions(self.spark, self.root)
        return self.spark.read.schema(self.schema).parquet(*found) if found else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, batch: str, since: Column | None = None) -> DataFrame:
        """Store the rows whose key is new and return those that the batch added, now or when first loaded.

        Only keys of stored rows from the batch's own span of time are read.
        A caller that knows a time before which no row of the batch lies
        gives it as ``since``; otherwise the batch is read once more to find it.
        """
        stored = self.rows_of(batch)
        if stored is None:
            if since is None:
                since = F.lit(rows.agg(F.min(self.time)).first()[0]).cast("timestamp_ntz")
            known = self.read().filter(F.col(self.time) >= since).select(self.key)
            new = drop_copies(rows, self.key).join(known, self.key, "left_anti").select(self.schema.fieldNames())
            stored = ResultStore(self.spark, self.root).write(new, f"batch={batch}")
        return stored


def load_account_documents(spark: SparkSession, path: str, store: ResultStore) -> DataFrame:
    """Load account documents from JSON Lines files into the stored, typed table ``customer_docs``.

    ``_id`` becomes ``customer_id``. The schema is declared, so amounts are
    read digit by digit, days stay days in every time zone, and a field that
    is missing, even in all documents, is a NULL column. A document that
    doesn't fit its types stops the load.
    """
    fields = [T.StructField("_id", T.LongType()), *schemas.CUSTOMER_DOCS.fields[1:]]
    documents = scan_documents(spark, path, T.StructType(fields)).withColumnRenamed("_id", "customer_id")
    return store.write(documents, "customer_docs")


def monthly_usage_rollup(sessions: DataFrame | None, events: DataFrame | None, store: ResultStore) -> DataFrame:
    """Build and store the monthly usage table from sessions and usage events.

    One row per account and month with either. ``login_count`` and
    ``feature_usage`` count usage events, ``session_mins`` adds up session
    minutes. The declared defaults stand in for what a source doesn't report:
    a source that isn't given, or one without rows for that account and
    month. Sessions whose lengths are all unknown do report, so their minutes
    stay NULL.
    """
    keys, parts = ["customer_id", "month"], []
    if sessions is not None:
        rows = drop_copies(sessions.filter("customer_id IS NOT NULL"), "session_id").groupBy("customer_id", month_start("session_start").alias("month"))
        parts.append(rows.agg(F.sum("duration_mins").cast("decimal(10,2)").alias("session_mins"), F.lit(True).alias("has_sessions")))
    if events is not None:
        rows = drop_copies(events.filter("customer_id IS NOT NULL AND event_type = 'usage'"), "event_id").groupBy("customer_id", month_start("timestamp").alias("month"))
        parts.append(rows.agg(F.count_if(F.col("event") == "login").cast("int").alias("login_count"),
                              F.count_if(F.col("event").isin(FEATURE_EVENTS)).cast("int").alias("feature_usage")))
    usage = parts[0] if len(parts) == 1 else full_join_null_safe(*parts, keys)
    usage = apply_defaults(usage, USAGE_DEFAULTS)
    absent = {"session_mins": F.col("has_sessions").isNull()} if sessions is not None else {}
    absent |= {c: F.col(c).isNull() for c in ("login_count", "feature_usage")}
    filled = usage.withColumns({c: F.when(gone, F.lit(USAGE_DEFAULTS[c][0]).cast(USAGE_DEFAULTS[c][1])).otherwise(F.col(c)) for c, gone in absent.items()})
    return store.write(filled.select(*keys, *USAGE_DEFAULTS), "usage_metrics")


def dealt_by_customer(rows: DataFrame, key: str) -> DataFrame:
    """Each row once, in the task that writes it to its bucket of ``customer_id``.

    Copies share the customer as well as the key, so they meet in that task
    and the rows are shuffled once. Each task gets its share of one bucket.
    """
    writers = max(WRITERS, math.ceil((estimated_bytes(rows) or 0) / WRITER_BYTES))
    bucket, part = F.pmod(F.hash("customer_id"), F.lit(ACTIVITY_BUCKETS)), F.pmod(F.hash(key), F.lit(writers))
    dealt = rows.withColumn("__task", bucket * writers + part).repartitionById(ACTIVITY_BUCKETS * writers, "__task")
    return drop_copies(dealt, key, ["__task"]).drop("__task")


def store_by_customer(rows: DataFrame, key: str, name: str, store: ResultStore) -> DataFrame:
    """Store each row once in a table bucketed by ``customer_id`` and read it back.

    Joins and groupings of such tables on ``customer_id`` need no shuffle.
    Several tasks write each bucket, so a busy account doesn't hold up one of
    them. Each run makes a table of its own, with its files in the store.
    """
    table = f"{name}_{store.run_id}".replace("-", "_").lower()
    if not rows.sparkSession.catalog.tableExists(table):
        (dealt_by_customer(rows, key).write.bucketBy(ACTIVITY_BUCKETS, "customer_id")
         .option("path", store.version_path(name)).saveAsTable(table))
    return rows.sparkSession.table(table)


def customer_activity_store(sessions: DataFrame, events: DataFrame, store: ResultStore) -> DataFrame:
    """Store sessions and events by customer, and summarise each customer's activity from the stored tables.

    Both tables are reduced to one row per customer before they are joined.
    """
    by_session = store_by_customer(sessions, "session_id", "sessions", store).filter("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("sessions"), F.sum("duration_mins").alias("session_mins"), F.min("session_start").alias("first_start"), F.max("session_start").alias("last_start"))
    by_event = store_by_customer(events, "event_id", "product_events", store).filter("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("events"), F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event"))
    return by_session.join(by_event, "customer_id", "full").select(
        "customer_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("sessions", "session_mins", "events")),
        F.least("first_start", "first_event").alias("first_seen"), F.greatest("last_start", "last_event").alias("last_seen"))
