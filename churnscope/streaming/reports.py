"""Session and event reports kept current while their rows arrive as a stream.

New rows are appended to a store that is partitioned by month. A second
stream follows that store: each of its batches computes the report anew
for the days (or accounts) that got rows, and only for those. A row
therefore counts in its own day however late it comes, one with a
date far in the future harms no other, and copies, which share their day,
are recognised without keeping ids in memory. Both streams have checkpoints
under ``state``: a later call with the same ``state`` reads only files that
are new. Results are appended with the number of their batch, and the newest
batch that holds a day or account speaks for it. A batch repeated after a
failure appends the same rows again, which does no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.scalar import month_start, round_ratio
from churnscope.plans import engagement
from churnscope.sources import schemas
from churnscope.sources.store import _fs
from churnscope.streaming.source import read_stream

MONTH = "stored_month"
BATCH = "batch_number"


def _store_arrivals(spark: SparkSession, source: str, schema: T.StructType, time: str, state: str,
                    files_per_batch: int | None) -> str:
    """Append all rows of files not read before to ``state``, by month of ``time``; return the store's folder."""
    rows = read_stream(spark, source, schema, files_per_batch).withColumn(MONTH, month_start(time))
    # Cut by time, a task writes few months, files can be skipped by time, and a busy day is spread over tasks.
    rows = rows.repartitionByRange(time)
    (rows.writeStream.format("parquet").partitionBy(MONTH).option("checkpointLocation", f"{state}/arrivals")
     .trigger(availableNow=True).start(f"{state}/rows").awaitTermination())
    return f"{state}/rows"


def _follow(spark: SparkSession, folder: str, schema: T.StructType, state: str,
            changed: Callable[[DataFrame, DataFrame], DataFrame], report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append ``report`` of the ``changed`` part of all stored rows for every new batch; return all rows appended so far."""
    stored = T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())])
    results = f"{state}/results"

    def update(batch: DataFrame, number: int) -> None:
        rows = changed(batch, batch.sparkSession.read.schema(stored).parquet(folder))
        report(rows).withColumn(BATCH, F.lit(number).cast("long")).write.mode("append").parquet(results)

    (spark.readStream.schema(stored).parquet(folder).writeStream.foreachBatch(update)
     .option("checkpointLocation", f"{state}/followed").trigger(availableNow=True).start().awaitTermination())
    empty = report(spark.createDataFrame([], stored)).withColumn(BATCH, F.lit(0).cast("long"))
    fs, path = _fs(spark, results)
    return spark.read.schema(empty.schema).parquet(results) if fs.exists(path) else empty


def _by_changed_day(spark: SparkSession, source: str, schema: T.StructType, time: str, state: str,
                    files_per_batch: int | None, report: Callable[[DataFrame], DataFrame], keys: Sequence[str]) -> DataFrame:
    """Rows of ``report``, whose groups never span days, after computing it anew for every day with new rows."""
    def changed(batch: DataFrame, rows: DataFrame) -> DataFrame:
        # Calendar days only, so the list stays short.
        found = {r[0] for r in batch.select(F.to_date(time)).distinct().collect()}
        wanted = F.col(time).isNull() if None in found else F.lit(False)
        if days := sorted(found - {None}):
            # Months prune folders and the time span prunes files; the days decide.
            wanted |= (F.col(MONTH).isin({d.replace(day=1) for d in days}) & F.to_date(time).isin(days)
                       & F.col(time).between(F.lit(days[0]).cast("timestamp_ntz"), F.date_add(F.lit(days[-1]), 1).cast("timestamp_ntz")))
        return rows.filter(wanted)

    folder = _store_arrivals(spark, source, schema, time, state, files_per_batch)
    results = _follow(spark, folder, schema, state, changed, report)
    values = [c for c in results.columns if c not in (*keys, BATCH)]
    newest = results.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("newest"))
    return newest.select(*(F.col(f"newest.{c}").alias(c) if c in values else c for c in results.columns if c != BATCH))


def session_partials(sessions: DataFrame) -> DataFrame:
    """Per day, tier and customer: sessions and the sums behind the means, each session_id once."""
    s = engagement.unique_sessions(sessions.select("session_id", "session_start", "tier", "customer_id", "duration_mins", "page_views"))
    return s.groupBy(F.to_date("session_start").alias("day"), "tier", "customer_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_mins").alias("dur"), F.count("duration_mins").alias("ndur"),
        F.sum("page_views").alias("pv"), F.count("page_views").alias("npv"))


def session_stats_from_partials(p: DataFrame) -> DataFrame:
    g = p.groupBy("tier").agg(
        F.sum("sessions").cast("long").alias("total_sessions"),
        F.sum("dur").alias("__d"), F.sum("ndur").alias("__nd"), F.sum("pv").alias("__p"), F.sum("npv").alias("__np"),
        F.countDistinct("customer_id").alias("unique_customers"))
    return (g.select("tier", "total_sessions",
                     round_ratio("__d", "__nd", 2, "half_even", as_double=True).alias("avg_duration_mins"),
                     F.coalesce("__d", F.lit(0)).cast("long").alias("total_duration_mins"),
                     round_ratio("__p", "__np", 2, "half_even", as_double=True).alias("avg_page_views"),
                     "unique_customers")
            .orderBy(F.col("total_sessions").desc(), "tier"))


def streaming_session_stats(spark: SparkSession, source: str, state: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Session statistics per tier, updated for the days of newly arrived sessions."""
    return session_stats_from_partials(_by_changed_day(
        spark, source, schemas.SESSIONS, "session_start", state, files_per_batch, session_partials, ["day", "tier", "customer_id"]))


def streaming_daily_active_users(spark: SparkSession, source: str, state: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Daily active users per tier from the event stream; late events update their own day."""
    return _by_changed_day(spark, source, schemas.PRODUCT_EVENTS, "timestamp", state, files_per_batch,
                           engagement.daily_active_users, ["day", "tier"])


def streaming_feature_counts_hourly(spark: SparkSession, source: str, state: str,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Hourly usage events and distinct users per feature; late events count in their own hour."""
    return _by_changed_day(spark, source, schemas.PRODUCT_EVENTS, "timestamp", state, files_per_batch,
                           engagement.feature_counts_hourly, ["window_start", "feature"])


def streaming_event_sessions(spark: SparkSession, source: str, state: str,
                             files_per_batch: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions over an event stream, equal to the batch sessions of all events so far.

    Each batch cuts the sessions of the accounts it has events of anew, over
    all their stored events, so an event arriving late merges or splits
    sessions exactly as its timestamp requires. Other accounts keep theirs.
    """
    folder = _store_arrivals(spark, source, schemas.PRODUCT_EVENTS, "timestamp", state, files_per_batch)
    results = _follow(spark, folder, schemas.PRODUCT_EVENTS, state,
                      lambda batch, rows: rows.join(batch.select("customer_id").distinct(), "customer_id", "left_semi"),
                      lambda rows: engagement.event_sessions(rows, gap_minutes))
    newest = results.groupBy("customer_id").agg(F.max(BATCH).alias(BATCH))
    return results.join(newest, ["customer_id", BATCH], "left_semi").drop(BATCH).distinct()
