"""Streaming reports end equal to the batch reports across batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.plans import engagement
from churnscope.sources import schemas
from churnscope.sources.store import OUTPUT_SETTING
from churnscope.sources.tables import load
from churnscope.streaming import reports as stream_reports
from tests.compare import same_rows


def _land_in_arrival_order(df, folder, parts):
    """Write events as ``parts`` files in ``folder``, each holding the next range of arrival times."""
    cuts = df.approxQuantile("received_at_s", [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    for i in range(parts):
        piece = df.filter((F.col("received_at_s") >= bounds[i]) & (F.col("received_at_s") < bounds[i + 1]))
        piece.drop("received_at_s").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_session_stream_resumes_after_stop(spark, sf001, tmp_path):
    sessions = spark.read.schema(schemas.SESSIONS).parquet(f"{sf001}/sessions.parquet")
    landing = tmp_path / "landing"
    state = str(tmp_path / "state")
    pieces = sessions.randomSplit([1.0] * 4, 11)
    for i, p in enumerate(pieces[:2]):
        p.coalesce(1).write.parquet(f"{landing}/batch{i}")
    first = stream_reports.streaming_session_stats(spark, f"{landing}/*", state, files_per_batch=1)
    assert first.agg(F.sum("total_sessions")).collect()[0][0] == \
        engagement.unique_sessions(pieces[0].unionByName(pieces[1])).count()
    for i, p in enumerate(pieces[2:], start=2):
        p.coalesce(1).write.parquet(f"{landing}/batch{i}")
    # a replayed delivery: exact copies of rows already counted
    pieces[0].limit(50).coalesce(1).write.parquet(f"{landing}/batch9")
    final = stream_reports.streaming_session_stats(spark, f"{landing}/*", state, files_per_batch=1)
    expected = engagement.session_stats(sessions)
    a, b = same_rows(final.collect(), expected.collect())
    assert a == b


def test_event_streams_equal_batch(spark, sf001, tmp_path):
    events = spark.read.schema(schemas.PRODUCT_EVENTS).parquet(f"{sf001}/product_events.parquet")
    landing = str(tmp_path / "events")
    arrival = events.withColumn("received_at_s", F.unix_micros(F.col("received_at").cast("timestamp")).cast("double"))
    _land_in_arrival_order(arrival, landing, 3)
    dau = stream_reports.streaming_daily_active_users(spark, f"{landing}/*", str(tmp_path / "dau"), files_per_batch=1)
    a, b = same_rows(dau.collect(), engagement.daily_active_users(events).collect())
    assert a == b
    hourly = stream_reports.streaming_feature_counts_hourly(spark, f"{landing}/*", str(tmp_path / "hourly"),
                                                            files_per_batch=1)
    u = events.filter(F.col("event_type") == "usage").dropDuplicates(["event_id"])
    batch = u.groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start"),
                      F.col("event").alias("feature")).agg(F.count(F.lit(1)).alias("events"),
                                                           F.countDistinct("customer_id").alias("users"))
    a, b = same_rows(hourly.collect(), batch.collect())
    assert a == b


def test_jobs_resume_and_count_events_of_any_date(spark, tmp_path):
    """Made-up events: the second call brings a copy, one event 30 days late and one dated far in the future."""
    folder = str(tmp_path)
    day = dt.datetime(2023, 6, 1, 10, 15)

    def deliver(*events):
        rows = [(i, c, "pro", "reports", "usage", t, False, t) for i, c, t in events]
        (spark.createDataFrame(rows, schemas.PRODUCT_EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/product_events.parquet"))

    def batches():
        return len(list(tmp_path.glob("state/*/source-*/rows/_spark_metadata/[0-9]*")))

    def check():
        events = load(spark, folder, "product_events")
        for name, job, batch in [("daily", jobs.streaming_daily_active_users, engagement.daily_active_users),
                                 ("hourly", jobs.streaming_feature_counts_hourly, engagement.feature_counts_hourly),
                                 ("sessions", jobs.streaming_event_sessions, engagement.event_sessions)]:
            a, b = same_rows(job(spark, folder).collect(), batch(events).collect())
            assert a == b, name
        return batches()

    spark.conf.set(OUTPUT_SETTING, f"{folder}/state")
    try:
        deliver((1, 1, day), (2, 2, day + dt.timedelta(hours=1)))
        assert check() == 3
        assert check() == 3     # nothing new: no further batch
        deliver((1, 1, day), (3, 3, day - dt.timedelta(days=30)), (4, 1, dt.datetime(2099, 1, 1)))
        assert check() == 6
        deliver((5, 4, day))
        assert check() == 9
        assert sum(r.events for r in jobs.streaming_daily_active_users(spark, folder).collect()) == 5
    finally:
        spark.conf.unset(OUTPUT_SETTING)


def test_collection_loader_is_exactly_once(spark, sf001, tmp_path):
    from churnscope.streaming.loading import stream_collection

    sessions = spark.read.schema(schemas.SESSIONS).parquet(f"{sf001}/sessions.parquet")
    pieces = sessions.randomSplit([1.0, 1.0, 1.0], 5)
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    pieces[0].coalesce(1).write.parquet(f"{landing}/b0")
    stream_collection(spark, f"{landing}/*", schemas.SESSIONS, "session_id", target, ckpt, files_per_batch=1)
    stream_collection(spark, f"{landing}/*", schemas.SESSIONS, "session_id", target, ckpt)   # rerun: nothing new
    pieces[1].coalesce(1).write.parquet(f"{landing}/b1")
    pieces[2].coalesce(1).write.parquet(f"{landing}/b2")
    pieces[0].limit(30).coalesce(1).write.parquet(f"{landing}/b3")   # replayed copies
    loaded = stream_collection(spark, f"{landing}/*", schemas.SESSIONS, "session_id", target, ckpt,
                               files_per_batch=1)
    expected = engagement.unique_sessions(sessions)
    a, b = same_rows(loaded.collect(), expected.collect())
    assert a == b


def test_event_session_stream_equals_batch(spark, sf001, tmp_path):
    events = spark.read.schema(schemas.PRODUCT_EVENTS).parquet(f"{sf001}/product_events.parquet")
    arrival = events.withColumn("received_at_s", F.unix_micros(F.col("received_at").cast("timestamp")).cast("double"))
    landing = str(tmp_path / "events")
    _land_in_arrival_order(arrival, landing, 3)
    state = str(tmp_path / "sessions")
    got = stream_reports.streaming_event_sessions(spark, f"{landing}/*", state, files_per_batch=1)
    a, b = same_rows(got.collect(), engagement.event_sessions(events).collect())
    assert a == b


def test_repeated_batches_do_no_harm(spark, sf0001, tmp_path):
    """The results of every batch lie there twice, as after a failure between writing them and noting the batch."""
    events = spark.read.schema(schemas.PRODUCT_EVENTS).parquet(f"{sf0001}/product_events.parquet")
    landing = str(tmp_path / "events")
    events.repartition(2, "event_id").write.parquet(landing)
    for name, report, batch in [("daily", stream_reports.streaming_daily_active_users, engagement.daily_active_users),
                                ("sessions", stream_reports.streaming_event_sessions, engagement.event_sessions)]:
        state = str(tmp_path / name)
        report(spark, landing, state, files_per_batch=1)
        for part in list((tmp_path / name / "results").glob("part-*.parquet")):
            shutil.copy(part, part.with_name(f"again-{part.name}"))
        a, b = same_rows(report(spark, landing, state).collect(), batch(events).collect())
        assert a == b, name
