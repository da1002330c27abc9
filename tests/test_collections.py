"""Stored collections, account merging, interval counts and user sketches on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators.common import estimated_bytes
from churnscope.operators.joins import full_join_null_safe, interval_counts
from churnscope.plans import collections, engagement, merging, revenue
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore
from churnscope.sources.tables import load, load_many
from tests.test_plans import plan_of

EVENTS = "event_id long, customer_id long, tier string, event string, event_type string, timestamp timestamp_ntz, churned boolean, received_at timestamp_ntz"


def session(key: int, day: int) -> tuple:
    start = dt.datetime(2024, 1, day)
    return key, 7, None, start, None, key, "odd \n value", None


def collection(spark, root) -> collections.AppendedCollection:
    return collections.AppendedCollection(spark, str(root), schemas.SESSIONS, "session_id", "session_start")


def test_appended_batches_keep_each_row_once(spark, tmp_path):
    first = spark.createDataFrame([session(1, 1), session(2, 5), session(2, 5)], schemas.SESSIONS)
    second = spark.createDataFrame([session(2, 5), session(3, 9)], schemas.SESSIONS)
    stored = collection(spark, tmp_path)
    assert stored.read().count() == 0
    assert stored.append(first, "one").count() == 2
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert [r.session_id for r in stored.append(second, "two").collect()] == [3]
    assert stored.append(first, "one").count() == 2
    assert sorted(map(tuple, stored.read().collect())) == [session(1, 1), session(2, 5), session(3, 9)]
    assert files.items() <= {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}.items()


def test_a_batch_that_stopped_half_way_is_loaded_anew(spark, tmp_path):
    rows = spark.createDataFrame([session(i, 1 + i % 9) for i in range(50)], schemas.SESSIONS)
    # What a stopped load leaves behind: files of some tasks, but no sign of a commit.
    rows.limit(20).write.parquet(str(tmp_path / "v=stopped" / "batch=one"))
    (tmp_path / "v=stopped" / "batch=one" / "_SUCCESS").unlink()
    stored = collection(spark, tmp_path)
    assert stored.read().count() == 0 and stored.append(rows, "one").count() == 50
    assert stored.read().count() == 50


def test_a_batch_of_known_span_is_read_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)
    given = [session(i, 1 + i) for i in range(9)]

    def counted(row):
        seen.add(1)
        return row

    stored = collection(spark, tmp_path)
    stored.append(spark.createDataFrame(given[:5], schemas.SESSIONS), "one")
    rows = spark.createDataFrame(spark.sparkContext.parallelize(given[3:], 2).map(counted), schemas.SESSIONS)
    since = F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")
    assert stored.append(rows, "two", since).count() == 4 and seen.value == 6
    assert stored.append(rows, "two", since).count() == 4 and seen.value == 6
    assert sorted(map(tuple, stored.read().collect())) == given


def test_merged_tables_keep_every_row(spark, sf0001, tmp_path):
    tables = load_many(spark, sf0001, ["customers", *merging.OWNED])
    store = ResultStore(spark, str(tmp_path))
    moved = {r.customer_id: r for r in merging.merge_duplicate_accounts(tables, store).collect()}
    keep = {i: r.keep_id for i, r in moved.items()}
    assert keep and not set(keep) & set(keep.values())
    left = {r.customer_id for r in store.read("customers").collect()}
    assert left == {r.customer_id for r in tables["customers"].collect()} - set(keep)
    for name in merging.OWNED:
        rows = tables[name].distinct() if name in schemas.DOCUMENTS else tables[name]
        at = rows.columns.index("customer_id")
        expected = [(*r[:at], keep.get(r[at], r[at]), *r[at + 1:]) for r in map(tuple, rows.collect())]
        assert sorted(map(str, map(tuple, store.read(name).collect()))) == sorted(map(str, expected)), name


def test_usage_defaults_fill_only_what_is_absent(spark, sf0001, tmp_path):
    nothing_known = spark.createDataFrame([(1, 5, None, dt.datetime(2024, 1, 3), None, None, None, None)], schemas.SESSIONS)
    events = spark.createDataFrame([(1, 6, None, "login", "usage", dt.datetime(2024, 1, 4), None, None)], EVENTS)
    month = dt.date(2024, 1, 1)

    def rollup(name, *sources):
        return sorted(map(tuple, collections.monthly_usage_rollup(*sources, ResultStore(spark, str(tmp_path / name))).collect()))

    assert rollup("both", nothing_known, events) == [(5, month, 0, 0, None), (6, month, 1, 0, Decimal(0))]
    assert rollup("sessions", nothing_known, None) == [(5, month, 0, 0, None)]
    assert rollup("events", None, events) == [(6, month, 1, 0, Decimal(0))]


def test_stored_activity_joins_without_shuffle(spark, sf0001, tmp_path):
    store, before = ResultStore(spark, str(tmp_path)), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    sessions = collections.store_by_customer(load(spark, sf0001, "sessions"), "session_id", "sessions", store)
    events = collections.store_by_customer(load(spark, sf0001, "product_events"), "event_id", "events", store)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "Exchange" not in plan_of(sessions.join(events, "customer_id"))
        assert "Exchange" not in plan_of(sessions.groupBy("customer_id").count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(str, sessions.collect())) == sorted(map(str, load(spark, sf0001, "sessions").distinct().collect()))


def test_activity_is_shuffled_once_and_each_row_kept_once(spark):
    """Made-up sessions: a busy account, unknown accounts and values, and every third row twice."""
    given = [(i, draw, None, dt.datetime(2024, 1, 1), None, None, "" if i % 2 else None, i) for i, draw in enumerate([7, 7, 7, None, 1, 2] * 60)]
    dealt = collections.dealt_by_customer(spark.createDataFrame(given + given[::3], schemas.SESSIONS), "session_id")
    assert plan_of(dealt).count("Exchange") == 1
    assert sorted(map(tuple, dealt.collect())) == given
    tasks = defaultdict(set)
    for r in dealt.select("customer_id", F.spark_partition_id().alias("task")).collect():
        tasks[r.task].add(r.customer_id)
    assert all(len(found) == 1 for found in tasks.values()) and sum(found == {7} for found in tasks.values()) == collections.WRITERS


def test_larger_tables_are_written_by_more_tasks(spark, sf0001, monkeypatch):
    rows = load(spark, sf0001, "sessions")
    assert collections.dealt_by_customer(rows, "session_id").rdd.getNumPartitions() == collections.ACTIVITY_BUCKETS * collections.WRITERS
    monkeypatch.setattr(collections, "WRITER_BYTES", estimated_bytes(rows) // 5)
    assert collections.dealt_by_customer(rows, "session_id").rdd.getNumPartitions() >= collections.ACTIVITY_BUCKETS * 5


def test_interval_counts_equal_plain_search(spark):
    draw, start = random.Random(3), dt.date(2023, 1, 1)
    anchors = [(i, draw.choice([1, 1, 1, 2, None]), start + dt.timedelta(draw.randrange(400))) for i in range(120)]
    facts = [(draw.choice([1, 2, 3, None]), dt.datetime(2023, 1, 1) + dt.timedelta(hours=12 * draw.randrange(800))) for _ in range(900)]
    found = interval_counts(spark.createDataFrame(anchors, "id long, k long, day date"), spark.createDataFrame(facts, "k long, at timestamp_ntz"), "k", "day", "at", 90)
    midnight = dt.time()
    assert {r.id: r.n for r in found.collect()} == {
        i: sum(k is not None and k == other and dt.datetime.combine(day - dt.timedelta(90), midnight) <= at < dt.datetime.combine(day, midnight) for other, at in facts)
        for i, k, day in anchors}


def test_full_join_matches_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "k long, l string")
    right = spark.createDataFrame([(None, "x"), (3, "y"), (1, "z")], "k long, r string")
    assert sorted(map(str, map(tuple, full_join_null_safe(left, right, ["k"]).collect()))) == sorted(
        map(str, [(1, "a", "z"), (None, "b", "x"), (2, "c", None), (3, None, "y")]))


def test_revenue_gaps_add_up_to_the_difference_of_the_headline_figures(spark, sf001):
    gap = sum(r.gap for r in jobs.revenue_gap_by_account(spark, sf001).collect())
    assert gap == jobs.executive_summary(spark, sf001).first().active_mrr - jobs.kpi_summary(spark, sf001).first().active_mrr != 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rolling_users_are_close_to_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    users: dict = defaultdict(set)
    for r in load(spark, folder, "product_events").filter("event_type = 'usage'").collect():
        users[r.timestamp.date(), r.tier] |= {r.customer_id} - {None}
    found = {(r.day, r.tier): r for r in jobs.rolling_active_users(spark, folder).collect()}
    assert found.keys() == users.keys()
    for (day, tier), row in found.items():
        for span in (1, 7, 30):
            exact = len(set().union(*(users.get((day - dt.timedelta(i), tier), set()) for i in range(span))))
            assert row[f"active_{span}d"] == pytest.approx(exact, rel=0.05)


def test_sketches_of_repeated_and_later_events_merge(spark, sf0001):
    events = load(spark, sf0001, "product_events")
    once = engagement.daily_user_sketches(events)
    parts = engagement.daily_user_sketches(events.filter("event_id % 2 = 0")).union(engagement.daily_user_sketches(events.filter("event_id % 3 > 0"))).union(
        engagement.daily_user_sketches(events.filter("event_id % 6 = 3")))
    whole, merged = ({(r.day, r.tier): tuple(r)[2:] for r in engagement.rolling_active_users(s).collect()} for s in (once, parts))
    assert whole.keys() == merged.keys() and all(merged[k] == pytest.approx(v, rel=0.02) for k, v in whole.items())


def test_tickets_before_downgrades_equal_those_before_all_changes(spark, sf001):
    """A customer's first downgrade is one of its plan changes, so two reports must agree on it."""
    every = {(r.customer_id, r.change_date): r.tickets for r in revenue.plan_change_tickets(load(spark, sf001, "subscriptions"), load(spark, sf001, "support_tickets")).collect() if r.status == "downgraded"}
    rows = [r.asDict() for r in jobs.pre_downgrade_tickets(spark, sf001).collect()]
    assert rows
    date, count = (next(c for c in rows[0] if word in c) for word in ("date", "tickets"))
    assert all(every[r["customer_id"], r[date]] == r[count] for r in rows)
