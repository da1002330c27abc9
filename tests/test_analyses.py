"""Checks for the reports that plain SQL cannot state, and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.functions.scalar import round_ratio
from churnscope.operators.sessionize import gap_sessions
from churnscope.operators.stats import exact_quantiles, welch_ttest
from churnscope.plans import accounts, engagement, loading, operations
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore
from churnscope.sources.tables import load, load_many
from tests.compare import same_rows


def t_two_sided_p(t: float, dof: float, steps: int = 200_000) -> float:
    """Two-sided p-value by midpoint integration of Student's t density (independent of the JVM)."""
    logc = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    # integrate the density from 0 to |t| on a substitution that keeps the tail finite
    a = abs(t)
    h = a / steps
    total = sum(math.exp(logc - (dof + 1) / 2 * math.log1p(((i + 0.5) * h) ** 2 / dof)) for i in range(steps))
    return max(0.0, 1.0 - 2.0 * total * h)


@pytest.mark.parametrize("job", ["tenure_ttest", "ticket_ttest"])
def test_welch_ttest_against_integration(spark, sf001, job):
    row = getattr(jobs, job)(spark, sf001).collect()[0]
    f = jobs.customer_features(spark, sf001)
    col = "tenure_days" if job == "tenure_ttest" else "ticket_count"
    vals = f.select(col, "churned").collect()
    a = [float(r[0]) for r in vals if r[1]]
    b = [float(r[0]) for r in vals if not r[1]]
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1)
    t = (ma - mb) / math.sqrt(va / len(a) + vb / len(b))
    dof = (va / len(a) + vb / len(b)) ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    assert row.n_churned == len(a) and row.n_retained == len(b)
    assert row.t_stat == pytest.approx(t, rel=1e-9)
    assert row.dof == pytest.approx(dof, rel=1e-9)
    assert row.p_value == pytest.approx(t_two_sided_p(t, dof), abs=1e-6)
    assert row.reject_h0 == (row.p_value < 0.05)


def test_welch_ttest_small_groups_and_swap(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True), (4.0, True), (3.0, False), (5.0, False), (9.0, False)],
                               "v double, g boolean")
    r = welch_ttest(df, "v", F.col("g")).collect()[0]
    s = welch_ttest(df, "v", ~F.col("g")).collect()[0]
    assert r.t_stat == pytest.approx(-s.t_stat)
    assert r.p_value == pytest.approx(s.p_value)
    assert r.p_value == pytest.approx(t_two_sided_p(r.t_stat, r.dof), abs=1e-6)
    one = spark.createDataFrame([(1.0, True), (3.0, False), (5.0, False)], "v double, g boolean")
    z = welch_ttest(one, "v", F.col("g")).collect()[0]
    assert z.t_stat is None and z.p_value is None and z.reject_h0 is None
    flat = spark.createDataFrame([(1.0, True), (1.0, True), (2.0, False), (2.0, False)], "v double, g boolean")
    assert welch_ttest(flat, "v", F.col("g")).collect()[0].t_stat is None


def test_round_ratio_ties(spark):
    # 1/8 = 0.125: half up gives 0.13, half even 0.12; -1/8 goes away from zero
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 8), (2, 0)], "n long, d long")
    rows = df.select(round_ratio("n", "d", 2, "half_up").alias("u"),
                     round_ratio("n", "d", 2, "half_even").alias("e")).collect()
    assert [r.u for r in rows] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.38"), None]
    assert [r.e for r in rows] == [Decimal("0.12"), Decimal("-0.12"), Decimal("0.38"), None]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),), (None,), (Decimal("2.00"),), (Decimal("1.01"),)],
                               "x decimal(12,2)")
    q = {r.prob: r.value for r in exact_quantiles(df, [], "x", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert q[0.0] == Decimal("1.00") and q[1.0] == Decimal("2.00")
    assert q[0.5] == Decimal("1.01")
    assert float(q[0.25]) == pytest.approx(1.0075)
    assert float(q[0.9]) == pytest.approx(1.01 + 0.7 * 0.99)


def test_gap_sessions_boundaries(spark):
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    rows = [(1, t0), (1, t0 + dt.timedelta(minutes=30)),            # exactly 30 minutes: same session
            (1, t0 + dt.timedelta(minutes=60, seconds=1)),           # 30 min 1 s after: new session
            (1, t0 + dt.timedelta(minutes=60, seconds=1)),           # same instant twice
            (2, t0 + dt.timedelta(minutes=59)), (2, t0 + dt.timedelta(minutes=61)),  # across an hour boundary
            (2, t0 + dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")
    got = sorted((r.k, r.session_start, r.session_end, r.events) for r in gap_sessions(df, "k", "ts", 30).collect())
    assert got == [
        (1, t0, t0 + dt.timedelta(minutes=30), 2),
        (1, t0 + dt.timedelta(minutes=60, seconds=1), t0 + dt.timedelta(minutes=60, seconds=1), 2),
        (2, t0 + dt.timedelta(minutes=59), t0 + dt.timedelta(minutes=61), 2),
        (2, t0 + dt.timedelta(hours=5), t0 + dt.timedelta(hours=5), 1)]


def test_duplicate_pairs_edges(spark):
    d0 = dt.date(2023, 1, 1)
    # made-up accounts for the test
    rows = [(1, "Ann Lee", "a@x.example", d0, Decimal("5.00")),
            (2, "ann lee", "b@y.example", d0 + dt.timedelta(days=400), Decimal("5.00")),   # name only; tie keeps a
            (3, "Bo", "c@x.example", d0 + dt.timedelta(days=30), None),                   # 30 days: in; NULL keeps b
            (4, "Cy", "d@x.example", d0 + dt.timedelta(days=61), Decimal("1.00")),         # 31 days from 3: out
            (5, "Di", "no-at-sign", d0, Decimal("2.00")), (6, "Ed", "also-none", d0, Decimal("3.00"))]
    c = spark.createDataFrame(rows, "customer_id long, name string, email string, signup_date date, ltv decimal(12,2)")
    c = c.withColumn("churn_date", F.lit(None).cast("date"))
    got = {(r.id_a, r.id_b): (r.reason, r.days_apart, r.keep_id, r.domain)
           for r in accounts.duplicate_accounts(c).collect()}
    assert got == {(1, 2): ("exact name match", 400, 1, "x.example"),
                   (1, 3): ("same domain, close signup date", 30, 3, "x.example"),
                   (5, 6): ("same domain, close signup date", 0, 6, "")}
    clusters = {r.customer_id: (r.cluster_id, r.cluster_size)
                for r in accounts.duplicate_account_clusters(c).collect()}
    assert clusters == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}


def test_clusters_equal_union_find_of_pairs(spark, sf001):
    pairs = [(r.id_a, r.id_b) for r in jobs.duplicate_accounts(spark, sf001).select("id_a", "id_b").collect()]
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.duplicate_account_clusters(spark, sf001).collect()}
    assert got == expected


def test_upsell_threshold_is_exact(spark):
    docs = spark.createDataFrame([(i, f"acct {i}", "free", False, Decimal("0.00"), "US") for i in (1, 2, 3, 4)] +
                                 [(5, "acct 5", "free", True, Decimal("0.00"), "US")],
                                 "customer_id long, name string, tier string, churned boolean, ltv decimal(12,2), country string")
    # durations: customer 1 mean 29.996 (out), 2 mean 30 (Medium), 3 mean 45 (High), 4 no sessions, 5 churned
    sess = ([(100 + i, 1, 30) for i in range(249)] + [(400, 1, 29)] + [(500, 1, 30)] * 0 +
            [(600, 2, 30), (601, 2, 30), (602, 3, 45), (603, 5, 60), (604, None, 50), (604, None, 50)])
    s = spark.createDataFrame([(sid, cid, d, 1) for sid, cid, d in sess],
                              "session_id long, customer_id long, duration_mins int, page_views int")
    got = {r.customer_id: r.upsell_priority for r in engagement.upsell_fixed(s, docs).collect()}
    assert got == {2: "Medium", 3: "High"}


def test_latest_usage_skips_nulls(spark):
    rows = [(1, 7, dt.date(2024, 1, 1), 5, 10, Decimal("1.00")),
            (2, 7, dt.date(2024, 2, 1), None, 11, None),
            (3, 7, dt.date(2024, 2, 1), 8, None, None),
            (4, 8, dt.date(2023, 5, 1), None, None, None)]
    u = spark.createDataFrame(rows, schemas.USAGE_METRICS)
    from churnscope.plans.features import latest_usage
    got = {r.customer_id: tuple(r)[1:] for r in latest_usage(u).collect()}
    assert got == {7: (dt.date(2024, 2, 1), 8, 11, Decimal("1.00")), 8: (dt.date(2023, 5, 1), None, None, None)}


def test_snapshot_csv_round_trip(spark, odd):
    feats = jobs.customer_features(spark, odd)
    # made-up names with the characters a CSV writer must protect
    extra = feats.limit(4).withColumn("name", F.element_at(F.array(
        F.lit('Comma, "Quoted" Name'), F.lit("  leading  and doubled  spaces "), F.lit("陈安然 Zoë Łukasz"),
        F.lit("line\nbreak")), (F.col("customer_id") % 4 + 1).cast("int")))
    feats = extra.unionByName(feats.join(extra.select("customer_id"), "customer_id", "left_anti"))
    store = ResultStore(spark, f"{spark.sparkContext.getCheckpointDir()}/csv-test")
    back = loading.customer_snapshot_csv(spark, feats, store)
    snap = loading.snapshot_from_features(feats)
    assert back.schema == schemas.CUSTOMER_SNAPSHOT
    assert back.exceptAll(snap).count() == 0 and snap.exceptAll(back).count() == 0


def test_approx_reports_within_bounds(spark, sf001):
    approx = {(r.tier, r.feature): r.approx_users for r in jobs.approx_feature_users(spark, sf001).collect()}
    exact = {(r.tier, r.event): r.n for r in engagement.recent_usage_events(
        spark.read.parquet(f"{sf001}/product_events.parquet")).groupBy("tier", "event")
        .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    feats = jobs.customer_features(spark, sf001).filter(F.col("tier").isNotNull() & F.col("ltv").isNotNull())
    values: dict[str, list[float]] = {}
    for r in feats.select("tier", "ltv").collect():
        values.setdefault(r.tier, []).append(float(r.ltv))
    for r in jobs.approx_ltv_quantiles(spark, sf001).collect():
        v = sorted(values[r.tier])
        n = len(v)
        assert r.n == n
        lo = v.index(r.value) + 1
        hi = n - v[::-1].index(r.value)
        target = r.prob * n
        assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_store_versions_replace_without_deleting(spark, tmp_path):
    store_a = ResultStore(spark, str(tmp_path / "store"))
    store_a.write(spark.range(3), "t")
    store_b = ResultStore(spark, str(tmp_path / "store"))
    store_b.write(spark.range(5), "t")
    assert store_b.read("t").count() == 5
    assert len(list((tmp_path / "store").glob("v=*/t"))) == 2


def test_propensity_model_foretells_a_later_quarter(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from churnscope.plans import propensity
    tables = load_many(spark, sf01, propensity.TABLES)
    model = propensity.fit_propensity(propensity.propensity_features(tables, dt.date(2023, 9, 3)))
    later = propensity.propensity_features(tables, dt.date(2023, 12, 2))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(later))
    assert auc > 0.6


def test_propensity_inputs_ignore_what_comes_after_the_date(spark, sf001):
    from churnscope.plans import propensity
    tables, day = load_many(spark, sf001, propensity.TABLES), dt.date(2023, 12, 2)
    earlier = tables | {name: tables[name].filter(F.col(time) < F.lit(day)) for name, time in [
        ("support_tickets", "created_at"), ("usage_metrics", "month"), ("sessions", "session_start"), ("product_events", "timestamp")]}
    a, b = (same_rows(propensity.propensity_features(t, day).drop("label").collect(), [])[0] for t in (tables, earlier))
    assert a == b and len(a) > 0


def test_propensity_scores_every_active_account(spark, sf001):
    scored = jobs.churn_propensity_model(spark, sf001)
    assert scored.count() == load(spark, sf001, "customers").filter("churn_date IS NULL OR churn_date >= DATE '2024-03-01'").count()
    assert scored.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_returning_customers_are_not_new(spark):
    """Made-up subscriptions of one customer that leaves and comes back."""
    rows = [(1, 1, 1, dt.date(2023, 1, 5), dt.date(2023, 3, 5), Decimal(10), "cancelled"), (2, 1, 1, dt.date(2023, 6, 5), None, Decimal(20), "active")]
    subscriptions = spark.createDataFrame(rows, "subscription_id long, customer_id long, plan_id long, start_date date, end_date date, mrr decimal(10,2), status string")
    customers, plans = spark.createDataFrame([(1, 1)], "customer_id long, plan_id long"), spark.createDataFrame([(1, "pro")], "plan_id long, tier string")
    got = {r.month.month: (r.new_customers, r.returning_customers, r.churned_customers, r.new_mrr, r.returning_mrr)
           for r in operations.mrr_movements(subscriptions, customers, plans).collect()}
    assert got == {1: (1, 0, 0, 10, 0), 3: (0, 0, 1, 0, 0), 6: (0, 1, 0, 0, 20)}


def test_time_arithmetic_ignores_session_time_zone(spark):
    t0 = dt.datetime(2024, 3, 10, 1, 50)   # clocks in Los Angeles jump from 02:00 to 03:00 this night
    df = spark.createDataFrame([(1, t0), (1, t0 + dt.timedelta(minutes=40)), (1, t0 + dt.timedelta(minutes=65))],
                               "k long, ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted((r.session_start, r.events) for r in gap_sessions(df, "k", "ts", 30).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(t0, 1), (t0 + dt.timedelta(minutes=40), 2)]


def test_store_resumes_a_run(spark, tmp_path):
    first = ResultStore(spark, str(tmp_path / "resume"), run_id="r1")
    first.write(spark.range(3), "t")
    again = ResultStore(spark, str(tmp_path / "resume"), run_id="r1")
    assert again.write(spark.range(7), "t").count() == 3


def test_session_pages_concatenate_to_the_nested_list(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/customer_docs.parquet")
    sessions = spark.read.parquet(f"{sf001}/sessions.parquet")
    pages = engagement.customer_session_pages(docs, sessions, page_size=7).collect()
    assert max(len(r.sessions) for r in pages) <= 7
    joined: dict[int, list] = {}
    for r in sorted(pages, key=lambda r: (r.customer_id, r.page)):
        joined.setdefault(r.customer_id, []).extend(r.sessions)
    full = {r.customer_id: list(r.sessions) for r in engagement.customer_session_documents(docs, sessions).collect()}
    assert joined == full


def test_document_reader_and_defaults(spark, tmp_path):
    from churnscope.sources.tables import apply_defaults, project, scan_documents
    path = tmp_path / "docs.jsonl"
    # made-up account documents; the second omits tier and churned
    path.write_text('{"customer_id": 1, "name": "Ann", "tier": "pro", "churned": false, "ltv": 12.5}\n'
                    '{"customer_id": 2, "name": "Bo", "ltv": 3}\n', encoding="utf-8")
    docs = scan_documents(spark, str(path), schemas.CUSTOMER_DOCS)
    rows = {r.customer_id: r for r in docs.collect()}
    assert rows[1].tier == "pro" and rows[1].churned is False and rows[1].ltv == Decimal("12.50")
    assert rows[2].tier is None and rows[2].churned is None and rows[2].country is None
    from pyspark.sql import types as T
    filled = apply_defaults(docs.drop("ltv"), {"ltv": (0, T.DecimalType(12, 2)), "tier": ("free", T.StringType())})
    got = {r.customer_id: (r.ltv, r.tier) for r in filled.collect()}
    assert got == {1: (Decimal("0.00"), "pro"), 2: (Decimal("0.00"), None)}
    renamed = project(docs, {"id": "customer_id", "is_churned": F.col("churned")})
    assert renamed.columns == ["id", "is_churned"]


def test_append_table_and_stored_features(spark, sf001, tmp_path):
    from churnscope.sources.tables import append_table
    target = str(tmp_path / "appended")
    append_table(spark.range(3), target)
    append_table(spark.range(4), target)
    assert spark.read.parquet(target).count() == 7
    stored = jobs.customer_features_stored(spark, sf001)
    a = sorted(map(tuple, stored.collect()))
    b = sorted(map(tuple, jobs.customer_features(spark, sf001).collect()))
    assert a == b


def test_session_pages_join_lets_busy_accounts_be_split(spark, sf001):
    """The right side of a left join can't be split, so no such join may bring the pages in."""
    plan = jobs.customer_session_pages(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "Join LeftOuter" not in plan
