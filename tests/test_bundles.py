"""Report bundles store exactly what the standalone reports return."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.plans import accounts, revenue
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore
from churnscope.sources.tables import load


def _counts(df):
    return {r.result_name: r.row_count for r in df.collect()}


def _store_of(spark, job, run_id):
    return ResultStore.for_job(spark, job, run_id)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_churn_study_and_dashboard_counts(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    study = _counts(jobs.churn_wrangling_report(spark, folder, run_id=uuid.uuid4().hex))
    for name in ["customer_features", "tenure_ttest", "ticket_ttest", "churn_by_tier", "ltv_summary",
                 "ltv_distribution", "tenure_by_status", "ticket_distribution", "engagement_points",
                 "signups_vs_churns", "executive_summary", "ltv_outliers"]:
        assert study[name] == getattr(jobs, name)(spark, folder).count(), name
    dash = _counts(jobs.dashboard_data_build(spark, folder, run_id=uuid.uuid4().hex))
    for name in ["kpi_summary", "tier_stats", "country_summary", "tenure_distribution", "ticket_distribution",
                 "ticket_density", "engagement_points", "signups_vs_churns"]:
        assert dash[name] == getattr(jobs, name)(spark, folder).count(), name
    for tier in ["all", "free", "starter", "pro", "enterprise"]:
        assert dash[f"tier_slice_{tier}"] == jobs.tier_slice(spark, folder, tier).count()


def test_sql_report_runs_on_clean_tables(spark, odd):
    run = uuid.uuid4().hex
    counts = _counts(jobs.sql_churn_report(spark, odd, run_id=run))
    store = _store_of(spark, "sql_churn_report", run)
    clean = {n: store.read(n) for n in schemas.RELATIONAL}
    expected = revenue.tier_health(clean["customers"], clean["plans"], clean["subscriptions"], clean["support_tickets"])
    assert store.read("tier_health").collect() == expected.collect()
    assert counts["duplicate_accounts"] == accounts.duplicate_accounts(clean["customers"]).count()
    assert counts["ltv_ranking"] == revenue.ltv_ranking(clean["customers"], clean["plans"]).count()
    loaded = _counts(jobs.load_relational_tables(spark, odd).select(
        F.col("table_name").alias("result_name"), F.col("rows_written").alias("row_count")))
    assert {n: clean[n].count() for n in schemas.RELATIONAL} == loaded


def test_stored_results_keep_their_order_and_one_version(spark, sf001, tmp_path):
    customers, plans = load(spark, sf001, "customers"), load(spark, sf001, "plans")
    expected = revenue.ltv_ranking(customers, plans).collect()
    for _ in range(2):
        store = ResultStore(spark, str(tmp_path))
        ranking = spark.createDataFrame(expected).repartitionByRange(8, "tier", "tier_rank", "customer_id")
        store.write(ranking.sortWithinPartitions("tier", "tier_rank", "customer_id"), "ltv_ranking", keep_order=True)
    assert len(list(Path(store.path_of("ltv_ranking")).glob("*.parquet"))) > 1
    assert [tuple(r) for r in store.read("ltv_ranking").collect()] == [tuple(r) for r in expected]
    assert spark.read.parquet(store.path_of("ltv_ranking")).count() == len(expected)


def test_document_report_equals_raw_reports(spark, odd):
    counts = _counts(jobs.document_engagement_report(spark, odd, run_id=uuid.uuid4().hex))
    for name in ["session_stats", "feature_engagement", "onboarding_funnel", "upsell_fixed", "upsell_relative"]:
        assert counts[name] == getattr(jobs, name)(spark, odd).count(), name


def test_approx_session_percentiles_rank_error(spark, sf001):
    s = spark.read.parquet(f"{sf001}/sessions.parquet").dropDuplicates(["session_id"]).filter(
        F.col("duration_mins").isNotNull() & F.col("feature_used").isNotNull())
    values: dict[str, list[int]] = {}
    for r in s.select("feature_used", "duration_mins").collect():
        values.setdefault(r.feature_used, []).append(r.duration_mins)
    rows = jobs.approx_session_percentiles(spark, sf001).collect()
    assert {r.feature_used for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.feature_used])
        n = len(v)
        assert r.n == n
        for p, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = v.index(x) + 1
            hi = n - v[::-1].index(x)
            assert lo - (0.01 * n + 1) <= p * n <= hi + (0.01 * n + 1)
