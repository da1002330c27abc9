"""Corrected tiers and documents, revenue at risk, and the churn backtest."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators import common
from churnscope.plans import backtest, corrections, history, reports
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore
from churnscope.sources.tables import load, load_many


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_activity_keeps_all_but_its_tier(spark, request, tmp_path, folder):
    tables = load_many(spark, request.getfixturevalue(folder), ["sessions", "product_events", "subscriptions", "plans"])
    store = ResultStore(spark, str(tmp_path))
    counted = corrections.correct_activity_tiers(tables, store).collect()
    for name in corrections.ACTIVITY_TIMES:
        raw, stored = tables[name].dropDuplicates([schemas.KEYS[name]]), store.read(name)
        assert stored.columns == raw.columns
        assert sorted(map(str, stored.drop("tier").collect())) == sorted(map(str, raw.drop("tier").collect()))
        assert sum(r.row_count for r in counted if r.collection == name) == stored.count()
        final: dict = {}
        for r in counted:
            if r.collection == name:
                tier = r.held_tier or r.logged_tier
                final[tier] = final.get(tier, 0) + r.row_count
        assert final == {r.tier: r["count"] for r in stored.groupBy("tier").count().collect()}


def test_whole_activity_rows_are_shuffled_once(spark, sf0001, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 500)
    plans = {}

    class Watched(ResultStore):
        def write(self, df, name, keep_order=False):
            df.explain("formatted")
            plans[name] = capsys.readouterr().out
            return super().write(df, name, keep_order)

    tables = load_many(spark, sf0001, ["sessions", "product_events", "subscriptions", "plans"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        corrections.correct_activity_tiers(tables, Watched(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for name in corrections.ACTIVITY_TIMES:
        shuffled = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", plans[name])]
        assert sum(n >= len(tables[name].columns) for n in shuffled) == 1


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_synced_documents_need_no_further_change(spark, request, tmp_path, folder):
    t = load_many(spark, request.getfixturevalue(folder), ["customers", "plans", "customer_docs"])
    first = ResultStore(spark, str(tmp_path), "first")
    changes = corrections.sync_account_documents(t["customers"], t["plans"], t["customer_docs"], first)
    assert changes.count() > 0
    stored = first.read("customer_docs")
    assert stored.count() == t["customers"].count() == stored.select("customer_id").distinct().count()
    assert corrections.sync_account_documents(t["customers"], t["plans"], stored, ResultStore(spark, str(tmp_path), "second")).count() == 0


def test_revenue_at_risk_grows_with_the_horizon(spark, sf001):
    found = reports.revenue_at_risk(load(spark, sf001, "customers"), load(spark, sf001, "plans"), horizons=[1, 30, 400, 5000]).collect()
    assert len(found) == 16
    for tier in {r.tier for r in found}:
        rows = sorted((r for r in found if r.tier == tier), key=lambda r: r.horizon_days)
        assert all(a.mrr_at_risk <= b.mrr_at_risk <= b.current_mrr and a.expected_churns <= b.expected_churns <= b.accounts for a, b in zip(rows, rows[1:]))


def test_backtest_tells_churned_accounts_apart(spark, sf001, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    rows = backtest.churn_model_backtest(jobs.account_month_history(spark, sf001), store).collect()
    expected = jobs.account_month_history(spark, sf001).filter(F.col("month_end").isin(backtest.MONTH_ENDS))
    assert sorted((r.customer_id, r.month_end, r.churned_90d) for r in rows) == sorted((r.customer_id, r.month_end, r.churned_90d) for r in expected.collect())
    assert all(0 <= r.score <= 1 for r in rows)

    def won(some):
        gone, left = ([r.score for r in some if r.churned_90d is x] for x in (True, False))
        return sum((a > b) + (a == b) / 2 for a in gone for b in left) / (len(gone) * len(left))

    assert won(rows) >= 0.7
    for r in store.read("separation").collect():
        assert math.isclose(r.separation, won([x for x in rows if x.month_end == r.month_end]))


def test_later_events_dont_change_scores(spark, sf001, tmp_path):
    """What the tables held on the day gives the same scores as what they hold now."""
    end, t = dt.date(2023, 8, 31), load_many(spark, sf001, schemas.RELATIONAL)

    def scores(tables, name):
        months = history.account_month_history(*(tables[x] for x in ("customers", "plans", "subscriptions", "support_tickets", "usage_metrics")))
        return {r.customer_id: r.score for r in backtest.churn_model_backtest(months, ResultStore(spark, str(tmp_path / name)), [end]).collect()}

    def known(column):
        return F.when(F.col(column) <= F.lit(end), F.col(column))

    then = t | {"customers": t["customers"].filter(F.col("signup_date") <= F.lit(end)).withColumn("churn_date", known("churn_date")),
                "subscriptions": t["subscriptions"].filter(F.col("start_date") <= F.lit(end)).withColumn("end_date", known("end_date")),
                "support_tickets": t["support_tickets"].filter(F.to_date("created_at") <= F.lit(end)),
                "usage_metrics": t["usage_metrics"].filter(F.col("month") <= F.lit(end))}
    assert scores(then, "then") == scores(t, "now")


def test_one_known_outcome_gives_equal_scores(spark, tmp_path):
    columns = "customer_id long, month_end date, tier string, tenure_days int, tickets_90d long, login_count int, churned_90d boolean"
    months = [(i, day, None, i, i, i, False) for i in range(5) for day in (dt.date(2023, 1, 31), dt.date(2023, 6, 30))]
    for name, some in (("retained", months), ("unknown", [m for m in months if m[1].month == 6])):
        found = backtest.churn_model_backtest(spark.createDataFrame(some, columns), ResultStore(spark, str(tmp_path / name)), [dt.date(2023, 6, 30)]).collect()
        assert len(found) == 5 and len({r.score for r in found}) == 1
