"""Physical-plan properties that keep the reports scalable."""

from __future__ import annotations

import inspect
import re

import pytest

from churnscope import jobs

STORING = {"load_relational_tables", "load_document_collections", "customer_snapshot_csv", "sql_churn_report",
           "document_engagement_report", "churn_wrangling_report", "dashboard_data_build",
           "customer_features_stored", "streaming_session_stats", "streaming_daily_active_users",
           "streaming_feature_counts_hourly", "streaming_event_sessions", "churn_propensity_model",
           "merge_duplicate_accounts", "monthly_usage_rollup", "customer_activity_store", "rolling_active_users",
           "churn_model_backtest", "correct_activity_tiers", "sync_account_documents"}
REPORTS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                 if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in STORING)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("name", ["duplicate_accounts", "accounts_per_domain"])
def test_no_nested_loop_for_pairs(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_row_level_windows_are_cut_by_range(spark, sf001):
    plan = plan_of(jobs.ltv_ranking(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    row_level = [w for w in windows if "row_number" in w or "ltv#" in w.split("windowspecdefinition")[-1]]
    assert row_level
    assert all("__range" in w for w in row_level)
