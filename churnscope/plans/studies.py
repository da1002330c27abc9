"""Report bundles: load, compute and store a whole family of results in one job.

Each bundle returns one row per stored result with its row count, so the
caller can see at a glance what was produced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.quality import union_all
from churnscope.plans import accounts, data_quality, engagement, features, loading, reports, revenue
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore


def _store_all(store: ResultStore, results: Mapping[str, Callable[[], DataFrame]],
               parallel: int = 4, keep_order: bool = False) -> DataFrame:
    """Compute and store independent results, submitting up to ``parallel`` Spark jobs at once.

    The results do not depend on each other, so their jobs share the
    cluster instead of queueing; each write is still atomic on its own.
    """
    def one(item):
        name, make = item
        stored = store.write(make(), name, keep_order)
        return (stored.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("result_name"), "row_count"))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(one, results.items()))
    return union_all(counts)


def sql_churn_report(tables: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Load and validate the relational tables, then store the five relational reports on the clean tables."""
    loading.load_relational_tables(tables, store)
    t = {n: store.read(n) for n in schemas.RELATIONAL}
    return _store_all(store, {
        "tier_health": lambda: revenue.tier_health(t["customers"], t["plans"], t["subscriptions"],
                                                   t["support_tickets"]),
        "ltv_ranking": lambda: revenue.ltv_ranking(t["customers"], t["plans"]),
        "pre_downgrade_tickets": lambda: revenue.pre_downgrade_tickets(
            t["customers"], t["plans"], t["subscriptions"], t["support_tickets"]),
        "monthly_trend": lambda: revenue.monthly_trend(t["customers"], t["subscriptions"]),
        "duplicate_accounts": lambda: accounts.duplicate_accounts(t["customers"]),
    }, keep_order=True)


def document_engagement_report(collections: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Load the document collections, then store the five engagement reports computed on them."""
    loading.load_document_collections(collections, store)
    d = {n: store.read(n) for n in schemas.DOCUMENTS}
    return _store_all(store, {
        "session_stats": lambda: engagement.session_stats(d["sessions"]),
        "feature_engagement": lambda: engagement.feature_engagement(d["product_events"]),
        "onboarding_funnel": lambda: engagement.onboarding_funnel(d["product_events"]),
        "upsell_fixed": lambda: engagement.upsell_fixed(d["sessions"], d["customer_docs"]),
        "upsell_relative": lambda: engagement.upsell_relative(d["sessions"], d["customer_docs"]),
    }, keep_order=True)


def churn_wrangling_report(tables: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Quality findings on the raw tables, the enriched customer table, and the churn-study results.

    The checks only report: every input row still reaches the enriched table.
    """
    raw = {n: tables[n] for n in schemas.RELATIONAL}
    # The checks and the enriched table only read the raw tables, so they are stored side by side.
    first = _store_all(store, {
        "null_profile": lambda: data_quality.null_profile(raw),
        "duplicate_count": lambda: data_quality.duplicate_count(raw),
        "ltv_outliers": lambda: data_quality.ltv_outliers(raw["customers"]),
        "date_order_violations": lambda: union_all([
            data_quality.q.date_order_violations(raw[n], n, schemas.KEYS[n], s, e)
            for n, s, e in data_quality.DATE_PAIRS if n in raw]),
        "customer_features": lambda: features.customer_features(
            raw["customers"], raw["plans"], raw["support_tickets"], raw["usage_metrics"]),
    })
    feats = store.read("customer_features")
    analyses = _store_all(store, {
        "tenure_ttest": lambda: reports.tenure_ttest(feats),
        "ticket_ttest": lambda: reports.ticket_ttest(feats),
        "churn_by_tier": lambda: reports.churn_by_tier(feats),
        "ltv_summary": lambda: reports.ltv_summary(feats),
        "ltv_distribution": lambda: reports.ltv_distribution(feats),
        "tenure_by_status": lambda: reports.tenure_by_status(feats),
        "ticket_distribution": lambda: reports.ticket_distribution(feats),
        "engagement_points": lambda: reports.engagement_points(feats),
        "signups_vs_churns": lambda: reports.signups_vs_churns(feats),
        "executive_summary": lambda: reports.executive_summary(feats, raw["subscriptions"]),
    })
    return union_all([first, analyses])


def dashboard_data_build(tables: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Everything the dashboard page shows, computed from the enriched customer table and stored."""
    feats = store.write(features.customer_features(tables["customers"], tables["plans"], tables["support_tickets"],
                                                   tables["usage_metrics"]), "customer_features")
    results: dict[str, Callable[[], DataFrame]] = {
        "kpi_summary": lambda: reports.kpi_summary(feats),
        "tier_stats": lambda: reports.tier_stats(feats),
        "country_summary": lambda: reports.country_summary(feats),
        "tenure_distribution": lambda: reports.tenure_distribution(feats),
        "ticket_distribution": lambda: reports.ticket_distribution(feats),
        "ticket_density": lambda: reports.ticket_density(feats),
        "engagement_points": lambda: reports.engagement_points(feats),
        "signups_vs_churns": lambda: reports.signups_vs_churns(feats),
    }
    for tier in reports.TIER_SLICES:
        results[f"tier_slice_{tier}"] = (lambda t=tier: reports.tier_slice(feats, t))
    return _store_all(store, results)
