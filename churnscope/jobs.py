"""Entry points: one function per report, taking a session and a folder of tables.

Each job reads the tables it needs from ``folder`` (one Parquet table per
name, see ``churnscope.sources.tables``) with their declared schemas, and
returns the report as a DataFrame. Jobs that store results write them
through ``churnscope.sources.store`` under the session's shared folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnscope.plans import (accounts, backtest, collections, corrections, data_quality, engagement, history, loading, merging, operations, reports,
                              revenue, studies)
from churnscope.plans import features as feat
from churnscope.plans import propensity
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore, output_root
from churnscope.sources.tables import load, load_many, table_path
from churnscope.streaming import reports as stream_reports


def _features(spark: SparkSession, folder: str) -> DataFrame:
    t = load_many(spark, folder, ["customers", "plans", "support_tickets", "usage_metrics"])
    return feat.customer_features(t["customers"], t["plans"], t["support_tickets"], t["usage_metrics"])


def tier_health(spark: SparkSession, folder: str) -> DataFrame:
    """Churn, lifetime value, recurring revenue and ticket load per plan."""
    t = load_many(spark, folder, ["customers", "plans", "subscriptions", "support_tickets"])
    return revenue.tier_health(t["customers"], t["plans"], t["subscriptions"], t["support_tickets"])


def tier_health_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Tier health with the figures of joining all four tables first, for comparison."""
    t = load_many(spark, folder, ["customers", "plans", "subscriptions", "support_tickets"])
    return revenue.tier_health(t["customers"], t["plans"], t["subscriptions"], t["support_tickets"],
                               fanout=True)


def ltv_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by lifetime value within their tier and overall."""
    return revenue.ltv_ranking(load(spark, folder, "customers"), load(spark, folder, "plans"))


def pre_downgrade_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets each customer raised in the ``days`` before its first downgrade."""
    t = load_many(spark, folder, ["customers", "plans", "subscriptions", "support_tickets"])
    return revenue.pre_downgrade_tickets(t["customers"], t["plans"], t["subscriptions"], t["support_tickets"])


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly signups, churns and new MRR with growth and a rolling churn rate."""
    return revenue.monthly_trend(load(spark, folder, "customers"), load(spark, folder, "subscriptions"))


def monthly_trend_dense(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly trend over a complete calendar of months."""
    return revenue.monthly_trend(load(spark, folder, "customers"), load(spark, folder, "subscriptions"),
                                 dense=True)


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """One enriched row per customer (not stored; see ``customer_features_stored``)."""
    return _features(spark, folder)


def latest_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's latest usage, taking every measure from its newest row where it is set."""
    return feat.latest_usage(load(spark, folder, "usage_metrics"))


# ---- accounts -------------------------------------------------------------

def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of likely duplicate accounts and which one to keep."""
    return accounts.duplicate_accounts(load(spark, folder, "customers"))


def accounts_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, churned accounts and the signup span of every mail domain."""
    return accounts.accounts_per_domain(load(spark, folder, "customers"))


def duplicate_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts linked by duplicate pairs, merged transitively."""
    return accounts.duplicate_account_clusters(load(spark, folder, "customers"))


def customer_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose relational row and document copy disagree or exist on one side only."""
    t = load_many(spark, folder, ["customers", "plans", "customer_docs"])
    return accounts.customer_store_reconciliation(t["customers"], t["plans"], t["customer_docs"])


# ---- engagement -----------------------------------------------------------

def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Session volume, length, page views and distinct customers per tier as stored."""
    return engagement.session_stats(load(spark, folder, "sessions"))


def feature_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, minutes, page views and customers per feature used, as stored."""
    return engagement.feature_session_stats(load(spark, folder, "sessions"))


def feature_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Recent users and events per feature, nested under each tier."""
    return engagement.feature_engagement(load(spark, folder, "product_events"))


def approx_feature_users(spark: SparkSession, folder: str) -> DataFrame:
    """Recent distinct users per tier and feature by HyperLogLog++, with exact event counts."""
    return engagement.approx_feature_users(load(spark, folder, "product_events"))


def onboarding_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users having each onboarding step per tier, retained beside churned."""
    return engagement.onboarding_funnel(load(spark, folder, "product_events"))


def funnel_step_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered onboarding funnel per tier, with conversion from the previous step."""
    t = load_many(spark, folder, ["product_events", "customers", "plans"])
    return engagement.funnel_step_conversion(t["product_events"], t["customers"], t["plans"])


def onboarding_depth_vs_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn within ``days`` of signup by the number of distinct onboarding steps completed."""
    return engagement.onboarding_depth_vs_churn(load(spark, folder, "product_events"),
                                                load(spark, folder, "customers"))


def upsell_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Engaged, not churned accounts of ``tier`` by fixed mean-session thresholds in minutes."""
    return engagement.upsell_fixed(load(spark, folder, "sessions"), load(spark, folder, "customer_docs"))


def upsell_relative(spark: SparkSession, folder: str) -> DataFrame:
    """Engaged accounts of ``tier`` against the mean session length of all sessions."""
    return engagement.upsell_relative(load(spark, folder, "sessions"), load(spark, folder, "customer_docs"))


def customer_session_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each account document with its sessions nested, sorted by start then id; empty when none."""
    return engagement.customer_session_documents(load(spark, folder, "customer_docs"),
                                                 load(spark, folder, "sessions"))


def top_customers_by_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` customers with most sessions (ties by id), with their total minutes."""
    return engagement.top_customers_by_sessions(load(spark, folder, "sessions"))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts with a usage event on each calendar day, per tier on the event."""
    return engagement.daily_active_users(load(spark, folder, "product_events"))


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions of each account: events more than ``gap_minutes`` apart start a new one."""
    return engagement.event_sessions(load(spark, folder, "product_events"))


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Events, late events (arriving over ``late_hours`` after they happened) and the worst delay per day."""
    return engagement.late_event_audit(load(spark, folder, "product_events"))


def approx_session_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail session durations per feature; rank error at most n / ``accuracy``."""
    return engagement.approx_session_percentiles(load(spark, folder, "sessions"))


# ---- data quality ---------------------------------------------------------

def _all_tables(spark: SparkSession, folder: str, names=None):
    return load_many(spark, folder, names or list(schemas.TABLES))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and missing values of every column of every table given."""
    return data_quality.null_profile(_all_tables(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Extra rows per key column (each table's first column, and customer emails) and per whole row."""
    return data_quality.duplicate_count(_all_tables(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row, for the keys and customer emails."""
    return data_quality.unique_violations(_all_tables(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the NOT NULL rules of the relational schema."""
    return data_quality.not_null_violations(_all_tables(spark, folder, schemas.RELATIONAL))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Tier, status and severity values outside their allowed lists."""
    return data_quality.domain_violations(_all_tables(spark, folder, ["plans", "subscriptions", "support_tickets"]))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose customer or plan reference matches no parent row."""
    return data_quality.orphan_rows(_all_tables(spark, folder, schemas.RELATIONAL))


def date_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ending before they start, in the four tables that carry a start and an end."""
    return data_quality.date_order_violations(
        _all_tables(spark, folder, ["customers", "subscriptions", "support_tickets", "sessions"]))


def type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared type of every relational column and the values that do not fit it."""
    return data_quality.type_check(_all_tables(spark, folder, schemas.RELATIONAL))


def ltv_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose LTV lies strictly outside the interquartile fences; nothing is removed."""
    return data_quality.ltv_outliers(load(spark, folder, "customers"))


# ---- reports over the enriched customer table ------------------------------

def churn_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, churned customers and the unrounded churn rate per tier, in business order."""
    return reports.churn_by_tier(_features(spark, folder))


def ltv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """LTV count, mean, deviation, min, quartiles and max by tier and churn status."""
    return reports.ltv_summary(_features(spark, folder))


def ltv_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of LTV per tier."""
    return reports.ltv_distribution(_features(spark, folder))


def tenure_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of tenure by tier and churn status."""
    return reports.tenure_distribution(_features(spark, folder))


def ltv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, linearly interpolated LTV quantiles per tier."""
    return reports.ltv_quantiles(_features(spark, folder))


def approx_ltv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """LTV quantiles per tier from Spark's quantile sketch; rank error at most n / ``accuracy``."""
    return reports.approx_ltv_quantiles(_features(spark, folder))


def tenure_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tenure of churned and retained customers for each of the four tiers."""
    return reports.tenure_by_status(_features(spark, folder))


def ticket_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per ticket count, with their share of their churn group."""
    return reports.ticket_distribution(_features(spark, folder))


def ticket_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density curve of ticket counts for churned and retained customers."""
    return reports.ticket_density(_features(spark, folder))


def engagement_points(spark: SparkSession, folder: str) -> DataFrame:
    """One chart point per customer: logins against feature use, sized by LTV."""
    return reports.engagement_points(_features(spark, folder))


def signups_vs_churns(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly signup and churn counts, for months with either."""
    return reports.signups_vs_churns(load(spark, folder, "customers"))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the churn study, with MRR from active subscriptions."""
    return reports.executive_summary(_features(spark, folder), load(spark, folder, "subscriptions"))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline cards; MRR at list price of retained and of churned customers."""
    return reports.kpi_summary(_features(spark, folder))


def tier_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Churn, mean LTV by status and list-price MRR for the four tiers, as charted."""
    return reports.tier_stats(_features(spark, folder))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and LTV per stored country value, with the ISO-3 code (NULL when unknown)."""
    return reports.country_summary(load(spark, folder, "customers"))


def tier_slice(spark: SparkSession, folder: str, tier: str = "pro") -> DataFrame:
    """The customers of one tier (or every customer for 'all'), with the slice size on each row."""
    return reports.tier_slice(_features(spark, folder), tier)


def tenure_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's two-sided t-test of tenure, churned against retained."""
    return reports.tenure_ttest(_features(spark, folder))


def ticket_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's two-sided t-test of ticket counts, churned against retained."""
    return reports.ticket_ttest(_features(spark, folder))


def low_login_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Active accounts of ``tier`` with fewer than ``max_logins`` logins in their latest month."""
    return reports.low_login_accounts(_features(spark, folder))


def upgrade_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Active ``tier`` accounts logging in at least as much as the mean active ``target`` account."""
    return reports.upgrade_candidates(_features(spark, folder))


def tenure_survival_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier survival by tenure per tier, churn being the event and the rest censored."""
    return reports.tenure_survival_by_tier(_features(spark, folder))


# ---- operations -------------------------------------------------------------

def ticket_resolution_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket volume, open tickets and resolution hours per category and severity as stored."""
    return operations.ticket_resolution_stats(load(spark, folder, "support_tickets"))


def support_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets resolved later than the target for their severity, per month and category."""
    return operations.support_sla_breaches(load(spark, folder, "support_tickets"))


def ticket_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each ticket category per tier and churn status; categories trimmed and lower-cased."""
    t = load_many(spark, folder, ["support_tickets", "customers", "plans"])
    return operations.ticket_category_mix(t["support_tickets"], t["customers"], t["plans"])


def monthly_usage_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly logins, feature use and minutes per tier, from usage rows of known customers."""
    t = load_many(spark, folder, ["usage_metrics", "customers", "plans"])
    return operations.monthly_usage_by_tier(t["usage_metrics"], t["customers"], t["plans"])


def mrr_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring revenue on each month's last day, and its change from the month before."""
    return operations.mrr_month_over_month(load(spark, folder, "subscriptions"))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each signup-month cohort still a customer at the end of each later month."""
    return operations.signup_cohort_retention(load(spark, folder, "customers"))


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Downgrades and upgrades by the tier moved from and the tier moved to."""
    return operations.plan_transitions(load(spark, folder, "subscriptions"), load(spark, folder, "plans"))


def ticket_sequence_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive keys 1, 2, ... for tickets in creation order (then ticket id)."""
    return operations.ticket_sequence_ids(load(spark, folder, "support_tickets"))


# ---- jobs that store their results ----------------------------------------

def _store(spark: SparkSession, job: str, run_id: str | None) -> ResultStore:
    return ResultStore.for_job(spark, job, run_id)


def customer_features_stored(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The enriched customer table, stored for the downstream reports and read back."""
    return _store(spark, "customer_features", run_id).write(_features(spark, folder), "customer_features")


def load_relational_tables(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Validate the five relational tables, store clean and quarantined rows, and count them."""
    return loading.load_relational_tables(load_many(spark, folder, schemas.RELATIONAL),
                                          _store(spark, "relational_tables", run_id))


def load_document_collections(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Store each document collection once per id and count the copies dropped."""
    return loading.load_document_collections(load_many(spark, folder, schemas.DOCUMENTS),
                                             _store(spark, "document_collections", run_id))


def customer_snapshot_csv(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write the snapshot as a headered CSV folder and read it back with the declared schema."""
    return loading.customer_snapshot_csv(spark, _features(spark, folder), _store(spark, "customer_snapshot", run_id))


def sql_churn_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Load and validate the relational tables, then store the five relational reports on the clean tables."""
    return studies.sql_churn_report(load_many(spark, folder, schemas.RELATIONAL),
                                    _store(spark, "sql_churn_report", run_id))


def document_engagement_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Load the document collections, then store the five engagement reports computed on them."""
    return studies.document_engagement_report(load_many(spark, folder, schemas.DOCUMENTS),
                                              _store(spark, "document_engagement_report", run_id))


def churn_wrangling_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Quality findings on the raw tables, the enriched customer table, and the churn-study results."""
    return studies.churn_wrangling_report(load_many(spark, folder, schemas.RELATIONAL),
                                          _store(spark, "churn_wrangling_report", run_id))


def dashboard_data_build(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Everything the dashboard page shows, computed from the enriched customer table and stored."""
    return studies.dashboard_data_build(load_many(spark, folder, schemas.RELATIONAL),
                                        _store(spark, "dashboard_data_build", run_id))


# ---- streaming --------------------------------------------------------------

def _stream_state(spark: SparkSession, job: str, source: str) -> str:
    """State folder of a stream: the same for each call on one source, so that a call goes on where the last one ended."""
    return f"{output_root(spark)}/{job}/source-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def streaming_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Session statistics per tier, updated batch by batch as session files arrive."""
    source = table_path(folder, "sessions")
    return stream_reports.streaming_session_stats(spark, source, _stream_state(spark, "streaming_session_stats", source))


def streaming_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active users per tier from the event stream; late events update their own day."""
    source = table_path(folder, "product_events")
    return stream_reports.streaming_daily_active_users(spark, source, _stream_state(spark, "streaming_daily_active_users", source))


def streaming_feature_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly usage events and distinct users per feature in event-time windows."""
    source = table_path(folder, "product_events")
    return stream_reports.streaming_feature_counts_hourly(spark, source, _stream_state(spark, "streaming_feature_counts_hourly", source))


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every active account to churn in the next 90 days."""
    return propensity.churn_propensity_model(load_many(spark, folder, propensity.TABLES))


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MRR movements per tier: new, expansion, contraction and churned revenue."""
    t = load_many(spark, folder, ["subscriptions", "customers", "plans"])
    return operations.mrr_movements(t["subscriptions"], t["customers"], t["plans"])


def ticket_load_before_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per account in the ``days`` before churn, against the ``days`` before ``as_of`` for retained accounts."""
    t = load_many(spark, folder, ["customers", "plans", "support_tickets"])
    return operations.ticket_load_before_churn(t["customers"], t["plans"], t["support_tickets"])


def customer_session_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each account document with its sessions in pages of at most ``page_size``, sorted by start then id."""
    return engagement.customer_session_pages(load(spark, folder, "customer_docs"), load(spark, folder, "sessions"))


def streaming_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions over an event stream, equal to the batch sessions of all events so far."""
    source = table_path(folder, "product_events")
    return stream_reports.streaming_event_sessions(spark, source, _stream_state(spark, "streaming_event_sessions", source))


def feature_adoption_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Share of active accounts using each feature, by months since signup."""
    return engagement.feature_adoption_by_tenure(load(spark, folder, "sessions"), load(spark, folder, "customers"))


def revenue_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross recurring-revenue retention of each signup-month cohort."""
    return operations.revenue_retention_by_cohort(load(spark, folder, "subscriptions"), load(spark, folder, "customers"))


def account_month_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every account at every month end: tier, revenue, tickets and usage as known then, and whether it churned soon after."""
    t = load_many(spark, folder, schemas.RELATIONAL)
    return history.account_month_history(t["customers"], t["plans"], t["subscriptions"], t["support_tickets"], t["usage_metrics"])


def merge_duplicate_accounts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Merge accounts that were registered again into one, store all tables so, and count what moved."""
    return merging.merge_duplicate_accounts(load_many(spark, folder, ["customers", *merging.OWNED]), _store(spark, "merge_duplicate_accounts", run_id))


def monthly_usage_rollup(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Build the monthly usage table from raw sessions and usage events, and store it."""
    return collections.monthly_usage_rollup(load(spark, folder, "sessions"), load(spark, folder, "product_events"), _store(spark, "monthly_usage_rollup", run_id))


def customer_activity_store(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Store sessions and events by customer, and summarise each customer's activity from the stored tables."""
    return collections.customer_activity_store(load(spark, folder, "sessions"), load(spark, folder, "product_events"), _store(spark, "customer_activity_store", run_id))


def revenue_gap_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that make recurring revenue from subscriptions differ from that at list prices."""
    t = load_many(spark, folder, ["customers", "plans", "subscriptions"])
    return revenue.revenue_gap_by_account(t["customers"], t["plans"], t["subscriptions"])


def plan_change_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets raised in the 90 days before every downgrade and upgrade."""
    return revenue.plan_change_tickets(load(spark, folder, "subscriptions"), load(spark, folder, "support_tickets"))


def stalled_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that took no step within 48 hours of verifying their email."""
    return engagement.stalled_onboarding(load(spark, folder, "product_events"))


def rolling_active_users(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users per tier, from stored daily summaries."""
    sketches = engagement.daily_user_sketches(load(spark, folder, "product_events"))
    return engagement.rolling_active_users(_store(spark, "rolling_active_users", run_id).write(sketches, "daily_users"))


def churn_model_backtest(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Score accounts at past month ends with churn models that know only what was known then, and store how well they did."""
    return backtest.churn_model_backtest(account_month_history(spark, folder), _store(spark, "churn_model_backtest", run_id))


def correct_activity_tiers(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Store sessions and events with the tier held at that moment, and count logged against held tiers."""
    return corrections.correct_activity_tiers(load_many(spark, folder, ["sessions", "product_events", "subscriptions", "plans"]),
                                              _store(spark, "correct_activity_tiers", run_id))


def sync_account_documents(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Bring the account documents in line with the accounts, store them, and list what changed."""
    t = load_many(spark, folder, ["customers", "plans", "customer_docs"])
    return corrections.sync_account_documents(t["customers"], t["plans"], t["customer_docs"], _store(spark, "sync_account_documents", run_id))


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring revenue that each tier can expect to lose to churn in the coming months."""
    return reports.revenue_at_risk(load(spark, folder, "customers"), load(spark, folder, "plans"))
