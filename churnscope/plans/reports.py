"""Churn-study and dashboard reports over the enriched customer table.

Every function takes the output of ``features.customer_features`` (and a
few also the raw tables) and returns one small report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.scalar import clamp_scaled, exact_mean, map_values, order_position, round_ratio
from churnscope.operators.common import attach_scalar, bounded_broadcast, complete_categories
from churnscope.operators.stats import (box_stats, describe_by, exact_quantiles, kernel_density, pivot_table,
                                        value_frequencies, welch_ttest)
from churnscope.plans.features import AS_OF
from churnscope.sources.schemas import COUNTRY_ISO3, TIERS

TIER_SLICES = ["all"] + TIERS


def _known_tier(features: DataFrame) -> DataFrame:
    return features.filter(F.col("tier").isNotNull())


def churn_by_tier(features: DataFrame) -> DataFrame:
    """Customers, churned customers and the unrounded churn rate per tier, in business order."""
    g = _known_tier(features).groupBy("tier").agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(F.col("churned"), F.lit(1))).alias("churned"))
    return (g.withColumn("churn_rate", F.col("churned") * 100.0 / F.col("total"))
            .orderBy(order_position("tier", TIERS), "tier"))


def ltv_summary(features: DataFrame) -> DataFrame:
    """LTV count, mean, deviation, min, quartiles and max by tier and churn status."""
    d = describe_by(_known_tier(features), ["tier", "churned"], "ltv", digits=2)
    return d.orderBy(order_position("tier", TIERS), "tier", "churned")


def ltv_distribution(features: DataFrame) -> DataFrame:
    """Box-plot statistics of LTV per tier."""
    return box_stats(_known_tier(features), ["tier"], "ltv")


def tenure_distribution(features: DataFrame) -> DataFrame:
    """Box-plot statistics of tenure by tier and churn status."""
    return box_stats(_known_tier(features), ["tier", "churned"], "tenure_days")


def ltv_quantiles(features: DataFrame, probs=(0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Exact, linearly interpolated LTV quantiles per tier."""
    qs = exact_quantiles(_known_tier(features), ["tier"], "ltv", list(probs))
    return qs.select("tier", "prob", F.col("value").cast("double").alias("value"))


def approx_ltv_quantiles(features: DataFrame, probs=(0.01, 0.1, 0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """LTV quantiles per tier from Spark's quantile sketch; rank error at most n / ``accuracy``."""
    f = _known_tier(features).filter(F.col("ltv").isNotNull())
    g = f.groupBy("tier").agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx("ltv", list(probs), accuracy).alias("__q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("__q").alias("value"))
    return (g.select("tier", "n", F.explode(pairs).alias("z"))
            .select("tier", F.col("z.prob").alias("prob"), "n", F.col("z.value").cast("double").alias("value")))


def tenure_by_status(features: DataFrame) -> DataFrame:
    """Mean tenure of churned and retained customers for each of the four tiers."""
    g = pivot_table(features, ["tier"], "churned", [True, False], "tenure_days",
                    names=["churned_avg_tenure", "retained_avg_tenure"])
    return complete_categories(g, "tier", TIERS)


def ticket_distribution(features: DataFrame) -> DataFrame:
    """Customers per ticket count, with their share of their churn group."""
    return value_frequencies(features, ["churned"], "ticket_count").select(
        "churned", "ticket_count", "customers", "share")


def ticket_density(features: DataFrame, points: int = 50) -> DataFrame:
    """Kernel density curve of ticket counts for churned and retained customers."""
    return kernel_density(features, ["churned"], "ticket_count", points)


def engagement_points(features: DataFrame) -> DataFrame:
    """One chart point per customer: logins against feature use, sized by LTV."""
    return features.select(
        "customer_id", "name", "tier",
        F.when(F.col("churned"), "Churned").otherwise("Retained").alias("status"),
        "login_count", "feature_usage", "ltv", clamp_scaled("ltv").alias("weight"))


def signups_vs_churns(customers: DataFrame) -> DataFrame:
    """Monthly signup and churn counts, for months with either."""
    events = customers.select(F.explode(F.array(
        F.struct(F.trunc("signup_date", "month").alias("month"), F.lit(1).alias("s"), F.lit(0).alias("c")),
        F.struct(F.trunc("churn_date", "month").alias("month"), F.lit(0).alias("s"), F.lit(1).alias("c")))).alias("e"))
    e = events.select("e.*").filter(F.col("month").isNotNull())
    return (e.groupBy("month").agg(F.sum("s").cast("long").alias("signups"),
                                   F.sum("c").cast("long").alias("churns"))
            .orderBy("month"))


def executive_summary(features: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Headline figures of the churn study, with MRR from active subscriptions."""
    f = features.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(F.col("churned"), F.lit(1))).alias("total_churned"),
        exact_mean(F.sum("ltv"), F.count("ltv")).cast("double").alias("avg_ltv"),
        F.avg(F.when(F.col("churned"), F.col("ticket_count"))).alias("avg_tickets_churned"),
        F.avg(F.when(~F.col("churned"), F.col("ticket_count"))).alias("avg_tickets_retained"))
    s = subscriptions.filter(F.col("status") == "active").agg(
        F.sum("mrr").cast("decimal(20,2)").alias("active_mrr"))
    return attach_scalar(f, s).select(
        "total_customers", "total_churned",
        (F.col("total_churned") * 100.0 / F.col("total_customers")).alias("churn_rate_pct"),
        "avg_ltv", "active_mrr", "avg_tickets_churned", "avg_tickets_retained")


def kpi_summary(features: DataFrame) -> DataFrame:
    """The dashboard's headline cards; MRR at list price of retained and of churned customers."""
    g = features.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(F.col("churned"), F.lit(1))).alias("churned"),
        F.sum(F.when(~F.col("churned"), F.col("monthly_price"))).alias("__active"),
        F.sum(F.when(F.col("churned"), F.col("monthly_price"))).alias("__lost"),
        F.sum("ltv").alias("__ltv"),
        F.avg(F.when(F.col("churned"), F.col("tenure_days"))).alias("avg_tenure_churned"),
        F.avg(F.when(~F.col("churned"), F.col("tenure_days"))).alias("avg_tenure_retained"))
    avg_ltv = F.when(F.col("total_customers") > 0,
                     (F.coalesce("__ltv", F.lit(Decimal("0.00"))).cast("decimal(22,2)")
                      / F.col("total_customers").cast("decimal(20,0)")).cast("long"))
    return g.select(
        "total_customers", "churned",
        round_ratio("churned", "total_customers", 1, "half_even", scale=100, as_double=True).alias("churn_rate_pct"),
        F.coalesce("__active", F.lit(0)).cast("decimal(20,2)").alias("active_mrr"),
        avg_ltv.alias("avg_ltv"),
        F.coalesce("__lost", F.lit(0)).cast("decimal(20,2)").alias("lost_mrr"),
        "avg_tenure_churned", "avg_tenure_retained")


def tier_stats(features: DataFrame) -> DataFrame:
    """Churn, mean LTV by status and list-price MRR for the four tiers, as charted."""
    def whole_mean(cond):
        m = exact_mean(F.sum(F.when(cond, F.col("ltv"))), F.count(F.when(cond, F.col("ltv"))))
        return F.coalesce(F.bround(m, 0).cast("double"), F.lit(0.0))

    g = features.groupBy("tier").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("churned"), F.lit(1))).alias("churned"),
        whole_mean(~F.col("churned")).alias("avg_ltv_ret"),
        whole_mean(F.col("churned")).alias("avg_ltv_ch"),
        F.coalesce(F.sum("monthly_price"), F.lit(0)).cast("decimal(20,2)").alias("mrr"))
    full = complete_categories(g, "tier", TIERS)
    return full.select(
        "tier", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        F.coalesce(round_ratio("churned", "total", 1, "half_even", scale=100, as_double=True),
                   F.lit(0.0)).alias("churn_pct"),
        F.coalesce("avg_ltv_ret", F.lit(0.0)).alias("avg_ltv_ret"),
        F.coalesce("avg_ltv_ch", F.lit(0.0)).alias("avg_ltv_ch"),
        F.coalesce("mrr", F.lit(0)).cast("decimal(20,2)").alias("mrr"))


def country_summary(customers: DataFrame, iso3: dict[str, str] = COUNTRY_ISO3) -> DataFrame:
    """Customers and LTV per stored country value, with the ISO-3 code (NULL when unknown)."""
    g = customers.filter(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("ltv"), F.lit(Decimal("0.00"))).cast("decimal(22,2)").alias("total_ltv"))
    avg = F.bround(F.col("total_ltv") / F.col("customers").cast("decimal(20,0)"), 0).cast("long")
    return g.select("country", map_values("country", iso3).alias("iso3"), "customers", "total_ltv",
                    avg.alias("avg_ltv"))


def tier_slice(features: DataFrame, tier: str = "pro") -> DataFrame:
    """The customers of one tier (or every customer for 'all'), with the slice size on each row."""
    rows = features if tier == "all" else features.filter(F.col("tier") == tier)
    rows = rows.select("customer_id", "name", "tier", "churned", "ltv")
    size = rows.agg(F.count(F.lit(1)).alias("slice_size"))
    return attach_scalar(rows, size)


def tenure_ttest(features: DataFrame) -> DataFrame:
    """Welch's two-sided t-test of tenure, churned against retained."""
    return welch_ttest(features, "tenure_days", F.col("churned"))


def ticket_ttest(features: DataFrame) -> DataFrame:
    """Welch's two-sided t-test of ticket counts, churned against retained."""
    return welch_ttest(features, "ticket_count", F.col("churned"))


def low_login_accounts(features: DataFrame, tier: str = "pro", max_logins: int = 10) -> DataFrame:
    """Active accounts of ``tier`` with fewer than ``max_logins`` logins in their latest month."""
    return (features.filter(~F.col("churned") & (F.col("tier") == tier) & (F.col("login_count") < max_logins))
            .select("customer_id", "name", "login_count", "ltv")
            .orderBy("login_count", "customer_id"))


def upgrade_candidates(features: DataFrame, tier: str = "pro", target: str = "enterprise") -> DataFrame:
    """Active ``tier`` accounts logging in at least as much as the mean active ``target`` account."""
    active = features.filter(~F.col("churned"))
    bar = active.filter(F.col("tier") == target).agg(
        F.sum("login_count").alias("__s"), F.count(F.lit(1)).alias("__n"))
    rows = attach_scalar(active.filter(F.col("tier") == tier), bar)
    meets = (F.col("__n") > 0) & (F.col("login_count").cast("decimal(38,0)") * F.col("__n")
                                  >= F.col("__s").cast("decimal(38,0)"))
    return (rows.filter(meets)
            .select("customer_id", "name", "login_count", "feature_usage", "session_mins", "ltv")
            .orderBy(F.col("login_count").desc(), "customer_id"))


def tenure_survival_by_tier(features: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by tenure per tier, churn being the event and the rest censored.

    Customers are first reduced to counts per (tier, tenure), so the windows
    below sort at most one row per distinct tenure of a tier.
    """
    f = _known_tier(features).filter(F.col("tenure_days") >= 0)
    per = f.groupBy("tier", "tenure_days").agg(
        F.count(F.lit(1)).alias("__n"), F.count(F.when(F.col("churned"), F.lit(1))).alias("churned"))
    w_desc = Window.partitionBy("tier").orderBy(F.col("tenure_days").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per = per.withColumn("at_risk", F.sum("__n").over(w_desc).cast("long"))
    events = per.filter(F.col("churned") > 0)
    w_asc = Window.partitionBy("tier").orderBy("tenure_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    factor = 1.0 - F.col("churned") / F.col("at_risk")
    return events.select("tier", F.col("tenure_days").cast("int").alias("tenure_days"), "at_risk",
                         F.col("churned").cast("long").alias("churned"),
                         F.product(factor).over(w_asc).alias("survival"))


def revenue_at_risk(customers: DataFrame, plans: DataFrame, horizons: Sequence[int] = (30, 90, 180, 365), as_of: dt.date = AS_OF) -> DataFrame:
    """Recurring revenue at list price that each tier can expect to lose to churn within each of ``horizons`` days.

    An account of tenure t stays h days longer with probability
    S(t + h) / S(t), where S is its tier's survival by tenure. Accounts are
    summed per tier and tenure first, so S is looked up once per distinct
    tenure. All horizons are summed in one pass and hence in one order, so no
    rounding makes a longer horizon lose less than a shorter one.
    """
    tenure = F.datediff(F.coalesce("churn_date", F.lit(as_of)), "signup_date")
    known = customers.join(bounded_broadcast(plans.select("plan_id", "tier", "monthly_price")), "plan_id").select(
        "tier", "monthly_price", tenure.alias("tenure_days"), F.col("churn_date").isNotNull().alias("churned"))
    active = _known_tier(known).filter("NOT churned AND tenure_days >= 0").groupBy("tier", "tenure_days").agg(
        F.count("*").alias("accounts"), F.sum("monthly_price").alias("mrr"))
    curve = tenure_survival_by_tier(known).select("tier", F.col("tenure_days").alias("day"), "survival")
    asked = active.withColumn("ahead", F.explode(F.array(*map(F.lit, (0, *horizons))))).withColumn("day", F.col("tenure_days") + F.col("ahead"))
    by_day = Window.partitionBy("tier").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(curve, allowMissingColumns=True).withColumn(
        "survival", F.coalesce(F.last("survival", ignorenulls=True).over(by_day), F.lit(1.0))).filter("ahead IS NOT NULL")
    wide = found.groupBy("tier", "tenure_days", "accounts", "mrr").agg(*(F.max(F.when(F.col("ahead") == h, F.col("survival"))).alias(f"s{h}") for h in (0, *horizons)))
    sums = []
    for h in horizons:
        lost = 1 - F.col(f"s{h}") / F.col("s0")
        sums += [F.sum(F.col("accounts") * lost).alias(f"churns{h}"), F.sum(F.col("mrr").cast("double") * lost).alias(f"mrr{h}")]
    tiers = wide.groupBy("tier").agg(F.sum("accounts").alias("accounts"), F.sum("mrr").cast("decimal(20,2)").alias("current_mrr"), *sums)
    rows = F.explode(F.array(*(F.struct(F.lit(h).alias("horizon_days"), F.col(f"churns{h}").alias("churns"), F.col(f"mrr{h}").alias("mrr")) for h in horizons)))
    return tiers.withColumn("at", rows).select(
        "tier", "at.horizon_days", "accounts", "current_mrr", F.col("at.churns").alias("expected_churns"),
        F.least("at.mrr", F.col("current_mrr").cast("double")).alias("mrr_at_risk"))
