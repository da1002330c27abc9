"""Relational revenue and churn reports over customers, plans, subscriptions and tickets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.scalar import exact_mean, month_start, round_ratio
from churnscope.operators.common import attach_scalar, bounded_broadcast, join_null_safe
from churnscope.operators.joins import full_join_null_safe, interval_counts, lookback_counts
from churnscope.operators.ranking import ordered_prefix, value_ranks
from churnscope.operators.windows import lag_growth, rolling_ratio, running_total

MONEY = T.DecimalType(20, 2)


def _customer_plans(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers with their own plan's tier, name and price; unknown plans drop out."""
    return customers.join(bounded_broadcast(plans), "plan_id", "inner")


def tier_health(customers: DataFrame, plans: DataFrame, subscriptions: DataFrame,
                tickets: DataFrame, fanout: bool = False) -> DataFrame:
    """Churn, lifetime value, recurring revenue and ticket load per plan.

    Active subscriptions and tickets are reduced to one row per customer
    before they meet the customers, so each customer counts once and the
    joins never multiply rows. With ``fanout`` the report reproduces the
    figures of joining all four tables first, by weighting: with ``s``
    active subscriptions and ``t`` tickets, a customer's LTV counts
    ``max(s,1) * max(t,1)`` times, each active MRR ``max(t,1)`` times and each
    ticket ``max(s,1)`` times. Ordered by plan price, then plan name.
    """
    active = (subscriptions.filter((F.col("status") == "active") & F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.sum("mrr").alias("mrr_sum"), F.count(F.lit(1)).alias("subs")))
    tix = (tickets.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("tix")))
    per = (_customer_plans(customers, plans)
           .join(active, "customer_id", "left")
           .join(tix, "customer_id", "left")
           .withColumn("tix", F.coalesce("tix", F.lit(0)))
           .withColumn("subs", F.coalesce("subs", F.lit(0))))

    if fanout:
        w_ltv = F.greatest("subs", F.lit(1)) * F.greatest("tix", F.lit(1))
        ltv_sum = F.sum(F.col("ltv") * w_ltv)
        ltv_n = F.sum(F.when(F.col("ltv").isNotNull(), w_ltv))
        mrr_sum = F.sum(F.col("mrr_sum") * F.greatest("tix", F.lit(1)))
        tix_sum = F.sum(F.col("tix") * F.greatest("subs", F.lit(1)))
    else:
        ltv_sum, ltv_n = F.sum("ltv"), F.count("ltv")
        mrr_sum, tix_sum = F.sum("mrr_sum"), F.sum("tix")

    g = per.groupBy("tier", "plan_name").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count("churn_date").alias("churned_customers"),
        ltv_sum.alias("__ltv_sum"), ltv_n.alias("__ltv_n"),
        mrr_sum.alias("__mrr"), tix_sum.alias("total_tickets"),
        F.min("monthly_price").alias("__price"))
    # The mean in cents, rounded once from whole numbers.
    avg_ltv = round_ratio(F.col("__ltv_sum") * 100, "__ltv_n", 0) * F.lit(Decimal("0.01"))
    return (g.select(
        "tier", "plan_name", "total_customers", "churned_customers",
        round_ratio("churned_customers", "total_customers", 1, "half_up", scale=100)
        .cast("decimal(4,1)").alias("churn_rate_pct"),
        avg_ltv.cast("decimal(14,2)").alias("avg_ltv"),
        F.col("__mrr").cast(MONEY).alias("total_mrr"),
        F.col("total_tickets").cast("long").alias("total_tickets"),
        round_ratio("total_tickets", "total_customers", 2, "half_up")
        .cast("decimal(14,2)").alias("tickets_per_customer"),
        "__price")
        .orderBy("__price", "plan_name").drop("__price"))


def ltv_ranking(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Rank customers by lifetime value within their tier and overall.

    Ranks run from the highest LTV with NULL above every value: ``tier_rank``
    has gaps, ``overall_rank`` is dense. The tier mean is rounded half up to
    2 places and ``vs_tier_avg`` subtracts the unrounded mean. The running
    tier total orders ties by customer_id. Ranks come from value counts and
    the running total from range-cut prefix sums, so no task holds a whole
    tier or the whole table.
    """
    c = _customer_plans(customers, plans).select("customer_id", "name", "tier", "ltv")
    order = [F.col("ltv").desc_nulls_first(), F.col("customer_id").asc()]
    running = ordered_prefix(c, ["tier"], order, sums=["ltv"])
    tier_ranks = value_ranks(c, ["tier"], "ltv").select("tier", "ltv", "rank")
    overall = value_ranks(c, [], "ltv").select("ltv", "dense_rank")
    # Tier means from the checkpointed rows, checked and broadcast: a join on the tier key alone
    # would put each tier's customers in one task.
    means = bounded_broadcast(running.groupBy("tier").agg(
        exact_mean(F.sum("ltv"), F.count("ltv")).alias("__mean")))
    out = join_null_safe(running, tier_ranks, ["tier", "ltv"])
    out = join_null_safe(out, overall, ["ltv"])
    out = join_null_safe(out, means, ["tier"])
    return (out.select(
        "customer_id", "name", "tier", "ltv",
        F.col("rank").cast("int").alias("tier_rank"),
        F.col("dense_rank").cast("int").alias("overall_rank"),
        F.round("__mean", 2).cast("decimal(14,2)").alias("avg_tier_ltv"),
        F.round(F.col("ltv") - F.col("__mean"), 2).cast("decimal(14,2)").alias("vs_tier_avg"),
        F.col("_cum_ltv").cast("decimal(22,2)").alias("running_tier_ltv"))
        .orderBy("tier", "tier_rank", "customer_id"))


def pre_downgrade_tickets(customers: DataFrame, plans: DataFrame, subscriptions: DataFrame,
                          tickets: DataFrame, days: int = 90) -> DataFrame:
    """Tickets each customer raised in the ``days`` before its first downgrade.

    The window is ``[midnight days before, midnight of the downgrade day)``.
    The mean over all downgraders (zeros and unknown customers included) is
    taken before the joins to customers and plans, and attached as a scalar.
    """
    downgraders = (subscriptions
                   .filter((F.col("status") == "downgraded") & F.col("customer_id").isNotNull())
                   .groupBy("customer_id").agg(F.min("start_date").alias("downgrade_date")))
    per = lookback_counts(downgraders, tickets.filter(F.col("customer_id").isNotNull()), "customer_id",
                          "downgrade_date", "created_at", days, "tickets_before_downgrade")
    mean = per.agg(round_ratio(F.sum("tickets_before_downgrade"), F.count(F.lit(1)), 2, "half_up")
                   .cast("decimal(12,2)").alias("avg_for_all_downgraders"))
    rows = (per.join(_customer_plans(customers, plans), "customer_id", "inner")
            .select("customer_id", "name", "tier", "downgrade_date", "tickets_before_downgrade", "ltv",
                    F.when(F.col("churn_date").isNotNull(), "Churned").otherwise("Retained")
                    .alias("final_status")))
    return (attach_scalar(rows, mean)
            .orderBy(F.col("tickets_before_downgrade").desc(), "customer_id"))


def _monthly_counts(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    signups = (customers.groupBy(month_start("signup_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("new_customers")))
    churns = (customers.filter(F.col("churn_date").isNotNull())
              .groupBy(month_start("churn_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("churned")))
    mrr = (subscriptions.filter(F.col("status") == "active")
           .groupBy(month_start("start_date").alias("month"))
           .agg(F.sum("mrr").alias("new_mrr")))
    return (signups.join(churns, "month", "full").join(mrr, "month", "full")
            .filter(F.col("month").isNotNull())
            .select("month",
                    F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
                    F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
                    F.coalesce("new_mrr", F.lit(0)).cast(MONEY).alias("new_mrr")))


def _trend_columns(months: DataFrame) -> DataFrame:
    # One row per month: these windows sort a few hundred rows at most.
    prev, growth = lag_growth("new_customers", "month")
    return months.select(
        "month", "new_customers", "churned", "new_mrr",
        running_total("new_customers", "month").cast("long").alias("cumulative_customers"),
        prev.cast("long").alias("prev_month_signups"),
        growth.cast(MONEY).alias("mom_growth_pct"),
        rolling_ratio("churned", "new_customers", "month", rows=3).cast(MONEY).alias("rolling_3m_churn_pct"),
    ).orderBy("month")


def monthly_trend(customers: DataFrame, subscriptions: DataFrame, dense: bool = False) -> DataFrame:
    """Monthly signups, churns and new MRR with growth and a rolling churn rate.

    Without ``dense`` only months with activity appear, so "previous" and
    "three months" count rows of that sparse series. With ``dense`` the
    calendar between the first and last such month is filled with zeros
    first. Cumulative signups never subtract churn; the rolling churn rate
    divides churns by signups in the frame, so it can exceed 100.
    """
    months = _monthly_counts(customers, subscriptions)
    if dense:
        span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
        calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        months = (calendar.join(months, "month", "left")
                  .select("month",
                          F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
                          F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
                          F.coalesce("new_mrr", F.lit(0)).cast(MONEY).alias("new_mrr")))
    return _trend_columns(months)


def revenue_gap_by_account(customers: DataFrame, plans: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts whose revenue from active subscriptions differs from their plan's list price, and by how much.

    The two headline revenue figures differ by the sum of these gaps. An
    account may cause one by a discount, by several active subscriptions, by
    having churned or by being unknown to ``customers``. Subscriptions
    without customer_id count as one account with a NULL id. They are added
    up per account before the join.
    """
    active = F.col("status") == "active"
    billed = subscriptions.groupBy("customer_id").agg(F.count_if(active).alias("active_subscriptions"), F.sum(F.when(active, F.col("mrr"))).alias("billed"))
    listed = customers.join(bounded_broadcast(plans.select("plan_id", "monthly_price")), "plan_id", "left").select(
        "customer_id", F.lit(True).alias("known"), F.col("churn_date").isNotNull().alias("churned"), F.when(F.col("churn_date").isNull(), F.col("monthly_price")).alias("listed"))
    money = {new: F.coalesce(old, F.lit(0)).cast(MONEY) for new, old in (("billed_mrr", "billed"), ("list_mrr", "listed"))}
    return (full_join_null_safe(listed, billed, ["customer_id"]).withColumns(money).withColumn("gap", (F.col("billed_mrr") - F.col("list_mrr")).cast(MONEY))
            .filter("gap <> 0").select("customer_id", F.coalesce("known", F.lit(False)).alias("in_customers"), "churned",
                                       F.coalesce("active_subscriptions", F.lit(0)).alias("active_subscriptions"), "billed_mrr", "list_mrr", "gap"))


def plan_change_tickets(subscriptions: DataFrame, tickets: DataFrame, days: int = 90) -> DataFrame:
    """Every downgrade and upgrade with the tickets that its customer raised in the ``days`` days before.

    A ticket counts for each change that it precedes closely enough, also
    when a customer changes plans several times.
    """
    changes = subscriptions.filter(F.col("customer_id").isNotNull() & F.col("status").isin("downgraded", "upgraded")).select(
        "subscription_id", "customer_id", "status", F.col("start_date").alias("change_date"))
    return interval_counts(changes, tickets, "customer_id", "change_date", "created_at", days, "tickets").select(*changes.columns, "tickets")
