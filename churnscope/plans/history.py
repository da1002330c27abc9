"""What was known about every account at past month ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.common import bounded_broadcast
from churnscope.plans.features import AS_OF, USAGE_MEASURES

KEY = ["customer_id", "month_end"]


def _month_ends(first: Column, last: Column) -> Column:
    """The last days of the months from ``first``'s to ``last``'s; NULL if there are none."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(F.trunc(first, "month") <= F.trunc(last, "month"), F.transform(months, F.last_day))


def account_months(customers: DataFrame, until: dt.date) -> DataFrame:
    """One row per customer and month end, up to ``until``, at which it had signed up and not churned."""
    last = F.least(F.lit(until), F.coalesce(F.date_sub("churn_date", 1), F.lit(until)))
    active = F.col("churn_date").isNull() | (F.col("churn_date") > F.col("month_end"))
    return (customers.select("customer_id", "signup_date", "churn_date", F.explode(_month_ends(F.col("signup_date"), last)).alias("month_end"))
            .filter(active & (F.col("month_end") <= F.lit(until))))


def _revenue_changes(subscriptions: DataFrame) -> DataFrame:
    """What subscriptions add to recurring revenue at the first month end that they cover, and take away at the first after."""
    covering = subscriptions.filter(F.col("end_date").isNull() | (F.last_day("end_date") > F.last_day("start_date")))
    steps = F.array(F.struct(F.last_day("start_date").alias("month_end"), F.col("mrr").alias("mrr")),
                    F.struct(F.last_day("end_date").alias("month_end"), (-F.col("mrr")).alias("mrr")))
    return (covering.select("customer_id", F.explode(steps).alias("step")).select("customer_id", "step.month_end", "step.mrr")
            .filter("month_end IS NOT NULL").groupBy(KEY).agg(F.sum("mrr").alias("mrr")))


def _tiers(subscriptions: DataFrame, plans: DataFrame, until: dt.date) -> DataFrame:
    """Tier of the latest subscription that covers each month end.

    Of an account's subscriptions that start and end in the same months only
    the latest can count, so others are left out before months are listed.
    """
    known = subscriptions.join(bounded_broadcast(plans.select("plan_id", "tier")), "plan_id", "left")
    latest = known.groupBy("customer_id", F.last_day("start_date").alias("first"), F.last_day("end_date").alias("gone")).agg(
        F.max(F.struct("start_date", "subscription_id", "tier")).alias("latest"))
    last = F.least(F.lit(until), F.coalesce(F.add_months("gone", -1), F.lit(until)))
    return (latest.select("customer_id", "latest", F.explode(_month_ends(F.col("first"), last)).alias("month_end"))
            .groupBy(KEY).agg(F.max("latest").alias("latest")))


def _recent_tickets(tickets: DataFrame, days: int) -> DataFrame:
    """Tickets of the ``days`` days that end with each month end; a ticket counts at every month end it is recent for."""
    daily = tickets.groupBy("customer_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("tickets"))
    ends = daily.select("customer_id", "day", "tickets", F.explode(_month_ends(F.col("day"), F.date_add("day", days - 1))).alias("month_end"))
    return ends.filter(F.datediff("month_end", "day") < days).groupBy(KEY).agg(F.sum("tickets").alias("tickets_90d"))


def _monthly_usage(usage: DataFrame) -> DataFrame:
    """Per account and month, each measure of the latest row where it is set."""
    order = F.struct("month", "metric_id")
    return usage.groupBy("customer_id", F.last_day("month").alias("month_end")).agg(
        *(F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(m) for m in USAGE_MEASURES))


def account_month_history(customers: DataFrame, plans: DataFrame, subscriptions: DataFrame, tickets: DataFrame, usage: DataFrame,
                          until: dt.date = dt.date(2024, 2, 29), as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Every account at every month end of its life: tier, revenue, tickets and usage as known then, and what came next.

    Only ``churned_90d`` looks ahead: whether the account churned in the
    following ``days``; it is NULL where these end after ``as_of``. That makes
    the rows fit to learn churn from.

    Each table is first reduced to one row per account and month. The rows of
    all tables are then laid on one time line per account, along which
    revenue changes add up and the last value of each usage measure is
    carried on. So no table is joined with the calendar, and an account with
    very many rows takes no more room than its months.
    """
    months = account_months(customers, until).withColumn("alive", F.lit(True))
    parts = [months, _revenue_changes(subscriptions), _tiers(subscriptions, plans, until), _recent_tickets(tickets, days), _monthly_usage(usage)]
    line = parts[0]
    for part in parts[1:]:
        line = line.unionByName(part.filter("customer_id IS NOT NULL"), allowMissingColumns=True)
    values = [c for c in line.columns if c not in KEY]
    merged = line.repartition("customer_id").groupBy(KEY).agg(*(F.max(c).alias(c) for c in values))
    so_far = Window.partitionBy("customer_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumns({"mrr": F.sum("mrr").over(so_far)} | {m: F.last(m, ignorenulls=True).over(so_far) for m in USAGE_MEASURES})
    soon = F.coalesce(F.datediff("churn_date", "month_end") <= days, F.lit(False))
    return carried.filter("alive").select(
        *KEY, F.col("latest.tier").alias("tier"), F.datediff("month_end", "signup_date").alias("tenure_days"),
        F.coalesce("mrr", F.lit(0)).cast("decimal(20,2)").alias("mrr"), F.coalesce("tickets_90d", F.lit(0)).alias("tickets_90d"),
        *(F.coalesce(m, F.lit(0)).cast(usage.schema[m].dataType).alias(m) for m in USAGE_MEASURES),
        F.when(F.date_add("month_end", days) <= F.lit(as_of), soon).alias("churned_90d"))
