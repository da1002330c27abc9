"""The enriched customer table that the churn study and the dashboard read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.common import bounded_broadcast
from churnscope.operators.stats import latest_per_key

AS_OF = dt.date(2024, 3, 1)
USAGE_MEASURES = ["login_count", "feature_usage", "session_mins"]


def latest_usage(usage: DataFrame) -> DataFrame:
    """Each account's latest usage, taking every measure from its newest row where it is set.

    Rows are ordered by month, then metric_id (so of two reports for one
    month the larger id wins). One row per non-NULL customer_id, whether or
    not the account exists; a measure NULL on all rows stays NULL.
    """
    rows = usage.filter(F.col("customer_id").isNotNull())
    return latest_per_key(rows, "customer_id", ["month", "metric_id"], USAGE_MEASURES, also=[F.max("month").alias("latest_month")])


def ticket_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per non-NULL customer_id."""
    return (tickets.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count")))


def customer_features(customers: DataFrame, plans: DataFrame, tickets: DataFrame, usage: DataFrame,
                      as_of: dt.date = AS_OF) -> DataFrame:
    """One enriched row per customer.

    Adds the churn flag, days to churn, tenure (to churn, or to ``as_of``
    while active; ``as_of`` filters nothing), the plan's tier and price,
    the ticket count and the latest usage measures (0 when there are none).
    The three per-customer inputs are aggregated before they are joined,
    so every join is one-to-one on customer_id and no customer multiplies.
    """
    churned = F.col("churn_date").isNotNull()
    days_to_churn = F.datediff("churn_date", "signup_date")
    tenure = F.when(churned, days_to_churn).otherwise(F.datediff(F.lit(as_of), F.col("signup_date")))
    plan_cols = bounded_broadcast(plans.select("plan_id", "tier", "monthly_price"))
    usage_latest = latest_usage(usage).drop("latest_month")
    out = (customers
           .join(plan_cols, "plan_id", "left")
           .join(ticket_counts(tickets), "customer_id", "left")
           .join(usage_latest, "customer_id", "left"))
    return out.select(
        "customer_id", "name", "email", "plan_id", "signup_date", "churn_date", "country", "ltv",
        days_to_churn.cast("int").alias("days_to_churn"),
        churned.alias("churned"),
        tenure.cast("int").alias("tenure_days"),
        "tier", "monthly_price",
        F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"),
        F.coalesce("login_count", F.lit(0)).cast("int").alias("login_count"),
        F.coalesce("feature_usage", F.lit(0)).cast("int").alias("feature_usage"),
        F.coalesce("session_mins", F.lit(0)).cast("decimal(10,2)").alias("session_mins"))
