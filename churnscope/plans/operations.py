"""Operational reports on tickets, usage, recurring revenue, cohorts and plan changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.scalar import month_start
from churnscope.operators.common import bounded_broadcast, join_null_safe
from churnscope.operators.joins import lookback_counts
from churnscope.operators.ranking import sequence_ids
from churnscope.operators.stats import exact_quantiles

LAST_MONTH = dt.date(2024, 2, 1)
CHANGE_STATUSES = ["downgraded", "upgraded"]


def _tiers(customers: DataFrame, plans: DataFrame) -> DataFrame:
    return customers.join(bounded_broadcast(plans.select("plan_id", "tier")), "plan_id", "left")


def ticket_resolution_stats(tickets: DataFrame) -> DataFrame:
    """Ticket volume, open tickets and resolution hours per category and severity as stored.

    Only tickets resolved at or after creation enter the resolution figures;
    the median interpolates exactly between the two middle durations.
    """
    us = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("resolved_at"))
    t = tickets.select("category", "severity", "resolved_at",
                       F.when(F.col("resolved_at") >= F.col("created_at"), us).alias("__us"))
    g = t.groupBy("category", "severity").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("resolved_at").isNull(), F.lit(1))).alias("open_tickets"),
        F.count("__us").alias("resolved"),
        (F.avg("__us") / F.lit(3_600_000_000.0)).alias("mean_hours"))
    med = exact_quantiles(t, ["category", "severity"], "__us", [0.5]).select(
        "category", "severity", (F.col("value").cast("double") / F.lit(3_600_000_000.0)).alias("median_hours"))
    return join_null_safe(g, med, ["category", "severity"], "left")


def support_sla_breaches(tickets: DataFrame, target_hours: dict[str, int] | None = None,
                         as_of: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Tickets resolved later than the target for their severity, per month and category.

    Severity and category are compared trimmed and in lower case. A ticket
    resolved exactly on target, or before it was created, is no breach. Open
    tickets are overdue if their target ended before ``as_of``. The rate is
    taken over tickets whose severity has a target.
    """
    targets = target_hours or {"critical": 4, "high": 24, "medium": 72, "low": 168}
    severity = F.lower(F.trim("severity"))
    allowed = F.coalesce(*(F.when(severity == name, F.lit(hours * 3_600_000_000)) for name, hours in targets.items()))
    deadline = F.lit(as_of.isoformat()).cast(tickets.schema["created_at"].dataType)
    t = tickets.select(month_start("created_at").alias("month"), F.lower(F.trim("category")).alias("category"),
                       "resolved_at", allowed.alias("__allowed"),
                       F.timestamp_diff("MICROSECOND", F.col("created_at"), F.coalesce("resolved_at", deadline)).alias("__took"))
    late, is_open = F.col("__took") > F.col("__allowed"), F.col("resolved_at").isNull()
    g = t.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("__allowed").alias("targeted"),
        F.count_if(late & ~is_open).alias("breached"), F.count_if(late & is_open).alias("open_overdue"))
    return g.withColumn("breach_pct", F.try_divide(
        (100 * (F.col("breached") + F.col("open_overdue"))).cast("double"), F.col("targeted").cast("double")))


def ticket_category_mix(tickets: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of each ticket category per tier and churn status; categories trimmed and lower-cased."""
    c = _tiers(customers, plans).select("customer_id", "tier", F.col("churn_date").isNotNull().alias("churned"))
    t = tickets.select("customer_id", F.lower(F.trim("category")).alias("category")).join(c, "customer_id")
    g = t.groupBy("tier", "churned", "category").agg(F.count(F.lit(1)).alias("tickets"))
    totals = g.groupBy("tier", "churned").agg(F.sum("tickets").alias("__all"))
    return (join_null_safe(g, totals, ["tier", "churned"])
            .withColumn("share", F.col("tickets") / F.col("__all")).drop("__all"))


def monthly_usage_by_tier(usage: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly logins, feature use and minutes per tier, from usage rows of known customers."""
    c = _tiers(customers, plans).select("customer_id", "tier")
    u = usage.join(c, "customer_id")
    return u.groupBy(month_start("month").alias("month"), "tier").agg(
        F.countDistinct("customer_id").alias("accounts"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("login_count"), F.lit(0)).cast("long").alias("logins"),
        F.coalesce(F.sum("feature_usage"), F.lit(0)).cast("long").alias("feature_uses"),
        F.coalesce(F.sum("session_mins"), F.lit(0)).cast("decimal(22,2)").alias("session_mins"))


def mrr_month_over_month(subscriptions: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Recurring revenue on each month's last day, and its change from the month before.

    A subscription covers month-end D when ``start_date <= D`` and its end is
    NULL or after D, i.e. for the months from its start month up to, not
    including, its end month. Each subscription therefore adds its MRR in
    its start month and removes it in its end month; the monthly sums of
    those changes, accumulated over the calendar, give the MRR without
    pairing any subscription with any month.
    """
    s = subscriptions.select(month_start("start_date").alias("m0"), month_start("end_date").alias("m1"), "mrr")
    valid = s.filter(F.col("m1").isNull() | (F.col("m1") > F.col("m0")))
    deltas = valid.select(F.explode(F.array(
        F.struct(F.col("m0").alias("month"), F.col("mrr").alias("d")),
        F.struct(F.col("m1").alias("month"), (-F.col("mrr")).alias("d")))).alias("e")).select("e.*")
    per_month = deltas.filter(F.col("month").isNotNull()).groupBy("month").agg(F.sum("d").alias("d"))
    first = subscriptions.agg(month_start(F.min("start_date")).alias("lo"))
    calendar = first.select(F.explode(F.sequence("lo", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row per calendar month: these windows sort a few hundred rows at most.
    w = Window.orderBy("month")
    series = (calendar.join(per_month, "month", "full")
              .withColumn("mrr", F.sum(F.coalesce("d", F.lit(0))).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .join(calendar, "month", "left_semi"))
    prev = F.lag("mrr").over(w)
    out = series.select("month", F.col("mrr").cast("decimal(22,2)").alias("mrr"),
                        prev.cast("decimal(22,2)").alias("prev_mrr"))
    return out.select(
        "month", "mrr", "prev_mrr", (F.col("mrr") - F.col("prev_mrr")).cast("decimal(22,2)").alias("mrr_change"),
        F.when(F.col("prev_mrr") != 0, ((F.col("mrr") - F.col("prev_mrr")) * 100).cast("double")
               / F.col("prev_mrr").cast("double")).alias("mrr_change_pct")).orderBy("month")


def signup_cohort_retention(customers: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Share of each signup-month cohort still a customer at the end of each later month.

    A customer of cohort c is lost at month c + k when its churn month is at
    or before c + k. Churns are counted per (cohort, churn month) and
    accumulated, so the work grows with cohorts times months, not customers.
    """
    c = customers.select(month_start("signup_date").alias("cohort_month"),
                         month_start("churn_date").alias("churn_month"))
    sizes = c.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    lost = (c.filter(F.col("churn_month").isNotNull())
            .groupBy("cohort_month", "churn_month").agg(F.count(F.lit(1)).alias("__lost")))
    grid = (sizes.filter(F.col("cohort_month") <= F.lit(last_month))
            .withColumn("__m", F.explode(F.sequence("cohort_month", F.lit(last_month),
                                                    F.expr("INTERVAL 1 MONTH"))))
            .withColumn("months_since", F.months_between("__m", "cohort_month").cast("int")))
    lost = lost.withColumnRenamed("cohort_month", "__lost_cohort")
    joined = grid.join(lost, (F.col("cohort_month") == F.col("__lost_cohort"))
                       & (F.col("churn_month") <= F.col("__m")), "left")
    g = joined.groupBy("cohort_month", "months_since", "cohort_size").agg(
        F.coalesce(F.sum("__lost"), F.lit(0)).alias("__lost"))
    retained = (F.col("cohort_size") - F.col("__lost")).cast("long")
    return g.select("cohort_month", "months_since", "cohort_size", retained.alias("retained"),
                    (retained * 100.0 / F.col("cohort_size")).alias("retention_pct"))


def plan_transitions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Downgrades and upgrades by the tier moved from and the tier moved to.

    The tier moved from is that of the customer's earliest subscription that
    is not itself a change (NULL status counts as not a change).
    """
    tiers = bounded_broadcast(plans.select("plan_id", "tier"))
    s = subscriptions.filter(F.col("customer_id").isNotNull())
    is_change = F.coalesce(F.col("status").isin(CHANGE_STATUSES), F.lit(False))
    base = (s.filter(~is_change).groupBy("customer_id")
            .agg(F.min_by("plan_id", F.struct("start_date", "subscription_id")).alias("__from_plan")))
    changes = s.filter(is_change).select("customer_id", "plan_id", "status").join(base, "customer_id", "left")
    from_t = tiers.select(F.col("plan_id").alias("__from_plan"), F.col("tier").alias("from_tier"))
    to_t = tiers.select("plan_id", F.col("tier").alias("to_tier"))
    j = changes.join(from_t, "__from_plan", "left").join(to_t, "plan_id", "left")
    return j.groupBy("from_tier", "to_tier", "status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("customer_id").alias("customers"))


def ticket_sequence_ids(tickets: DataFrame) -> DataFrame:
    """Consecutive keys 1, 2, ... for tickets in creation order (then ticket id)."""
    t = tickets.select("ticket_id", "created_at")
    return sequence_ids(t, [F.col("created_at").asc_nulls_last(), F.col("ticket_id").asc()]).select(
        "ticket_id", F.col("seq").cast("long").alias("seq"))


def mrr_movements(subscriptions: DataFrame, customers: DataFrame, plans: DataFrame,
                  last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Monthly MRR movements per tier: new, returning, expansion, contraction and churned revenue.

    A customer's MRR at a month end is the sum over its subscription rows
    covering that day (as in ``mrr_month_over_month``). It only changes in
    months where one of its rows starts or ends, so each row contributes a
    +mrr and a -mrr change; the customer's running total over its change
    months gives the MRR before and after every change. A customer's first
    change is new, a later one from 0 is returning, one from positive to 0
    is churned, and any other is expansion or contraction. Tier is the customer's
    own plan tier (NULL when unknown); rows without a customer are left out.
    """
    running = _with_running_mrr(_mrr_change_points(subscriptions, last_month))
    after = F.col("after")
    before = after - F.col("d")
    kind = (F.when(F.col("change") == 1, "new").when(before == 0, "returning").when(after == 0, "churned")
            .when(F.col("d") > 0, "expansion").otherwise("contraction"))
    moves = running.select("customer_id", "month", "d", kind.alias("kind"))
    tiers = _tiers(customers, plans).select("customer_id", "tier")
    j = moves.join(tiers, "customer_id", "left")
    money = "decimal(22,2)"

    def total(k: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("d"))), F.lit(0)).cast(money)

    return (j.groupBy("month", "tier").agg(
        total("new").alias("new_mrr"), total("returning").alias("returning_mrr"), total("expansion").alias("expansion_mrr"),
        (-total("contraction")).cast(money).alias("contraction_mrr"),
        (-total("churned")).cast(money).alias("churned_mrr"),
        F.sum("d").cast(money).alias("net_change"),
        F.countDistinct(F.when(F.col("kind") == "new", F.col("customer_id"))).alias("new_customers"),
        F.countDistinct(F.when(F.col("kind") == "returning", F.col("customer_id"))).alias("returning_customers"),
        F.countDistinct(F.when(F.col("kind") == "churned", F.col("customer_id"))).alias("churned_customers")))


def ticket_load_before_churn(customers: DataFrame, plans: DataFrame, tickets: DataFrame,
                             as_of: dt.date = dt.date(2024, 3, 1), days: int = 90) -> DataFrame:
    """Tickets per account in the ``days`` before churn, against the ``days`` before ``as_of`` for retained accounts.

    Each account gets one anchor: its churn date when churned, else
    ``as_of``. Tickets count in ``[anchor - days, anchor)``. One row per
    (tier, churned): accounts, tickets in the window, and tickets per account.
    """
    c = _tiers(customers, plans).select(
        "customer_id", "tier", F.col("churn_date").isNotNull().alias("churned"),
        F.coalesce("churn_date", F.lit(as_of)).alias("anchor"))
    t = tickets.filter(F.col("customer_id").isNotNull()).select("customer_id", "created_at")
    per = lookback_counts(c, t, "customer_id", "anchor", "created_at", days, "n")
    g = per.groupBy("tier", "churned").agg(F.count(F.lit(1)).alias("accounts"),
                                           F.sum("n").cast("long").alias("tickets"))
    return g.withColumn("tickets_per_account", F.col("tickets") / F.col("accounts"))


def _mrr_change_points(subscriptions: DataFrame, last_month: dt.date) -> DataFrame:
    """Per customer and month, the net MRR change at that month's end (non-zero changes only)."""
    s = subscriptions.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", month_start("start_date").alias("m0"), month_start("end_date").alias("m1"), "mrr")
    valid = s.filter(F.col("m1").isNull() | (F.col("m1") > F.col("m0")))
    return (valid.select("customer_id", F.explode(F.array(
        F.struct(F.col("m0").alias("month"), F.col("mrr").alias("d")),
        F.struct(F.col("m1").alias("month"), (-F.col("mrr")).alias("d")))).alias("e"))
        .select("customer_id", "e.*")
        .filter(F.col("month").isNotNull() & (F.col("month") <= F.lit(last_month)))
        .groupBy("customer_id", "month").agg(F.sum("d").alias("d"))
        .filter(F.col("d") != 0))


def _with_running_mrr(changes: DataFrame) -> DataFrame:
    """Add the customer's MRR ``after`` each change and the number of the ``change``; a customer has at most one a month."""
    by_month = Window.partitionBy("customer_id").orderBy("month")
    return changes.withColumns({"after": F.sum("d").over(by_month), "change": F.row_number().over(by_month)})


def revenue_retention_by_cohort(subscriptions: DataFrame, customers: DataFrame,
                                last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Net and gross recurring-revenue retention of each signup-month cohort.

    A customer's starting MRR is its month-end MRR in its signup month.
    For month k after signup, net retention is the cohort's month-end MRR
    over its starting MRR; gross retention caps each customer at its
    starting MRR, so expansion does not count. Both are percentages, NULL
    when the cohort started with no MRR.

    No per-customer monthly series is built: a customer's MRR only changes
    at change points, at most one a month, over which a running total is kept;
    the capped change at a point is ``min(after, start) - min(before, start)``.
    Changes are then summed per (cohort, month) and accumulated over the
    small cohort-by-month grid.
    """
    cohorts = customers.filter(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")).filter(
        F.col("cohort_month") <= F.lit(last_month))
    changes = _mrr_change_points(subscriptions, last_month).join(cohorts, "customer_id")
    running = _with_running_mrr(changes)
    base = (running.filter(F.col("month") <= F.col("cohort_month")).groupBy("customer_id")
            .agg(F.sum("d").alias("base")))
    later = (running.filter(F.col("month") > F.col("cohort_month")).join(base, "customer_id", "left")
             .withColumn("base", F.coalesce("base", F.lit(0))))
    after = F.col("after")
    before = after - F.col("d")
    capped = F.least(after, F.col("base")) - F.least(before, F.col("base"))
    moves = (later.groupBy("cohort_month", "month")
             .agg(F.sum("d").alias("__net"), F.sum(capped).alias("__gross")))
    start = (cohorts.join(base, "customer_id", "left").groupBy("cohort_month")
             .agg(F.count(F.lit(1)).alias("cohort_customers"),
                  F.coalesce(F.sum("base"), F.lit(0)).alias("starting_mrr")))
    grid = (start.withColumn("month", F.explode(F.sequence("cohort_month", F.lit(last_month),
                                                           F.expr("INTERVAL 1 MONTH"))))
            .withColumn("months_since", F.months_between("month", "cohort_month").cast("int")))
    moves = moves.withColumnRenamed("cohort_month", "__c").withColumnRenamed("month", "__m")
    joined = grid.join(moves, (F.col("__c") == F.col("cohort_month")) & (F.col("__m") <= F.col("month")), "left")
    g = joined.groupBy("cohort_month", "months_since", "cohort_customers", "starting_mrr").agg(
        F.coalesce(F.sum("__net"), F.lit(0)).alias("__net"), F.coalesce(F.sum("__gross"), F.lit(0)).alias("__gross"))
    money = "decimal(22,2)"
    mrr = (F.col("starting_mrr") + F.col("__net")).cast(money)
    kept = (F.col("starting_mrr") + F.col("__gross")).cast(money)
    pct = lambda x: F.when(F.col("starting_mrr") != 0, (x * 100 / F.col("starting_mrr")).cast("double"))
    return g.select("cohort_month", "months_since", "cohort_customers",
                    F.col("starting_mrr").cast(money).alias("starting_mrr"), mrr.alias("mrr"),
                    pct(mrr).alias("net_retention_pct"), pct(kept).alias("gross_retention_pct"))
