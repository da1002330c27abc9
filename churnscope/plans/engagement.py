"""Engagement reports over sessions, product events and account documents.

Sessions and events may arrive more than once: rows sharing a session_id
or event_id are exact copies, and every report counts each id once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.scalar import ntz_from_micros, ntz_micros, round_ratio
from churnscope.operators.common import attach_scalar, bounded_broadcast, drop_copies
from churnscope.operators.joins import lookup_nested
from churnscope.operators.ranking import ordered_prefix
from churnscope.operators.sessionize import gap_sessions
from churnscope.sources.schemas import ONBOARDING_STEPS

ANALYSIS_DATE = dt.date(2024, 1, 1)
WIDE = T.DecimalType(38, 0)


def unique_sessions(sessions: DataFrame) -> DataFrame:
    return drop_copies(sessions, "session_id")


def unique_events(events: DataFrame) -> DataFrame:
    return drop_copies(events, "event_id")


def _half_even_mean(total: str, count: str) -> Column:
    return round_ratio(total, count, 2, "half_even", as_double=True)


def session_stats(sessions: DataFrame) -> DataFrame:
    """Session volume, length, page views and distinct customers per tier as stored.

    Means are rounded half to even at 2 places on the exact value; NULL
    tiers form their own row. Most sessions first, then tier.
    """
    s = unique_sessions(sessions.select("session_id", "tier", "customer_id", "duration_mins", "page_views"))
    g = s.groupBy("tier").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("duration_mins").alias("__dur"), F.count("duration_mins").alias("__ndur"),
        F.sum("page_views").alias("__pv"), F.count("page_views").alias("__npv"),
        F.countDistinct("customer_id").alias("unique_customers"))
    return (g.select("tier", "total_sessions",
                     _half_even_mean("__dur", "__ndur").alias("avg_duration_mins"),
                     F.coalesce("__dur", F.lit(0)).cast("long").alias("total_duration_mins"),
                     _half_even_mean("__pv", "__npv").alias("avg_page_views"),
                     "unique_customers")
            .orderBy(F.col("total_sessions").desc(), "tier"))


def feature_session_stats(sessions: DataFrame) -> DataFrame:
    """Sessions, minutes, page views and customers per feature used, as stored."""
    s = unique_sessions(sessions.select("session_id", "feature_used", "customer_id",
                                        "duration_mins", "page_views"))
    return s.groupBy("feature_used").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("duration_mins"), F.lit(0)).cast("long").alias("total_duration_mins"),
        F.avg("duration_mins").alias("avg_duration_mins"),
        F.avg("page_views").alias("avg_page_views"),
        F.countDistinct("customer_id").alias("customers"))


def recent_usage_events(events: DataFrame, as_of: dt.date = ANALYSIS_DATE, days: int = 30) -> DataFrame:
    """Usage events from ``days`` before ``as_of`` on, with no upper bound, each id once."""
    cutoff = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    recent = events.filter((F.col("event_type") == "usage")
                           & (F.col("timestamp") >= F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")))
    return unique_events(recent.select("event_id", "tier", "event", "customer_id"))


def feature_engagement(events: DataFrame, as_of: dt.date = ANALYSIS_DATE, days: int = 30) -> DataFrame:
    """Recent users and events per feature, nested under each tier.

    ``total_active_users`` adds the distinct users of each feature, so a user
    active on two features counts twice; there is no day key, so this is
    not a daily active user count. Features are sorted with NULL first.
    """
    per_feature = (recent_usage_events(events, as_of, days)
                   .groupBy("tier", "event").agg(
                       F.countDistinct("customer_id").alias("unique_users"),
                       F.count(F.lit(1)).alias("total_events")))
    nested = per_feature.groupBy("tier").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("event").alias("feature"), "unique_users", "total_events"))).alias("features"),
        F.sum("unique_users").cast("long").alias("total_active_users"))
    return nested.orderBy(F.col("total_active_users").desc(), "tier")


def approx_feature_users(events: DataFrame, as_of: dt.date = ANALYSIS_DATE, days: int = 30,
                         rsd: float = 0.01) -> DataFrame:
    """Recent distinct users per tier and feature by HyperLogLog++, with exact event counts."""
    return (recent_usage_events(events, as_of, days)
            .groupBy("tier", F.col("event").alias("feature")).agg(
                F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_users"),
                F.count(F.lit(1)).alias("total_events")))


def onboarding_funnel(events: DataFrame) -> DataFrame:
    """Users having each onboarding step per tier, retained beside churned.

    Step order and time are ignored: a user has a step when any event shows
    it. Rows with a NULL churn flag count on neither side.
    """
    ob = events.filter(F.col("event_type") == "onboarding")
    g = ob.groupBy("tier", F.col("event").alias("funnel_step")).agg(
        F.countDistinct(F.when(F.col("churned") == F.lit(False), F.col("customer_id"))).alias("retained_users"),
        F.countDistinct(F.when(F.col("churned") == F.lit(True), F.col("customer_id"))).alias("churned_users"))
    return (g.withColumn("total_users", F.col("retained_users") + F.col("churned_users"))
            .orderBy("tier", F.col("total_users").desc(), "funnel_step"))


def _step_masks(events: DataFrame) -> DataFrame:
    """Per customer, a bit mask of the onboarding steps it has (bit i = step i + 1)."""
    steps = F.array_position(F.array(*[F.lit(s) for s in ONBOARDING_STEPS]), F.col("event"))
    return (events.filter((F.col("event_type") == "onboarding") & F.col("customer_id").isNotNull()
                          & F.col("event").isin(ONBOARDING_STEPS))
            .groupBy("customer_id")
            .agg(F.bit_or(F.pow(F.lit(2), steps - 1).cast("int")).alias("mask")))


def funnel_step_conversion(events: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Ordered onboarding funnel per tier, with conversion from the previous step.

    A customer reaches step k when it has every step 1 to k, in any time
    order. Every row of customers counts, grouped by its plan's tier (NULL
    when unknown). Step sets travel as 7-bit masks, so any number of events
    per customer reduces to one small value before the shuffle.
    """
    tiers = customers.join(bounded_broadcast(plans.select("plan_id", "tier")), "plan_id", "left")
    c = tiers.select("customer_id", "tier").join(_step_masks(events), "customer_id", "left")
    mask = F.coalesce("mask", F.lit(0))
    reached = [F.count(F.when(mask.bitwiseAND(F.lit((1 << k) - 1)) == F.lit((1 << k) - 1), F.lit(1))).alias(f"s{k}")
               for k in range(1, len(ONBOARDING_STEPS) + 1)]
    g = c.groupBy("tier").agg(*reached)
    stack = F.explode(F.array(*[
        F.struct(F.lit(k).alias("step_number"), F.lit(ONBOARDING_STEPS[k - 1]).alias("funnel_step"),
                 F.col(f"s{k}").alias("users_reached"),
                 (F.col(f"s{k - 1}") if k > 1 else F.lit(None).cast("long")).alias("prev"))
        for k in range(1, len(ONBOARDING_STEPS) + 1)]))
    rows = g.select("tier", stack.alias("r")).select("tier", "r.*")
    conv = F.when(F.col("prev") > 0, F.col("users_reached") * 100.0 / F.col("prev"))
    return rows.select("tier", F.col("step_number").cast("int").alias("step_number"), "funnel_step",
                       F.col("users_reached").cast("long").alias("users_reached"),
                       conv.alias("conversion_pct"))


def onboarding_depth_vs_churn(events: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Churn within ``days`` of signup by the number of distinct onboarding steps completed."""
    c = customers.select("customer_id", "signup_date", "churn_date").join(
        _step_masks(events), "customer_id", "left")
    depth = F.bit_count(F.coalesce("mask", F.lit(0))).cast("int")
    early = (F.col("churn_date") >= F.col("signup_date")) & (
        F.col("churn_date") <= F.date_add("signup_date", days))
    g = c.groupBy(depth.alias("depth")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(early, F.lit(1))).alias("churned_90d"))
    return g.withColumn("churn_90d_pct", F.col("churned_90d") * 100.0 / F.col("customers"))


def _session_activity(sessions: DataFrame) -> DataFrame:
    s = unique_sessions(sessions.select("session_id", "customer_id", "duration_mins", "page_views"))
    return (s.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("duration_mins").alias("__dur"), F.count("duration_mins").alias("__ndur"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.coalesce(F.sum("page_views"), F.lit(0)).cast("long").alias("total_page_views")))


def _upsell(sessions: DataFrame, docs: DataFrame, lo_num: Column, lo_den: Column,
            hi_num: Column, hi_den: Column, tier: str, bars: DataFrame | None = None) -> DataFrame:
    """Engaged accounts of ``tier``: mean session length m = dur/ndur compared exactly.

    m >= lo_num/lo_den qualifies, m >= hi_num/hi_den is High priority; the
    comparisons cross-multiply integers, so no rounding decides them.
    """
    act = _session_activity(sessions)
    d = docs.filter((F.col("tier") == tier) & (F.col("churned") == F.lit(False))).select(
        "customer_id", "name", "country", "ltv")
    j = act.join(d, "customer_id").filter(F.col("__ndur") > 0)
    if bars is not None:
        j = attach_scalar(j, bars)
    dur, ndur = F.col("__dur").cast(WIDE), F.col("__ndur").cast(WIDE)
    qualifies = dur * lo_den.cast(WIDE) >= lo_num.cast(WIDE) * ndur
    high = dur * hi_den.cast(WIDE) >= hi_num.cast(WIDE) * ndur
    return (j.filter(qualifies).select(
        "customer_id", "name", "country",
        _half_even_mean("__dur", "__ndur").alias("avg_session_mins"),
        "total_sessions", "total_page_views", "ltv",
        F.when(high, "High").otherwise("Medium").alias("upsell_priority"))
        .orderBy(F.col("avg_session_mins").desc(), "customer_id"))


def upsell_fixed(sessions: DataFrame, docs: DataFrame, tier: str = "free",
                 medium: int = 30, high: int = 45) -> DataFrame:
    """Engaged, not churned accounts of ``tier`` by fixed mean-session thresholds in minutes."""
    return _upsell(sessions, docs, F.lit(medium), F.lit(1), F.lit(high), F.lit(1), tier)


def upsell_relative(sessions: DataFrame, docs: DataFrame, tier: str = "free",
                    high_factor: Decimal = Decimal("1.5"), fallback: int = 30) -> DataFrame:
    """Engaged accounts of ``tier`` against the mean session length of all sessions.

    The bar g is the mean duration over every session once (all tiers,
    sessions without a customer included), or ``fallback`` when there is
    none; High priority needs ``high_factor`` times g.
    """
    s = unique_sessions(sessions.select("session_id", "duration_mins"))
    g = s.agg(F.sum("duration_mins").alias("__gs"), F.count("duration_mins").alias("__gn"))
    g = g.select(F.when(F.col("__gn") > 0, F.col("__gs")).otherwise(F.lit(fallback)).alias("__gs"),
                 F.when(F.col("__gn") > 0, F.col("__gn")).otherwise(F.lit(1)).alias("__gn"))
    factor = Decimal(high_factor).as_integer_ratio()
    return _upsell(sessions, docs, F.col("__gs"), F.col("__gn"),
                   F.col("__gs") * F.lit(factor[0]), F.col("__gn") * F.lit(factor[1]), tier, bars=g)


def customer_session_documents(docs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each account document with its sessions nested, sorted by start then id; empty when none."""
    s = unique_sessions(sessions)
    fields = ["session_id", "session_start", "duration_mins", "feature_used", "page_views"]
    return lookup_nested(docs.select("customer_id", "tier"), s, "customer_id", "customer_id", "sessions",
                         fields, ["session_start", "session_id"])


def customer_session_pages(docs: DataFrame, sessions: DataFrame, page_size: int = 1000) -> DataFrame:
    """Each account document with its sessions in pages of at most ``page_size``, sorted by start then id.

    The bounded form of ``customer_session_documents``: sessions are
    numbered within their account by range-cut prefix sums, so an account
    holding a large share of all sessions is spread over many tasks and no
    row grows without bound. Page 0 of an account without sessions is empty.
    """
    s = unique_sessions(sessions).filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "session_id", "session_start", "duration_mins", "feature_used", "page_views")
    numbered = ordered_prefix(s, ["customer_id"], [F.col("session_start").asc(), F.col("session_id").asc()])
    paged = numbered.withColumn("page", ((F.col("_pos") - 1) / F.lit(page_size)).cast("long"))
    fields = ["session_id", "session_start", "duration_mins", "feature_used", "page_views"]
    items = (paged.groupBy("customer_id", "page").agg(F.sort_array(F.collect_list(
        F.struct("_pos", *fields))).alias("__items"))
        .withColumn("sessions", F.transform("__items", lambda x: F.struct(*[x[f].alias(f) for f in fields])))
        .drop("__items"))
    d = docs.select("customer_id", "tier")
    empty = F.array().cast("array<struct<session_id:bigint,session_start:timestamp_ntz,"
                           "duration_mins:int,feature_used:string,page_views:int>>")
    # An inner join, unlike a left one, can split the pages of an account with very many sessions.
    filled = items.join(d, "customer_id").select("customer_id", "tier", "page", "sessions")
    idle = d.join(sessions.select("customer_id").distinct(), "customer_id", "left_anti")
    return filled.union(idle.select("customer_id", "tier", F.lit(0).cast("long"), empty))


def top_customers_by_sessions(sessions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with most sessions (ties by id), with their total minutes."""
    s = unique_sessions(sessions.select("session_id", "customer_id", "duration_mins"))
    per = (s.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("duration_mins"), F.lit(0)).cast("long").alias("total_duration_mins")))
    top = per.orderBy(F.col("sessions").desc(), "customer_id").limit(k)
    # k rows only: numbering them in one task is bounded by k.
    w = Window.orderBy(F.col("sessions").desc(), "customer_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "customer_id", "sessions",
                      "total_duration_mins")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct accounts with a usage event on each calendar day, per tier on the event."""
    u = unique_events(events.filter(F.col("event_type") == "usage")
                      .select("event_id", "timestamp", "tier", "customer_id"))
    return u.groupBy(F.to_date("timestamp").alias("day"), "tier").agg(
        F.countDistinct("customer_id").alias("active_users"), F.count(F.lit(1)).alias("events"))


def feature_counts_hourly(events: DataFrame) -> DataFrame:
    """Usage events and distinct accounts per feature in each hour of the events' own time."""
    u = unique_events(events.filter((F.col("event_type") == "usage") & F.col("timestamp").isNotNull())
                      .select("event_id", "timestamp", "event", "customer_id"))
    us = ntz_micros("timestamp")
    return u.groupBy(ntz_from_micros(us - F.pmod(us, F.lit(3_600_000_000))).alias("window_start"),
                     F.col("event").alias("feature")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("customer_id").alias("users"))


def event_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions of each account: events more than ``gap_minutes`` apart start a new one."""
    e = events.filter(F.col("customer_id").isNotNull()).select("event_id", "customer_id", "timestamp")
    return gap_sessions(e, "customer_id", "timestamp", gap_minutes, unique_id="event_id")


def late_event_audit(events: DataFrame, late_hours: int = 24) -> DataFrame:
    """Events, late events (arriving over ``late_hours`` after they happened) and the worst delay per day."""
    e = unique_events(events.select("event_id", "timestamp", "received_at"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at"))
    return e.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay_us > late_hours * 3_600_000_000, F.lit(1))).alias("late_events"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def approx_session_percentiles(sessions: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Median and tail session durations per feature; rank error at most n / ``accuracy``."""
    s = unique_sessions(sessions.select("session_id", "feature_used", "duration_mins")).filter(
        F.col("duration_mins").isNotNull() & F.col("feature_used").isNotNull())
    g = s.groupBy("feature_used").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_mins", list(probs), accuracy).alias("__q"))
    return g.select("feature_used", "n", *[F.col("__q")[i].cast("int").alias(f"p{int(round(p * 100))}")
                                           for i, p in enumerate(probs)])


def feature_adoption_by_tenure(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of active accounts using each feature, by months since signup.

    A session belongs to tenure month k when its start falls k calendar
    months after the account's signup month (k >= 0). Per k, ``active`` is
    the accounts with any session that month and ``adopters`` those using
    the feature (as stored; NULL features are left out); ``share`` is
    adopters / active. Every count is a distinct count after partial
    aggregation, so an account with a large share of the sessions adds
    one row per month and feature.
    """
    s = (unique_sessions(sessions.select("session_id", "customer_id", "session_start", "feature_used"))
         .filter(F.col("customer_id").isNotNull()))
    c = customers.select("customer_id", F.trunc("signup_date", "month").alias("__m0"))
    k = F.months_between(F.trunc(F.to_date("session_start"), "month"), F.col("__m0")).cast("int")
    j = s.join(c, "customer_id").withColumn("months_since", k).filter(F.col("months_since") >= 0)
    per = j.groupBy("months_since", "feature_used", "customer_id").agg(F.count(F.lit(1)).alias("__n"))
    active = per.groupBy("months_since").agg(F.countDistinct("customer_id").alias("active"))
    adopters = (per.filter(F.col("feature_used").isNotNull())
                .groupBy("months_since", "feature_used").agg(F.count(F.lit(1)).alias("adopters")))
    return (adopters.join(active, "months_since")
            .select(F.col("months_since").cast("int").alias("months_since"), "feature_used", "adopters", "active",
                    (F.col("adopters") / F.col("active")).alias("share")))


def stalled_onboarding(events: DataFrame, hours: int = 48, as_of: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Accounts that took no step within ``hours`` of verifying their email: when a nudge was due and when they went on.

    Steps count by the time they happened, however late they arrived; one
    stamped before the verification counts as taken. Accounts whose time
    isn't up at the start of ``as_of`` are left out. Each account's events
    come down to two times in one pass.
    """
    verified = F.col("event") == "email_verified"
    later = F.col("event").isin(ONBOARDING_STEPS[ONBOARDING_STEPS.index("email_verified") + 1:])
    times = (events.filter((F.col("event_type") == "onboarding") & F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min(F.when(verified, F.col("timestamp"))).alias("verified_at"), F.min(F.when(later, F.col("timestamp"))).alias("resumed_at")))
    due = times.withColumn("nudge_at", F.col("verified_at") + F.make_dt_interval(hours=F.lit(hours)))
    return due.filter((F.col("nudge_at") <= F.lit(as_of).cast("timestamp_ntz")) & (F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("nudge_at")))).select(
        "customer_id", "verified_at", "nudge_at", "resumed_at")


#: Size of the sketches that estimate distinct users: 2^14 cells, for a standard error of 0.8 %.
USER_SKETCH_BITS = 14


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """One mergeable summary (``users``) of the distinct users per ``day`` and ``tier`` with a usage event.

    Summaries of further events can be appended: those of one day are merged
    when read, and repeated events change nothing.
    """
    used = events.filter(F.col("event_type") == "usage").groupBy(F.to_date("timestamp").alias("day"), "tier")
    return used.agg(F.hll_sketch_agg("customer_id", F.lit(USER_SKETCH_BITS)).alias("users"))


def rolling_active_users(sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct users per day and tier in the ``spans`` of days that end with it, from stored summaries alone.

    Each summary is offered to the days whose spans hold it. So the work
    depends on days and tiers, not on the number of events.
    """
    offered = sketches.select("tier", "users", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"), F.col("day").alias("seen")).withColumn("day", F.date_add("seen", F.col("age")))
    active = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))), F.lit(0)).cast("double").alias(f"active_{n}d") for n in spans]
    return offered.groupBy("day", "tier").agg(*active, F.min("age").alias("age")).filter("age = 0").drop("age")
