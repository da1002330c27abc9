"""A 10-account example, small enough to check its results by hand.

The accounts, plans, subscriptions, tickets and usage rows below are made up
for the test; every customer mails from one domain, so the domain rule of
the duplicate check applies to all of them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.operators import stats
from churnscope.plans import accounts, features, reports, revenue
from churnscope.sources import schemas

D = dt.date.fromisoformat

# id, tier, signup, churn, country, ltv, ticket dates, latest usage (logins, feature uses, minutes)
ACCOUNTS = [
    (1, "free", "2023-03-04", None, "CA", 0, [], (4, 6, "30")),
    (2, "free", "2023-03-25", "2023-05-24", "US", 0, ["2023-05-02"], None),
    (3, "starter", "2022-10-10", None, "US", 400, ["2023-01-05", "2023-02-05"], (12, 24, "96.5")),
    (4, "starter", "2023-05-08", "2023-12-04", "BR", 210, ["2023-09-09"], None),
    (5, "starter", "2023-11-11", None, "MX", 95, [], (9, 9, "81")),
    (6, "pro", "2022-02-02", None, "US", 2400, [], (40, 60, "700")),
    (7, "pro", "2022-07-07", "2023-07-07", "IN", 1200, ["2023-01-31", "2023-04-30", "2023-06-01"], None),
    (8, "pro", "2023-05-20", None, "UK", 1200, ["2023-08-08"], (21, 33, "410")),
    (9, "enterprise", "2021-06-06", None, "KR", 9000, ["2022-06-06"], (50, 99, "1500")),
    (10, "enterprise", "2022-12-12", None, "UK", 4000, [], (33, 77, "905")),
]
PLANS = [(1, "Free", "free", Decimal("0.00")), (2, "Starter", "starter", Decimal("29.00")),
         (3, "Pro", "pro", Decimal("99.00")), (4, "Enterprise", "enterprise", Decimal("299.00"))]
PLAN_OF = {"free": 1, "starter": 2, "pro": 3, "enterprise": 4}
PRICE = {p[2]: p[3] for p in PLANS}


@pytest.fixture(scope="module")
def example(spark):
    customers = [(i, f"Person {i:02d}", f"person{i}@example.org", PLAN_OF[t], D(s), D(c) if c else None, ctry,
                  Decimal(ltv)) for i, t, s, c, ctry, ltv, _, _ in ACCOUNTS]
    subs = [(i, i, PLAN_OF[t], D(s), D(c) if c else None, PRICE[t], "cancelled" if c else "active")
            for i, t, s, c, *_ in ACCOUNTS]
    subs += [(11, 7, 2, D("2023-05-15"), None, PRICE["starter"], "downgraded"),
             (12, 8, 2, D("2024-01-20"), None, PRICE["starter"], "downgraded")]
    tickets, tid = [], 0
    for i, *_, dates, _u in ACCOUNTS:
        for d in dates:
            tid += 1
            tickets.append((tid, i, dt.datetime.combine(D(d), dt.time()), None, "billing", "low"))
    usage, mid = [], 0
    for i, *_, u in ACCOUNTS:
        if u is None:
            continue
        month = D("2024-01-01")
        if i in (3, 5, 9):
            mid += 1
            usage.append((mid, i, D("2023-12-01"), 1, 1, Decimal("1.00")))
        mid += 1
        usage.append((mid, i, month, u[0], u[1], Decimal(u[2])))
    t = {
        "plans": spark.createDataFrame(PLANS, schemas.PLANS),
        "customers": spark.createDataFrame(customers, schemas.CUSTOMERS),
        "subscriptions": spark.createDataFrame(subs, schemas.SUBSCRIPTIONS),
        "support_tickets": spark.createDataFrame(tickets, schemas.SUPPORT_TICKETS),
        "usage_metrics": spark.createDataFrame(usage, schemas.USAGE_METRICS),
    }
    t["features"] = features.customer_features(t["customers"], t["plans"], t["support_tickets"], t["usage_metrics"])
    return t


def test_tier_health(example):
    e = example
    rows = revenue.tier_health(e["customers"], e["plans"], e["subscriptions"], e["support_tickets"]).collect()
    got = [(r.tier, r.total_customers, r.churned_customers, str(r.churn_rate_pct), str(r.avg_ltv), str(r.total_mrr),
            r.total_tickets, str(r.tickets_per_customer)) for r in rows]
    assert got == [("free", 2, 1, "50.0", "0.00", "0.00", 1, "0.50"),
                   ("starter", 3, 1, "33.3", "235.00", "58.00", 3, "1.00"),
                   ("pro", 3, 1, "33.3", "1600.00", "198.00", 4, "1.33"),
                   ("enterprise", 2, 0, "0.0", "6500.00", "598.00", 1, "0.50")]
    fan = revenue.tier_health(e["customers"], e["plans"], e["subscriptions"], e["support_tickets"], fanout=True)
    # Account 7 has three tickets, so its 1200 counts three times: (2400 + 3 * 1200 + 1200) / 5.
    assert {r.tier: str(r.avg_ltv) for r in fan.collect()}["pro"] == "1440.00"


def test_ltv_ranking(example):
    rows = revenue.ltv_ranking(example["customers"], example["plans"]).collect()
    assert [(r.customer_id, r.tier_rank, r.overall_rank, int(r.running_tier_ltv)) for r in rows] == [
        (9, 1, 1, 9000), (10, 2, 2, 13000), (1, 1, 8, 0), (2, 1, 8, 0), (6, 1, 3, 2400), (7, 2, 4, 3600),
        (8, 2, 4, 4800), (3, 1, 5, 400), (4, 2, 6, 610), (5, 3, 7, 705)]


def test_pre_downgrade_tickets(example):
    e = example
    rows = revenue.pre_downgrade_tickets(e["customers"], e["plans"], e["subscriptions"], e["support_tickets"]).collect()
    assert [(r.customer_id, r.tickets_before_downgrade, r.final_status, str(r.avg_for_all_downgraders))
            for r in rows] == [(7, 1, "Churned", "0.50"), (8, 0, "Retained", "0.50")]


def test_monthly_trend_rows(example):
    rows = revenue.monthly_trend(example["customers"], example["subscriptions"]).collect()
    got = [(str(r.month)[:7], r.new_customers, r.churned, str(r.new_mrr), r.cumulative_customers, r.prev_month_signups,
            r.mom_growth_pct and str(r.mom_growth_pct), str(r.rolling_3m_churn_pct)) for r in rows]
    assert len(got) == 10 and got[0] == ("2021-06", 1, 0, "299.00", 1, None, None, "0.00")
    assert got[5:] == [("2023-03", 2, 0, "0.00", 7, 1, "100.00", "0.00"), ("2023-05", 2, 1, "99.00", 9, 2, got[6][6], "20.00"),
                       ("2023-07", 0, 1, "0.00", 9, 2, "-100.00", "50.00"), ("2023-11", 1, 0, "29.00", 10, 0, None, "66.67"),
                       ("2023-12", 0, 1, "0.00", 10, 1, "-100.00", "200.00")]
    assert rows[6].mom_growth_pct == 0


def test_duplicate_pairs(example):
    rows = accounts.duplicate_accounts(example["customers"]).collect()
    assert [(r.id_a, r.id_b, r.days_apart, r.keep_id) for r in rows] == [(4, 8, 12, 8), (1, 2, 21, 1)]
    assert {r.reason for r in rows} == {"same domain, close signup date"}


def test_features_and_tests(example):
    f = example["features"]
    rows = {r.customer_id: r for r in f.collect()}
    assert [rows[i].tenure_days for i in range(1, 11)] == [363, 60, 508, 210, 111, 758, 365, 286, 999, 445]
    assert (rows[3].login_count, rows[3].feature_usage, rows[7].login_count) == (12, 24, 0)
    t = reports.tenure_ttest(f).first()
    assert (t.n_churned, t.n_retained, t.reject_h0) == (3, 7, False)
    assert t.mean_churned == pytest.approx(635 / 3) and t.mean_retained == pytest.approx(3470 / 7)
    k = reports.ticket_ttest(f).first()
    assert k.mean_churned == pytest.approx(5 / 3) and k.mean_retained == pytest.approx(4 / 7)
    # Variances 4/3 and 13/21, so t = (5/3 - 4/7) / sqrt(4/9 + 13/147).
    assert k.t_stat == pytest.approx((5 / 3 - 4 / 7) / (4 / 9 + 13 / 147) ** 0.5)


def test_dashboard_figures(example):
    f, subs = example["features"], example["subscriptions"]
    ex = reports.executive_summary(f, subs).first()
    assert (ex.total_customers, ex.total_churned, ex.churn_rate_pct, str(ex.active_mrr), ex.avg_ltv) == \
        (10, 3, 30.0, "854.00", 1850.5)
    k = reports.kpi_summary(f).first()
    assert (str(k.active_mrr), str(k.lost_mrr), k.avg_ltv) == ("854.00", "128.00", 1850)
    ts = reports.tier_stats(f).collect()
    assert [r.avg_ltv_ret for r in ts] == [0.0, 248.0, 1800.0, 6500.0]
    assert [r.avg_ltv_ch for r in ts] == [0.0, 210.0, 1200.0, 0.0]
    assert [str(r.mrr) for r in ts] == ["0.00", "87.00", "297.00", "598.00"]
    cs = {r.country: (r.customers, r.avg_ltv) for r in reports.country_summary(example["customers"]).collect()}
    assert len(cs) == 7 and (cs["US"], cs["UK"]) == ((3, 933), (2, 2600))


def test_mean_of_many_accounts_is_rounded_once(spark, example):
    """20,000 accounts whose exact mean is 1.0049995: two roundings would give 1.01."""
    ltv = F.when(F.col("id") < 9_999, Decimal("1.01")).otherwise(Decimal("1.00")).cast("decimal(12,2)")
    customers = spark.range(20_000).select(
        F.col("id").alias("customer_id"), F.lit("n").alias("name"), F.lit("e").alias("email"), F.lit(2).alias("plan_id"),
        F.lit(D("2023-01-01")).alias("signup_date"), F.lit(None).cast("date").alias("churn_date"), F.lit("US").alias("country"), ltv.alias("ltv"))
    for fanout in (False, True):
        rows = revenue.tier_health(customers, example["plans"], example["subscriptions"].limit(0), example["support_tickets"].limit(0), fanout)
        assert [str(r.avg_ltv) for r in rows.collect()] == ["1.00"]


def test_value_on_a_fence_is_inside(spark):
    values = [("a", Decimal(v)) for v in ("155.55", "155.55", "480.24", "804.93", "1779.00")]
    row = stats.box_stats(spark.createDataFrame(values, "g string, v decimal(12,2)"), ["g"], "v").first()
    assert (row.whisker_high, row.n_outliers) == (1779.0, 0)
