"""Properties: results do not depend on partitioning, and row-count invariants hold."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.plans import accounts
from tests.compare import same_rows


@pytest.mark.parametrize("name", ["ltv_ranking", "ltv_quantiles", "ticket_sequence_ids", "event_sessions",
                                  "duplicate_accounts", "mrr_movements", "tenure_survival_by_tier"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(getattr(jobs, name)(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = same_rows(results[0], results[1])
    assert a == b


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_features_keep_one_row_per_customer(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    f = jobs.customer_features(spark, folder)
    customers = spark.read.parquet(f"{folder}/customers.parquet")
    assert f.count() == customers.count() == f.select("customer_id").distinct().count()


def test_duplicate_pairs_equal_the_plain_or_join(spark):
    rnd = random.Random(11)
    d0 = dt.date(2023, 1, 1)
    # made-up accounts with few names and domains, so both rules fire often
    rows = [(i, rnd.choice(["Ann", "ann", "Bo", "Cy ", "Cy"]),
             f"u{i}@{rnd.choice(['a.example', 'B.example', 'c.example'])}" if i % 7 else f"user{i}",
             d0 + dt.timedelta(days=rnd.randrange(0, 200)),
             rnd.choice([None, Decimal("1.00"), Decimal("2.00")])) for i in range(120)]
    c = spark.createDataFrame(rows, "customer_id long, name string, email string, signup_date date, ltv decimal(12,2)")
    c = c.withColumn("churn_date", F.lit(None).cast("date"))
    got = {(r.id_a, r.id_b, r.reason, r.keep_id) for r in accounts.duplicate_accounts(c).collect()}
    k = c.select("customer_id", "ltv", F.lower("name").alias("n"), F.lower(F.split_part("email", F.lit("@"), F.lit(2))).alias("d"),
                 "signup_date")
    a, b = k.alias("a"), k.alias("b")
    cond = (F.col("a.customer_id") < F.col("b.customer_id")) & (
        (F.col("a.n") == F.col("b.n")) | ((F.col("a.d") == F.col("b.d"))
                                          & (F.abs(F.datediff("b.signup_date", "a.signup_date")) <= 30)))
    plain = a.join(b, cond).select(
        F.col("a.customer_id"), F.col("b.customer_id"),
        F.when(F.col("a.n") == F.col("b.n"), "exact name match").otherwise("same domain, close signup date"),
        F.when(F.col("a.ltv") >= F.col("b.ltv"), F.col("a.customer_id")).otherwise(F.col("b.customer_id")))
    assert got == {tuple(r) for r in plain.collect()}
    assert len(got) > 100


def test_round_ratio_matches_exact_rational_rounding(spark):
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, localcontext
    from fractions import Fraction

    from churnscope.functions.scalar import round_ratio

    rnd = random.Random(5)
    pairs = [(rnd.randint(-10_000, 10_000), rnd.choice([1, 2, 3, 7, 8, 40, 400, 999, 1000, 10_007]))
             for _ in range(400)] + [(1, 8), (-1, 8), (5, 400), (-3, 40), (0, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", round_ratio("n", "d", 2, "half_up").alias("u"),
                     round_ratio("n", "d", 2, "half_even").alias("e")).collect()

    def exact(n, d, mode):
        f = Fraction(n, d)
        with localcontext() as ctx:
            ctx.prec = 50
            x = Decimal(f.numerator) / Decimal(f.denominator)
            return x.quantize(Decimal("0.01"), rounding=mode)

    for r in rows:
        assert r.u == exact(r.n, r.d, ROUND_HALF_UP), (r.n, r.d)
        assert r.e == exact(r.n, r.d, ROUND_HALF_EVEN), (r.n, r.d)


def test_scalar_helpers_on_odd_values(spark):
    from churnscope.functions.scalar import clamp_scaled, email_domain, map_values
    # made-up emails and values for the test
    rows = [("a@B.Example", "US", Decimal("100.00")), ("no-at-sign", "us", None), ("x@y@z", None, Decimal("5000.00")), (None, "UK", Decimal("-5.00"))]
    df = spark.createDataFrame(rows, "email string, country string, ltv decimal(12,2)")
    got = df.select(email_domain("email").alias("dom"), map_values("country", {"US": "USA", "UK": "GBR"}).alias("iso"),
                    clamp_scaled("ltv").alias("w")).collect()
    assert [r.dom for r in got] == ["b.example", "", "y", None]
    assert [r.iso for r in got] == ["USA", None, None, "GBR"]
    assert [r.w for r in got] == [8, None, 30, 8]
