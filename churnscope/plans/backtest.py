"""Does account history foretell churn? A churn model tried on months that it has not seen."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.sources.schemas import TIERS
from churnscope.sources.store import ResultStore

HORIZON_DAYS = 90
MONTH_ENDS = [dt.date(2023, 6, 30), dt.date(2023, 7, 31), dt.date(2023, 8, 31), dt.date(2023, 9, 30), dt.date(2023, 10, 31), dt.date(2023, 11, 30)]
#: What the model sees of an account, in coarse steps, so that all accounts fall into a few thousand kinds.
STEPS = ["tier", "tenure", "tickets", "logins"]


def account_kinds(history: DataFrame) -> DataFrame:
    """Account months with their kind: tier, tenure in 30 days, and tickets and logins in powers of two."""
    def doublings(name: str) -> Column:
        return F.ceil(F.log2(F.greatest(F.col(name), F.lit(0)) + 1)).cast("int")

    return history.select("customer_id", "month_end", F.coalesce("tier", F.lit("none")).alias("tier"), F.floor(F.col("tenure_days") / 30).cast("int").alias("tenure"),
                          doublings("tickets_90d").alias("tickets"), doublings("login_count").alias("logins"), "churned_90d")


def _inputs() -> dict[str, Column]:
    """Model inputs of a kind; long tenures matter ever less."""
    return {"tenure": F.col("tenure").cast("double"), "log_tenure": F.log1p("tenure"), "tickets": F.col("tickets").cast("double"),
            "logins": F.col("logins").cast("double")} | {f"is_{t}": (F.col("tier") == t).cast("double") for t in TIERS}


def learn_churn(counts: DataFrame, reg: float = 0.001) -> Column:
    """Learn from accounts counted per kind and outcome (``n``), and return the churn probability as an expression over a kind.

    Where only one outcome, or nothing, is known, every account gets the same
    probability. The kinds, few at any number of accounts, are sorted in one
    partition, so equal counts always give equal probabilities.
    """
    churned, total = counts.agg(F.sum(F.when(F.col("churned_90d"), F.col("n")).otherwise(0)), F.sum("n")).first()
    if not total or churned in (0, total):
        return F.lit(((churned or 0) + 1) / ((total or 0) + 2))
    inputs = _inputs()
    rows = counts.repartition(1).sortWithinPartitions(*STEPS, "churned_90d").select(
        F.col("churned_90d").cast("double").alias("label"), F.col("n").cast("double").alias("weight"), *(c.alias(name) for name, c in inputs.items()))
    model = LogisticRegression(weightCol="weight", regParam=reg).fit(VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows))
    log_odds = F.lit(float(model.intercept))
    for weight, value in zip(model.coefficients, inputs.values()):
        log_odds = log_odds + F.lit(float(weight)) * value
    return 1 / (1 + F.exp(-log_odds))


def separation(scores: DataFrame) -> DataFrame:
    """Per month end, the probability that a churned account outscores a retained one, ties counting half.

    Accounts are counted per score first. NULL where all accounts had one outcome.
    """
    per = scores.groupBy("month_end", "score").agg(F.count_if("churned_90d").alias("churned"), F.count_if(~F.col("churned_90d")).alias("retained"))
    lower = F.sum("retained").over(Window.partitionBy("month_end").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("retained") / 2
    sums = per.withColumn("won", F.col("churned") * lower).groupBy("month_end").agg(*(F.sum(c).alias(c) for c in ("churned", "retained", "won")))
    return sums.select("month_end", "churned", "retained", F.try_divide("won", F.col("churned") * F.col("retained")).alias("separation"))


def churn_model_backtest(history: DataFrame, store: ResultStore, month_ends: Sequence[dt.date] = MONTH_ENDS) -> DataFrame:
    """Score every account at each of ``month_ends`` with a model that knows only what was known then.

    The model for a month end learns from month ends at least 90 days before
    it, as only their outcomes were known. ``scores`` and, per month end, how
    well they tell churned from retained accounts (``separation``) are stored.
    """
    kinds = store.write(account_kinds(history.filter(F.col("month_end") <= F.lit(max(month_ends)))), "account_kinds")
    counts = store.write(kinds.filter("churned_90d IS NOT NULL").groupBy("month_end", *STEPS, "churned_90d").agg(F.count("*").alias("n")), "kind_counts")
    models = {
        end: learn_churn(counts.filter(F.col("month_end") <= F.lit(end - dt.timedelta(HORIZON_DAYS))).groupBy(*STEPS, "churned_90d").agg(F.sum("n").alias("n"))) for end in month_ends}
    score = F.coalesce(*(F.when(F.col("month_end") == F.lit(end), model) for end, model in models.items()))
    scores = store.write(kinds.filter(F.col("month_end").isin(list(month_ends))).select("customer_id", "month_end", score.alias("score"), "churned_90d"), "scores")
    store.write(separation(scores), "separation")
    return scores
