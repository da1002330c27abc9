"""Churn propensity: a logistic-regression score for every active account.

The model looks at the accounts as they stood on a past date and learns
which of them churned in the 90 days after it; nothing from after the date
enters its inputs. The same inputs as of today then give each active
account's chance to churn in the next 90 days. Spark ML's optimiser
aggregates gradients across executors, so training scales with the cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.plans.engagement import _step_masks, unique_sessions
from churnscope.plans.features import AS_OF, customer_features

TABLES = ["customers", "plans", "support_tickets", "usage_metrics", "sessions", "product_events"]
NUMERIC = ["tenure_days", "ticket_count", "login_count", "feature_usage", "session_mins",
           "sessions", "avg_session_mins", "onboarding_depth"]


#: Days after a date within which a churn counts, and days before it whose sessions do.
HORIZON_DAYS = 90


def propensity_features(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Model inputs of every account active on ``as_of``, from rows dated before it, and whether it churned soon after."""
    day, signup, churn = F.lit(as_of), F.col("signup_date"), F.col("churn_date")
    active = tables["customers"].filter((signup.isNull() | (signup < day)) & (churn.isNull() | (churn >= day)))
    label = F.coalesce(churn < F.date_add(day, HORIZON_DAYS), F.lit(False)).cast("double")
    known = customer_features(
        active.withColumn("churn_date", F.lit(None).cast("date")), tables["plans"],
        tables["support_tickets"].filter(F.col("created_at") < day),
        tables["usage_metrics"].filter(F.last_day("month") < day), as_of)
    recent = (F.col("session_start") < day) & (F.col("session_start") >= F.date_sub(day, HORIZON_DAYS))
    s = (unique_sessions(tables["sessions"].filter(recent & F.col("customer_id").isNotNull())
                         .select("session_id", "customer_id", "duration_mins"))
         .groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration_mins").alias("avg_session_mins")))
    depth = _step_masks(tables["product_events"].filter(F.col("timestamp") < day)).select(
        "customer_id", F.bit_count("mask").alias("onboarding_depth"))
    f = (known.join(active.select("customer_id", label.alias("label")), "customer_id")
         .join(s, "customer_id", "left").join(depth, "customer_id", "left"))
    return f.select(
        "customer_id", F.coalesce("tier", F.lit("unknown")).alias("tier"), "label",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC])


def propensity_estimator(reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="tier", outputCol="tier_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["tier_ix"], outputCols=["tier_vec"]),
        VectorAssembler(inputCols=NUMERIC, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled", "tier_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])


def fit_propensity(inputs: DataFrame, reg: float = 0.01) -> PipelineModel:
    return propensity_estimator(reg).fit(inputs)


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Churn probability and a risk band (high from 0.5, medium from 0.2) per row."""
    p = vector_to_array(F.col("probability"))[1]
    return (model.transform(inputs)
            .select("customer_id", "tier", p.alias("churn_probability"))
            .withColumn("risk_band", F.when(F.col("churn_probability") >= 0.5, "high")
                        .when(F.col("churn_probability") >= 0.2, "medium").otherwise("low")))


def churn_propensity_model(tables: Mapping[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Learn from the accounts of 90 days before ``as_of``, then score those active on it."""
    # Fitting reads the inputs once per pipeline stage and per optimiser pass: materialize them once.
    history = propensity_features(tables, as_of - dt.timedelta(days=HORIZON_DAYS)).checkpoint(eager=True)
    return score(fit_propensity(history), propensity_features(tables, as_of))
