"""Corrections of copied data: tiers on activity rows, and account documents that drifted from the accounts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.common import bounded_broadcast, deal_by_key, drop_copies
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore

#: Activity collections and the column that says when a row happened.
ACTIVITY_TIMES = {"sessions": "session_start", "product_events": "timestamp"}
DOCUMENT_FIELDS = ["name", "tier", "signup_date", "churned", "ltv", "country"]


def held_tiers(days: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Tier that an account held on each of ``days`` (distinct ``customer_id``, ``day``); days without a subscription are left out.

    Of the subscriptions that cover a day, the latest counts. Those that start
    and end on the same days are reduced to the latest before they meet days.
    """
    known = subscriptions.filter("customer_id IS NOT NULL").join(bounded_broadcast(plans.select("plan_id", "tier")), "plan_id", "left")
    periods = known.groupBy("customer_id", "start_date", "end_date").agg(F.max(F.struct("start_date", "subscription_id", "tier")).alias("latest"))
    covers = (F.col("start_date") <= F.col("day")) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("day")))
    return days.join(periods, "customer_id").filter(covers).groupBy("customer_id", "day").agg(F.max("latest").alias("latest")).select(
        "customer_id", "day", F.col("latest.tier").alias("held_tier"))


def correct_activity_tiers(tables: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Store sessions and events with the tier that the account held at that moment, and count logged against held tiers.

    A row whose account held no known tier that day keeps its logged one.
    Tiers are looked up once per account and day and stored as
    ``held_tiers``. A busy account's rows meet them day by day, so they spread
    over many tasks. Only the columns that this needs take part; what was
    found is stored by row key as ``<collection>_tiers``. Whole rows are thus
    shuffled once, by their key, to drop copies and to take over their tier.
    """
    days = [tables[name].filter("customer_id IS NOT NULL").select("customer_id", F.to_date(time).alias("day")) for name, time in ACTIVITY_TIMES.items()]
    held = store.write(held_tiers(reduce(DataFrame.union, days).distinct(), tables["subscriptions"], tables["plans"]), "held_tiers")
    counts = []
    for name, time in ACTIVITY_TIMES.items():
        rows, key = tables[name], schemas.KEYS[name]
        n = rows.count()
        logged = rows.select(key, "customer_id", F.to_date(time).alias("day"), F.col("tier").alias("logged_tier"))
        tiers = store.write(drop_copies(deal_by_key(logged, key, n), key).join(held, ["customer_id", "day"], "left").drop("day"), f"{name}_tiers")
        found = deal_by_key(tiers.filter("held_tier IS NOT NULL").select(key, "held_tier"), key, n)
        store.write(drop_copies(deal_by_key(rows, key, n), key).join(found, key, "left")
                    .withColumn("tier", F.coalesce("held_tier", "tier")).select(rows.columns), name)
        per_account = tiers.groupBy("logged_tier", "held_tier", "customer_id").agg(F.count("*").alias("n"))
        counts.append(per_account.groupBy(F.lit(name).alias("collection"), "logged_tier", "held_tier").agg(
            F.sum("n").alias("row_count"), F.count("customer_id").alias("customers")))
    return reduce(DataFrame.union, counts)


def account_documents(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """The document that each account should have."""
    return customers.join(bounded_broadcast(plans.select("plan_id", "tier")), "plan_id", "left").withColumn(
        "churned", F.col("churn_date").isNotNull()).select("customer_id", *DOCUMENT_FIELDS)


def document_changes(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """What to insert, update or delete to turn the ``stored`` documents into the ``wanted`` ones, and the fields that an update changes."""
    both = wanted.alias("w").join(stored.alias("s"), F.col("w.customer_id") == F.col("s.customer_id"), "full")
    differs = F.array_compact(F.array(*(F.when(~F.col(f"w.{f}").eqNullSafe(F.col(f"s.{f}")), F.lit(f)) for f in DOCUMENT_FIELDS)))
    action = F.when(F.col("s.customer_id").isNull(), "insert").when(F.col("w.customer_id").isNull(), "delete").otherwise("update")
    changes = both.select(F.coalesce("w.customer_id", "s.customer_id").alias("customer_id"), action.alias("action"), differs.alias("changed"))
    return changes.filter("action <> 'update' OR size(changed) > 0").withColumn(
        "changed", F.when(F.col("action") == "update", F.col("changed")).otherwise(F.array().cast("array<string>")))


def sync_account_documents(customers: DataFrame, plans: DataFrame, stored: DataFrame, store: ResultStore) -> DataFrame:
    """Store the account documents as the accounts say they should be, and return what had to change in the ``stored`` ones.

    The list of changes is stored first, then the collection as a new version
    that readers see only when it is complete. A run that is started again
    after a stop keeps what it had stored and adds what is missing.
    """
    wanted = account_documents(customers, plans)
    changes = store.write(document_changes(wanted, stored), "document_changes")
    store.write(wanted, "customer_docs")
    return changes
