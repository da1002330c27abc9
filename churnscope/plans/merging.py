"""Merging accounts that were registered again into one, with everything that belongs to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.scalar import email_domain
from churnscope.operators.common import bounded_broadcast, drop_copies
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore

#: Tables whose rows belong to an account, and the name under which moved rows are counted.
OWNED = {"subscriptions": "subscriptions", "support_tickets": "tickets", "usage_metrics": "usage_rows", "sessions": "sessions", "product_events": "events"}


def absorbed_accounts(customers: DataFrame) -> DataFrame:
    """Accounts to give up (``customer_id``) and the one that takes their place (``keep_id``).

    Accounts are the same when their lower-cased names and their mail domains
    are equal. The one with the highest lifetime value stays, NULL being the
    lowest and ties going to the smallest id. As every account is in one
    group only, no ``keep_id`` is itself given up.
    """
    keyed = customers.select("customer_id", "ltv", F.lower("name").alias("known_as"), email_domain("email").alias("domain"))
    best = F.max(F.struct(F.col("ltv"), (-F.col("customer_id")).alias("least"))).alias("best")
    groups = keyed.groupBy("known_as", "domain").agg(best, F.count("*").alias("n")).filter("n > 1").select("known_as", "domain", (-F.col("best.least")).alias("keep_id"))
    return keyed.join(groups, ["known_as", "domain"]).filter("customer_id <> keep_id").select("customer_id", "keep_id")


def merge_duplicate_accounts(tables: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Store all tables with absorbed accounts replaced by the kept one, and count what moved from each.

    ``customers`` loses the absorbed accounts; the other tables keep every
    row (copies of a session or event once) and all values but the replaced
    ids. The map of absorbed accounts is stored too, so that later loads can
    be led the same way. Rows are counted per account before they meet the
    map, which is broadcast only when small.
    """
    merged = store.write(absorbed_accounts(tables["customers"]), "absorbed_accounts")
    lookup = bounded_broadcast(merged)
    store.write(tables["customers"].join(lookup, "customer_id", "left_anti"), "customers")
    result = merged
    for name, counted in OWNED.items():
        rows = drop_copies(tables[name], schemas.KEYS[name]) if name in schemas.DOCUMENTS else tables[name]
        moved = rows.join(lookup, "customer_id", "left").withColumn("customer_id", F.coalesce("keep_id", "customer_id"))
        store.write(moved.select(rows.columns), name)
        counts = rows.join(lookup, "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias(counted))
        result = result.join(counts, "customer_id", "left")
    return result.fillna(0, list(OWNED.values()))
