"""Account hygiene: duplicate accounts, mail domains and the two account stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.scalar import email_domain
from churnscope.operators.common import bounded_broadcast
from churnscope.operators.graph import connected_components
from churnscope.operators.joins import join_self_band

NAME_MATCH = "exact name match"
DOMAIN_MATCH = "same domain, close signup date"


def _keyed(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "name", "email", "signup_date", "ltv", "churn_date",
        F.lower("name").alias("lname"), email_domain("email").alias("domain"))


def duplicate_accounts(customers: DataFrame, days: int = 30,
                       skip_domains: Sequence[str] = ()) -> DataFrame:
    """Pairs of likely duplicate accounts and which one to keep.

    A pair (a, b) with ``a.customer_id < b.customer_id`` matches when the
    lower-cased names are equal, or when the mail domains are equal and the
    signups are at most ``days`` apart. Instead of one join on an OR (which
    Spark can only run as a nested loop), two equi-joins produce disjoint
    sets of pairs: one on the name, and one on the domain and a signup bucket
    of ``days + 1`` days, each account of side b being offered to its own
    and both neighbouring buckets, which excludes the name matches.
    ``keep_id`` is a when ``ltv_a >= ltv_b`` (a tie keeps a, a NULL keeps b).
    ``skip_domains`` leaves out the domain rule for shared mail providers.
    """
    c = _keyed(customers)
    block = F.col("domain")
    if skip_domains:
        block = F.when(~F.col("domain").isin(list(skip_domains)), F.col("domain"))
    c = c.withColumn("block", block)
    pairs = join_self_band(c, "customer_id", "lname", "block", "signup_date", days).withColumn(
        "reason", F.when(F.col("by_exact"), F.lit(NAME_MATCH)).otherwise(F.lit(DOMAIN_MATCH)))
    return (pairs.select(
        F.col("customer_id_a").alias("id_a"), "name_a", "email_a",
        F.col("customer_id_b").alias("id_b"), "name_b", "email_b",
        F.col("domain_a").alias("domain"),
        F.col("signup_date_a").alias("signed_up_a"), F.col("signup_date_b").alias("signed_up_b"),
        F.abs(F.datediff("signup_date_b", "signup_date_a")).cast("int").alias("days_apart"),
        "ltv_a", "ltv_b", "reason",
        F.when(F.col("ltv_a") >= F.col("ltv_b"), F.col("customer_id_a"))
        .otherwise(F.col("customer_id_b")).alias("keep_id"))
        .orderBy("reason", "days_apart", "id_a", "id_b"))


def accounts_per_domain(customers: DataFrame) -> DataFrame:
    """Accounts, churned accounts and the signup span of every mail domain."""
    return (_keyed(customers).groupBy("domain").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("churn_date").alias("churned"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("last_signup")))


def duplicate_account_clusters(customers: DataFrame, days: int = 30) -> DataFrame:
    """Groups of accounts linked by duplicate pairs, merged transitively.

    The same graph as the pairs of ``duplicate_accounts``, built without
    listing every pair: accounts sharing a lower-cased name are linked to
    the group's smallest id; accounts of one domain whose signups fall in one
    ``days + 1``-day bucket are all within ``days`` of each other, so they
    too are linked to the bucket's smallest id; and two neighbouring buckets
    of a domain are linked when their closest signups are within ``days``.
    Components of these star edges equal those of the pairs. Returns
    ``customer_id``, ``cluster_id`` (smallest id) and ``cluster_size``.
    """
    c = _keyed(customers).withColumn(
        "__bucket", F.floor(F.unix_date("signup_date") / (days + 1)).cast("long"))

    name_groups = (c.groupBy("lname").agg(F.min("customer_id").alias("rep"),
                                          F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") > 1))
    name_edges = c.join(name_groups, "lname").select(F.col("customer_id").alias("src"),
                                                     F.col("rep").alias("dst"))

    buckets = c.groupBy("domain", "__bucket").agg(
        F.min("customer_id").alias("rep"), F.count(F.lit(1)).alias("n"),
        F.min("signup_date").alias("first"), F.max("signup_date").alias("last"))
    bucket_edges = (c.join(buckets.filter(F.col("n") > 1), ["domain", "__bucket"])
                    .select(F.col("customer_id").alias("src"), F.col("rep").alias("dst")))
    nxt = buckets.select("domain", (F.col("__bucket") - 1).alias("__bucket"),
                         F.col("rep").alias("next_rep"), F.col("first").alias("next_first"))
    link_edges = (buckets.join(nxt, ["domain", "__bucket"])
                  .filter(F.datediff("next_first", "last") <= days)
                  .select(F.col("rep").alias("src"), F.col("next_rep").alias("dst")))

    edges = name_edges.union(bucket_edges).union(link_edges)
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select(F.col("vertex").alias("customer_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def customer_store_reconciliation(customers: DataFrame, plans: DataFrame, docs: DataFrame) -> DataFrame:
    """Accounts whose relational row and document copy disagree or exist on one side only.

    The relational side takes its tier from the plan and ``churned`` from the
    churn date. Values compare exactly with NULL equal to NULL; a flag is
    false when a side is missing.
    """
    rel = (customers.join(bounded_broadcast(plans.select("plan_id", "tier")), "plan_id", "left")
           .select("customer_id", F.lit(True).alias("in_customers"),
                   F.col("name").alias("r_name"), F.col("tier").alias("r_tier"),
                   F.col("churn_date").isNotNull().alias("r_churned"),
                   F.col("ltv").alias("r_ltv"), F.col("country").alias("r_country")))
    doc = docs.select("customer_id", F.lit(True).alias("in_docs"),
                      F.col("name").alias("d_name"), F.col("tier").alias("d_tier"),
                      F.col("churned").alias("d_churned"), F.col("ltv").alias("d_ltv"),
                      F.col("country").alias("d_country"))
    j = rel.join(doc, "customer_id", "full")
    both = F.coalesce("in_customers", F.lit(False)) & F.coalesce("in_docs", F.lit(False))
    flags = {f"{f}_differs": both & ~F.col(f"r_{f}").eqNullSafe(F.col(f"d_{f}"))
             for f in ["name", "tier", "churned", "ltv", "country"]}
    out = j.select("customer_id",
                   F.coalesce("in_customers", F.lit(False)).alias("in_customers"),
                   F.coalesce("in_docs", F.lit(False)).alias("in_docs"),
                   *[v.alias(k) for k, v in flags.items()])
    any_diff = ~F.col("in_customers") | ~F.col("in_docs")
    for k in flags:
        any_diff = any_diff | F.col(k)
    return out.filter(any_diff)
