"""Loading jobs: validate and store the relational tables and the document collections.

Loads write through ``ResultStore``: every run writes new versions, readers
see the newest committed one, so a rerun replaces earlier contents and a
stopped run never leaves a half-written table behind.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators.common import drop_copies
from churnscope.operators.quality import union_all
from churnscope.sources import schemas
from churnscope.sources.store import ResultStore
from churnscope.sources.tables import scan_csv, write_csv

# Longest allowed text per column, from the relational schema.
MAX_LENGTHS = {"name": 100, "email": 150, "country": 50, "category": 50}

# Allowed values of the enumerated columns, per table.
DOMAINS = {
    "plans": ("tier", schemas.TIERS),
    "subscriptions": ("status", schemas.STATUSES),
    "support_tickets": ("severity", schemas.SEVERITIES),
}

# Foreign keys per table: (column, parent table, parent key).
PARENTS = {
    "customers": [("plan_id", "plans", "plan_id")],
    "subscriptions": [("customer_id", "customers", "customer_id"), ("plan_id", "plans", "plan_id")],
    "support_tickets": [("customer_id", "customers", "customer_id")],
    "usage_metrics": [("customer_id", "customers", "customer_id")],
}


def _repeated(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` held by more than one row, as a one-column frame flagged ``__dup_<col>``."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1).select(col, F.lit(True).alias(f"__dup_{col}")))


def quarantine_rules(name: str, df: DataFrame, clean: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with a ``broken_rules`` array naming every declared constraint a row breaks.

    Repeated keys (and repeated customer emails) mark every row holding
    them. A reference to a parent row counts only when the parent row is
    itself clean, so parents must be validated first.
    """
    checks: list[Column] = []
    for c in schemas.NOT_NULL[name]:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    keyed = df
    keys = [schemas.KEYS[name]] + (["email"] if name == "customers" else [])
    for k in keys:
        keyed = keyed.join(_repeated(df, k), k, "left")
        checks.append(F.when(F.col(f"__dup_{k}"), F.lit(f"unique:{k}")))
    if name in DOMAINS:
        col, allowed = DOMAINS[name]
        checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(allowed), F.lit(f"domain:{col}")))
    for col, n in MAX_LENGTHS.items():
        if col in df.columns:
            checks.append(F.when(F.length(col) > n, F.lit(f"length:{col}")))
    for col, parent, pk in PARENTS.get(name, []):
        present = clean[parent].select(F.col(pk).alias(col), F.lit(True).alias(f"__has_{col}")).distinct()
        keyed = keyed.join(present, col, "left")
        checks.append(F.when(F.col(col).isNotNull() & F.col(f"__has_{col}").isNull(), F.lit(f"reference:{col}")))
    flagged = keyed.withColumn("broken_rules", F.array_compact(F.array(*checks)))
    return flagged.select(*df.columns, "broken_rules")


def load_relational_tables(tables: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Validate the five relational tables, store clean and quarantined rows, and count them.

    Tables are validated parents first (plans, customers, then the rest),
    each clean table being stored and read back before its children check
    references against it. No value is altered.
    """
    clean: dict[str, DataFrame] = {}

    def validate(name: str) -> DataFrame:
        src = tables[name]
        # The rules are evaluated once; both stored tables are cut from the materialized flags.
        flagged = quarantine_rules(name, src, clean).checkpoint(eager=True)
        bad = store.write(flagged.filter(F.size("broken_rules") > 0), f"quarantine_{name}")
        clean[name] = store.write(flagged.filter(F.size("broken_rules") == 0).drop("broken_rules"), name)
        return (src.agg(F.count(F.lit(1)).alias("rows_read"))
                .crossJoin(bad.agg(F.count(F.lit(1)).alias("rows_quarantined")))
                .select(F.lit(name).alias("table_name"), "rows_read", "rows_quarantined",
                        (F.col("rows_read") - F.col("rows_quarantined")).alias("rows_written")))

    # Parents first; the three child tables only depend on clean plans and customers.
    summary = [validate("plans"), validate("customers")]
    children = [n for n in schemas.RELATIONAL if n not in ("plans", "customers")]
    with ThreadPoolExecutor(max_workers=len(children)) as pool:
        summary += list(pool.map(validate, children))
    return union_all(summary)


def load_document_collections(collections: Mapping[str, DataFrame], store: ResultStore) -> DataFrame:
    """Store each document collection once per id and count the copies dropped.

    Rows sharing an id are exact copies; nothing else is filtered, and
    values are stored unchanged.
    """
    def load_one(name: str) -> DataFrame:
        src = collections[name]
        written = store.write(drop_copies(src, schemas.KEYS[name]), name)
        return (src.agg(F.count(F.lit(1)).alias("rows_read"))
                .crossJoin(written.agg(F.count(F.lit(1)).alias("rows_written")))
                .select(F.lit(name).alias("collection"), "rows_read",
                        (F.col("rows_read") - F.col("rows_written")).alias("copies_dropped"),
                        "rows_written"))

    # The collections are independent: their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(schemas.DOCUMENTS)) as pool:
        summary = list(pool.map(load_one, schemas.DOCUMENTS))
    return union_all(summary)


def snapshot_from_features(features: DataFrame) -> DataFrame:
    """The flat customer snapshot: one row per customer, MRR at the plan's list price."""
    return features.select(
        "customer_id", "name", "email", "tier", "signup_date", "churn_date", "country", "ltv",
        F.col("monthly_price").alias("mrr"), "login_count", "feature_usage", "session_mins",
        "ticket_count", "churned", "tenure_days")


def customer_snapshot_csv(spark: SparkSession, features: DataFrame, store: ResultStore) -> DataFrame:
    """Write the snapshot as a headered CSV folder and read it back with the declared schema.

    NULL is an empty field and booleans are written True/False; text is
    quoted where needed (RFC 4180 doubling of quotes), never trimmed, so the
    rows read back equal the rows written.
    """
    snap = snapshot_from_features(features)
    as_text = {c: F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False"))
               for c, t in zip(snap.columns, snap.schema) if isinstance(t.dataType, T.BooleanType)}
    path = store.version_path("customer_snapshot_csv")
    write_csv(snap.withColumns(as_text), path)
    return scan_csv(spark, path, schemas.CUSTOMER_SNAPSHOT)
