"""churnscope: subscription-business analytics as Spark DataFrame jobs.

The package answers churn, recurring-revenue, engagement and data-quality
questions over eight tables (plans, customers, subscriptions, support
tickets, monthly usage, account documents, sessions and product events).
Every analysis is a function from DataFrames to a DataFrame built from
Spark's own expressions, so the same code runs on a laptop or a cluster.

Layout:
    sources     table schemas, readers and the versioned result store
    functions   column-level helpers (rounding, safe ratios, domains, ...)
    operators   reusable relational building blocks (ranking, quality
                checks, sessionization, statistics, ...)
    plans       the analyses themselves, one function per report
    streaming   incremental versions of the session and event reports
    jobs        one entry point per report taking (spark, table_folder)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
