"""Reference SQL kept beside the reports.

Each ``<report>.sql`` file in this folder states in plain SQL (DuckDB
dialect, over the raw tables as views named after them) what the report of
the same name returns. The SQL uses the simplest form of each query, such as
global windows and OR joins, so that it checks the scalable Spark plans
independently.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL."""
    folder = resources.files("churnscope.plans")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
