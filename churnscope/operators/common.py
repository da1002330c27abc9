"""Small building blocks: copy removal, bounded broadcasts and null-safe joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def drop_copies(df: DataFrame, key: str, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``key`` where rows sharing a key are exact copies.

    Spark removes copies map-side before the shuffle on ``key``, so each
    copy crosses the network at most once per partition. Rows already dealt
    out by columns, which copies share as well, need no shuffle when these
    are given as ``dealt_by``.
    """
    return df.dropDuplicates([*dealt_by, key])


# Rows that one task should get when rows are dealt out by a key that few rows share.
TASK_ROWS = 2**20


def deal_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``key`` over so many tasks that each gets about ``TASK_ROWS``.

    Grouping by a nearly unique key merges next to nothing before the
    shuffle, and what it then holds grows with the rows of a task. After this
    call it happens in place, so its memory doesn't depend on the table's size.
    """
    tasks = math.ceil(rows / TASK_ROWS)
    return df.repartition(tasks, key) if tasks > 1 else df


# Largest optimizer size estimate, in bytes, that is broadcast without counting rows (Spark's own
# default threshold for automatic broadcasts).
BROADCAST_BYTES_LIMIT = 10 * 1024 * 1024
# Spark takes rows of unknown size for some 2**63 bytes; no real table comes near this.
UNKNOWN_BYTES = 2**55


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate, which for a stored table is the size of its files; None if unknown."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    return size if size < UNKNOWN_BYTES else None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; otherwise return it unchanged.

    The optimizer's size estimate (file sizes for scans, an upper bound
    through aggregations) is checked first, which costs no job; when it is
    above ``max_bytes`` or unknown, the rows are counted, reading at most
    ``max_rows + 1`` of them. Above both bounds Spark plans a shuffle join.
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` with NULL equal to NULL, keeping one copy of the keys."""
    if not cols:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select([F.col(c).alias(f"__r_{c}") for c in cols] +
                     [F.col(c) for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__r_{c}"))
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (an uncorrelated scalar subquery) to every row.

    The one-row side is a global aggregate, so broadcasting it is bounded.
    """
    return df.crossJoin(F.broadcast(one_row))


def complete_categories(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per listed category, in list order, with NULLs where ``df`` has none.

    Categories that are not listed are dropped, like a pandas reindex.
    """
    spark = df.sparkSession
    dim = spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{col} string, __order int")
    return (F.broadcast(dim).join(df, on=col, how="left")
            .orderBy("__order").drop("__order"))
