"""Window shapes over short ordered series (one row per month or per group).

These helpers order a series that has already been aggregated, such as one
row per calendar month; they must not be used on per-customer rows, which
need ``ranking.ordered_prefix`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from churnscope.functions.scalar import round_ratio


def lag_growth(value: str, order: str, digits: int = 2) -> tuple[Column, Column]:
    """Previous row's value and the half-up percent change from it (NULL on a 0 or missing previous)."""
    prev = F.lag(value).over(Window.orderBy(order))
    return prev, round_ratio(F.col(value) - prev, prev, digits, "half_up", scale=100)


def rolling_ratio(num: str, den: str, order: str, rows: int = 3, digits: int = 2) -> Column:
    """100 * sum(num) / sum(den) over the current and ``rows - 1`` preceding rows, half up."""
    frame = Window.orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return round_ratio(F.sum(num).over(frame), F.sum(den).over(frame), digits, "half_up", scale=100)


def running_total(value: str, order: str) -> Column:
    """Running sum in row order."""
    return F.sum(value).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
