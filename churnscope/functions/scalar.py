"""Scalar column helpers.

All helpers return ``Column`` expressions, so they stay inside whole-stage
code generation. Ratios that are reported rounded are rounded from exact
integer numerators and denominators, so a tie such as 2.675 is judged on
the exact value and never on a binary approximation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

__all__ = [
    "col_of", "email_domain", "month_start",
    "round_ratio", "exact_mean",
    "clamp_scaled", "map_values", "order_position",
    "ntz_micros", "ntz_from_micros",
]

# Zone-less epoch, built from text so that no time zone takes part in the conversion.
_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_of(ts))


def ntz_from_micros(us: Column | str) -> Column:
    """The zone-less timestamp ``us`` microseconds after 1970-01-01."""
    secs = (col_of(us) / F.lit(1_000_000)).cast(T.DecimalType(18, 6))
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=secs)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Lower-cased text between the first and second '@'; '' when there is no '@'."""
    return F.lower(F.split_part(col_of(email), F.lit("@"), F.lit(2)))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(d)), "month")


def round_ratio(num: Column | str, den: Column | str, digits: int, mode: str = "half_up",
                scale: int = 1, as_double: bool = False) -> Column:
    """Exactly rounded ``num * scale / den`` for integral ``num`` and ``den``.

    ``mode`` is ``half_up`` (ties away from zero, as SQL ``ROUND`` on
    numerics) or ``half_even`` (ties to even). The result is NULL when
    ``den`` is 0 or NULL. It is a ``decimal(38, digits)``, or the nearest
    double when ``as_double`` is set.
    """
    wide = T.DecimalType(38, 0)
    n = col_of(num).cast(wide)
    d = col_of(den).cast(wide)
    r = F.abs(n) * F.lit(Decimal(scale * 10 ** digits)).cast(wide)
    ad = F.abs(d)
    rem = F.pmod(r, ad)
    # exact floor division: r - (r mod d) is a multiple of d
    q = ((r - rem) / ad).cast(wide)
    rem2 = rem * 2
    if mode == "half_up":
        bump = F.when(rem2 >= ad, 1).otherwise(0)
    elif mode == "half_even":
        bump = F.when((rem2 > ad) | ((rem2 == ad) & (F.pmod(q, F.lit(Decimal(2)).cast(wide)) == 1)), 1).otherwise(0)
    else:
        raise ValueError(f"unknown rounding mode {mode}")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    signed = ((q + bump) * sign).cast(wide)
    value = F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None))
    if as_double:
        return value.otherwise(signed.cast("double") / F.lit(float(10 ** digits)))
    step = F.lit(Decimal(1).scaleb(-digits)) if digits else F.lit(Decimal(1))
    return value.otherwise((signed.cast(T.DecimalType(38, 0)) * step).cast(T.DecimalType(38, digits)))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of decimals from their exact sum and count, carried to 18 places.

    A mean of values with two decimal places over n rows lies at least
    1 / (200 n) away from any rounding tie that it does not hit exactly, so
    18 places decide every half-up or half-even rounding to 2 places exactly.
    """
    t = col_of(total).cast(T.DecimalType(22, 2))
    c = col_of(count).cast(T.DecimalType(20, 0))
    return F.when(c > 0, t / c)


def clamp_scaled(x: Column | str, step: float = 80, lo: int = 8, hi: int = 30) -> Column:
    """``floor(x / step)`` clamped to ``[lo, hi]``; NULL stays NULL."""
    c = col_of(x)
    scaled = F.floor(c / F.lit(step))
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.greatest(F.lit(lo), F.least(F.lit(hi), scaled)).cast("int"))


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Recode values by dictionary; a value outside it gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def order_position(c: Column | str, order: Sequence[str]) -> Column:
    """1-based position of a value in a business order; 0 when absent."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), col_of(c))
