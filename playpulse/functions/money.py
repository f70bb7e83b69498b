"""Money and ratio expressions.

Amounts are summed as ``decimal(20,4)`` so totals never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,4)"


def money(c: str | Column, zero_null: bool = True) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    v = c.cast(MONEY)
    return F.coalesce(v, F.lit(0).cast(MONEY)) if zero_null else v


def money_sum(c: str | Column) -> Column:
    """Exact sum of amounts, 0 for an empty group."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """scale x num / den as a double; 0 when the divisor is 0 or missing."""
    q = F.try_divide(num.cast("double") * F.lit(float(scale)), den.cast("double"))
    return F.coalesce(F.when(den.cast("double") != 0, q), F.lit(0.0))


def pct(num: Column, den: Column) -> Column:
    return ratio(num, den, 100.0)
