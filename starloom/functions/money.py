"""Exact money arithmetic: amounts stay decimal until the final rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(10,2)"
TOTAL = "decimal(20,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(value) -> Column:
    """Round to cents, halves away from zero (decimal ``round`` is HALF_UP)."""
    return F.round(_col(value), 2)


def growth_percent(current, previous) -> Column:
    """Signed change from ``previous`` in percent, to two places, halves away
    from zero; null without a previous value or when it is zero."""
    current, previous = _col(current), _col(previous)
    ratio = F.try_divide(current - previous, F.when(previous != 0, previous))
    return F.round(ratio * 100, 2).cast("double")


def mean_rounded(total, count, scale: int = 6, precision: int = 14) -> Column:
    """Exact mean ``total / count`` rounded to ``scale`` places, halves away
    from zero.  ``total`` is an amount sum that fits ``decimal(20,2)``; keeping
    the operands that narrow leaves 20 decimals in the quotient before the
    final rounding."""
    q = F.try_divide(_col(total).cast(TOTAL), _col(count).cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")
