"""Exact money arithmetic and rounding as Catalyst expressions.

Money columns hold two-decimal values in doubles. Summing doubles makes the result depend on
the order of the rows, hence on partitioning. Here money is turned into whole cents (``long``)
before any sum, so sums are exact and the same for every partitioning; means are rounded by
integer arithmetic, halves away from zero, which is exact too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """A two-decimal money value as whole cents (``long``); null stays null."""
    return F.round(col_of(c) * 100).cast("long")


def from_cents(c: Column | str) -> Column:
    """Whole cents back to a money double."""
    return col_of(c).cast("double") / 100.0


def div_round_half_away(num: Column | str, den: Column | str) -> Column:
    """Integer ``num / den`` rounded to an integer, halves away from zero (``den`` > 0)."""
    n, d = col_of(num).cast("long"), col_of(den).cast("long")
    x = F.abs(n) * 2 + d
    y = d * 2
    # floor(x / y) with integer arithmetic only: (x - x mod y) is an exact multiple of y.
    magnitude = ((x - F.pmod(x, y)) / y).cast("long")
    return F.when(d > 0, F.signum(n).cast("long") * magnitude)


def mean_cents_rounded(sum_cents: Column | str, count: Column | str) -> Column:
    """Mean of money values given their sum in cents, rounded to a cent, halves away from zero."""
    return from_cents(div_round_half_away(sum_cents, count))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    n, d = col_of(num), col_of(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 × part / whole, unrounded, null when whole is 0."""
    return safe_div(col_of(part) * 100.0, whole)
