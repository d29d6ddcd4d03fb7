"""Exact decimal rounding, half away from zero.

Reports round ratios of integer counts and sums.  Rounding the double quotient
misrounds ties (0.125 may be stored as 0.12499999) and differs between engines,
so these helpers round the exact rational value n / d with integer arithmetic:

    q = (2 * |n| * 10^k + |d|) div (2 * |d|)   then   sign * q / 10^k

The arithmetic runs after aggregation, on one row per group, so its cost does
not grow with the number of flights.  ``wide=True`` switches to DECIMAL(38, 0)
for products that could overflow 64 bits (sums of sums at very large scale).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int(c, wide: bool) -> Column:
    c = c if isinstance(c, Column) else F.lit(c)
    return c.cast(_WIDE if wide else "bigint")


def ratio_round(n, d, k: int, wide: bool = True) -> Column:
    """n / d rounded half away from zero to k decimals, as a double.

    NULL when n or d is NULL or d is 0.  n and d must be integral.
    """
    n_ = _int(n, wide)
    d_ = _int(d, wide)
    scale = 10 ** k
    a = F.abs(n_) * F.lit(2 * scale).cast(_WIDE if wide else "bigint") + F.abs(d_)
    q = F.call_function("div", a, F.abs(d_) * 2)
    negative = (n_ < 0) != (d_ < 0)
    value = q.cast("double") / F.lit(float(scale))
    signed = F.when(negative & (q > 0), -value).otherwise(value)
    return F.when(d_ != 0, signed)


def mean_round(col, k: int = 2) -> Column:
    """Aggregate: mean of the non-NULL integer values of col, rounded exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return ratio_round(F.sum(c), F.count(c), k)


def pct_round(count, total, k: int = 2) -> Column:
    """100 * count / total rounded exactly; NULL when total is 0."""
    c = count if isinstance(count, Column) else F.lit(count)
    return ratio_round(c.cast(_WIDE) * 100, total, k)


def pct_or_zero(count, total, k: int = 2) -> Column:
    """Like pct_round but 0.0 on a zero denominator."""
    return F.coalesce(pct_round(count, total, k), F.lit(0.0))


def scaled_int(value: Column, k: int) -> Column:
    """An already rounded k-decimal double back to its exact integer numerator."""
    return F.round(value * F.lit(float(10 ** k))).cast("bigint")


def round_half_away(value: Column, k: int) -> Column:
    """Round a double half away from zero (Spark's ROUND uses HALF_UP on the decimal text)."""
    return F.round(value, k)
