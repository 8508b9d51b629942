"""Rounding to two places and exact two-place means.

Spark's ``round`` on a double rounds the value's shortest decimal text half
away from zero (1.005 -> 1.01, -1.005 -> -1.01) and keeps NaN, which is the
rule the stored NUMERIC(6,2) columns follow.

Means are computed exactly: every value is turned into whole hundredths (a
BIGINT), summed, and the quotient is rounded half away from zero with integer
arithmetic. A mean of doubles lands 0.01 off at ties, and a DECIMAL average
rounds twice (to six places, then to two).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round a double to 2 places, half away from zero; NaN and null pass through."""
    return F.round(c, 2)


def hundredths(c: Column) -> Column:
    """A value with at most two places as whole hundredths; null for null, NaN
    or a value too large for BIGINT.

    Such a value times 100 lies within float error of a whole number, so the
    nearest integer (``rint``, plain double arithmetic) is exact.
    """
    return F.when(~F.isnan(c), F.rint(c * 100).try_cast("long"))


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative whole numbers, exact to 38 digits."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def exact_mean_2dp(values: Column, nan_aware: bool = False) -> Column:
    """Aggregate expression: exact mean of ``values`` rounded half away from zero.

    ``values`` must hold numbers with at most two decimal places (or integers).
    Nulls are ignored and the mean of no values is null. With ``nan_aware`` a
    single NaN makes the mean NaN (otherwise NaN values are ignored).

    Sums of hundredths are BIGINT with an overflow check (``try_sum``); only
    the per-group totals go through DECIMAL arithmetic. A group holding values
    beyond exact range (about 9e16) falls back to the rounded double mean
    instead of failing the job.
    """
    x = values.cast("double")
    usable = F.when(~F.isnan(x), x)
    h = hundredths(usable)
    s = F.try_sum(h)
    n = F.count(h)
    n_usable = F.count(usable)
    # (2|S| + n) div (2n) is |S|/n rounded half up; the sign restores the side.
    whole = _int_div(F.abs(s.cast("decimal(38,0)")) * 2 + n, n * 2)
    exact = (F.signum(s) * whole.cast("double")) / F.lit(100.0)
    in_range = (n == n_usable) & s.isNotNull()
    mean = F.when(n_usable > 0, F.when(in_range, exact).otherwise(F.round(F.avg(usable), 2)))
    if nan_aware:
        any_nan = F.max(F.isnan(x).cast("int")) == 1
        mean = F.when(any_nan, F.lit(float("nan"))).otherwise(mean)
    return mean
