"""Exact decimal means and rounding.

Spark's ``avg`` on a decimal adds only four digits of scale before the
caller rounds, which rounds twice (50 readings of 1 among 1001 give 0.0500
and then 0.1 instead of 0.0).  These helpers divide an exact decimal sum by
an exact count, keeping 18 or more digits of scale, and round once, half away
from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_TYPE = "decimal(20,0)"


def as_decimal_sum_input(col: Column, int_input: bool) -> Column:
    """Integers are summed as decimals so the quotient stays exact."""
    return col.cast("decimal(18,0)") if int_input else col


def exact_quotient(total: Column, count: Column) -> Column:
    """total / count as a decimal; null when count is 0 or total is null."""
    return F.try_divide(total, count.cast(COUNT_TYPE))


def exact_mean(col: Column, scale: int, dtype: str, int_input: bool = False) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half away from
    zero to ``scale`` places; null when there are none."""
    x = as_decimal_sum_input(col, int_input)
    return F.round(exact_quotient(F.sum(x), F.count(x)), scale).cast(dtype)


def to_decimal(col: Column, dtype: str) -> Column:
    """Double to decimal, rounding half away from zero on the shortest
    decimal form of the double (what a database does with a float literal).
    A value too large for the type becomes null instead of failing the batch."""
    return col.try_cast(dtype)


def double_to_rounded_decimal(col: Column, scale: int, dtype: str) -> Column:
    """A double computed by division, first settled to 10 places so that
    binary noise (2.4949999999999997) does not decide a half-way case, then
    rounded half away from zero."""
    return F.round(col.try_cast("decimal(30,10)"), scale).cast(dtype)
