"""Null-safe numeric expressions shared by every model.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so comparisons and aggregates treat it as missing."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def round1(c: Column | str) -> Column:
    """Round half to even at one decimal, as ``numpy.round(x, 1)`` does.

    ``rint(x * 10) / 10`` reproduces NumPy bit for bit (``round`` in Spark rounds
    half up on the decimal expansion, which differs on ties); adding ``0.0``
    turns ``-0.0`` into ``0.0``. ``try_divide`` needs no code that raises an
    error, which keeps long projections small enough for the JVM to compile.
    """
    return F.try_divide(F.rint(col_(c) * F.lit(10.0)), F.lit(10.0)) + F.lit(0.0)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL divisor (never an error or infinity)."""
    return F.try_divide(col_(num), col_(den))


def pct_of(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100``, NULL when ``den`` is zero or NULL."""
    return safe_div(num, den) * F.lit(100.0)


def clip(c: Column | str, bound: float) -> Column:
    """Clip to ``[-bound, bound]`` keeping NULL as NULL.

    ``least``/``greatest`` skip NULLs and would turn a missing score into the
    bound, so NULL is tested first.
    """
    x = col_(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(float(-bound))), F.lit(float(bound))))


def sum_all(cols: list[Column]) -> Column:
    """Left-to-right sum that is NULL if any operand is NULL."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def div_round_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, exactly, for integer ``num`` and positive integer ``den``."""
    rem = F.pmod(num, den)
    quotient = ((num - rem) / den).cast("bigint")
    twice = rem * F.lit(2)
    up = F.when(twice > den, F.lit(1)).when((twice == den) & (F.pmod(quotient, F.lit(2)) == 1), F.lit(1)).otherwise(F.lit(0))
    return quotient + up


def tenths(c: Column | str) -> Column:
    """A value already rounded to one decimal, as an exact whole number of tenths."""
    return F.rint(col_(c) * F.lit(10.0)).cast("bigint")


def mean_of_tenths(c: Column | str) -> Column:
    """Aggregate: exact mean of one-decimal values, rounded half-even to one decimal.

    Summing doubles gives a result that depends on the order partial sums are
    merged, and a mean of one-decimal values often sits exactly on a rounding
    tie (for example -16.25). Summing whole tenths as integers is exact and
    order-free; the final division rounds half-even in integer arithmetic.
    NULL values are skipped; no values give NULL.
    """
    n = F.count(col_(c))
    return F.when(n > 0, div_round_half_even(F.sum(tenths(c)), n).cast("double") / F.lit(10.0))


def share_r1(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half-even to one decimal, exactly (integers in, NULL for zero)."""
    return F.when(whole > 0, div_round_half_even(part * F.lit(1000), whole).cast("double") / F.lit(10.0))
