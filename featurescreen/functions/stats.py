"""Small numeric expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_rounded(n: Column, total: Column, digits: int) -> Column:
    """n / total (both non-negative counts) rounded half away from zero, in exact integer arithmetic:
    floor((2 * 10^d * n + total) / (2 * total)) / 10^d, so no intermediate rounding can shift a tie."""
    scale = 10**digits
    num = n.cast("long") * F.lit(2 * scale) + total.cast("long")
    den = total.cast("long") * F.lit(2)
    # (num - num mod den) is an exact multiple of den, so the division below is exact.
    q = F.when(total > 0, (num - F.pmod(num, den)) / den)
    return q.cast("double") / F.lit(float(scale))


def smoothed(count: Column) -> Column:
    """A zero count in an occupied bin is taken as 0.5 before logarithms."""
    return F.when(count == 0, F.lit(0.5)).otherwise(count.cast("double"))


def woe(n_pos: Column, n_neg: Column, total_pos: Column, total_neg: Column) -> Column:
    """NULL where a dataset lacks one of the classes."""
    p = F.try_divide(smoothed(n_pos), total_pos.cast("double"))
    q = F.try_divide(smoothed(n_neg), total_neg.cast("double"))
    return F.ln(F.try_divide(p, q))


def bin_iv(n_pos: Column, n_neg: Column, total_pos: Column, total_neg: Column) -> Column:
    p = F.try_divide(smoothed(n_pos), total_pos.cast("double"))
    q = F.try_divide(smoothed(n_neg), total_neg.cast("double"))
    return (p - q) * F.ln(F.try_divide(p, q))


def bin_index(value: Column, cuts: Column) -> Column:
    """Number of cuts strictly below the value: bins are closed on the right, outer bins unbounded."""
    return F.size(F.filter(cuts, lambda c: c < value))


def floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integers, exact: (a - a mod b) / b has no rounding to lose."""
    a, b = a.cast("long"), b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")
