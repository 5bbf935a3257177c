"""Exact ratio and rounding helpers.

Percentages of counts and two-decimal means of integer columns are rounded
half-up on the exact quotient. Doing this in floating point gets ties wrong
(23 of 160 is 14.375 exactly, which doubles round to 14.37), so the helpers
use integer arithmetic and only divide by 100 at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward minus infinity; null when ``b`` is 0 or null."""
    b = F.nullif(b, F.lit(0))
    return F.call_function("div", a - F.pmod(a, b), b)


def half_up_percent(n: Column, d: Column) -> Column:
    """``100 * n / d`` rounded half-up to 2 decimals, for counts ``n, d >= 0``.

    Returns a double, or null when ``d`` is 0.
    """
    n = n.cast("bigint")
    d = d.cast("bigint")
    return floor_div(F.lit(20000) * n + d, F.lit(2) * d) / F.lit(100)


def half_up_mean2(total: Column, count: Column) -> Column:
    """Mean ``total / count`` of an integer column rounded half-up (away from
    zero) to 2 decimals; null when ``count`` is 0."""
    total = total.cast("bigint")
    count = count.cast("bigint")
    magnitude = floor_div(F.lit(200) * F.abs(total) + count, F.lit(2) * count)
    return F.signum(total) * magnitude / F.lit(100)


def floor_percent(n: Column, d: Column) -> Column:
    """``floor(100 * n / d)`` as a bigint; null when ``d`` is 0."""
    return floor_div(F.lit(100) * n.cast("bigint"), d.cast("bigint"))


def ratio(n: Column, d: Column, scale: int = 1) -> Column:
    """Unrounded ``scale * n / d`` as a double; null when ``d`` is 0."""
    return F.try_divide((F.lit(scale) * n).cast("double"), d.cast("double"))
