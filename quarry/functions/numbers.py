"""Arithmetic helpers that keep division by zero and rounding explicit.

ANSI mode makes plain division raise on zero; these use ``try_divide`` so a zero or NULL
divisor yields NULL, as the feature definitions require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den; NULL when either is NULL or den is 0."""
    return ratio(num, den) * F.lit(100.0)


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals with halves to even, scaling as NumPy does
    (``bround`` works on the exact decimal value and differs on binary halves)."""
    scale = float(10**places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def round_half_up(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero (SQL ``round``)."""
    return F.round(_c(col), places)
