"""Ratios as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator * 100 / denominator`` rounded to 2 places, halves up, NULL on 0.

    Computed exactly in integers, so ties never depend on floating point:
    ``(n * 20000 + d) div (2 * d) / 100``. Both inputs are non-negative counts.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    d = F.nullif(d, F.lit(0))
    top = n * F.lit(20000) + d
    bottom = F.lit(2) * d
    # top - top % bottom is a multiple of bottom, so the division below is exact.
    hundredths = (top - top % bottom) / bottom
    return (hundredths / F.lit(100.0)).cast("double")


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded ``numerator / denominator``; NULL when either is 0 or NULL (a blank count)."""
    n, d = _col(numerator), _col(denominator)
    return F.when((n != 0) & (d != 0), n.cast("double") / d.cast("double"))
