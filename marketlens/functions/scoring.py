"""Z-scores and the anomaly flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 3.0


def finite_or_null(x: Column) -> Column:
    """``x`` when it is a finite double, else NULL (NaN and infinities drop out)."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def price_zscore(price: Column, mean: Column, deviation: Column) -> Column:
    """(price - mean) / deviation.

    NULL when any input is NULL, the deviation is 0, or the result is not
    finite, so a flat window never raises a division error under ANSI mode.
    The tick is part of its own baseline, which bounds the score by
    (n - 1) / sqrt(n) for n priced ticks in the window.
    """
    ratio = F.when(deviation != F.lit(0.0), (price - mean) / deviation)
    return finite_or_null(ratio)


def anomaly_flag(z: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when ``|z| >= threshold``; false, never NULL, when ``z`` is NULL."""
    return F.coalesce(F.abs(z) >= F.lit(float(threshold)), F.lit(False))
