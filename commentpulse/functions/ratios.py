"""Rounded shares that come out identical in Spark and in other SQL engines.

``round(100 * n / total, 2)`` can land on either side of a half depending on
how an engine turns the double into decimal digits.  Rounding the scaled value
to a whole number first, then dividing by the power of ten, gives the same
double everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(n: Column, total: Column, factor: float, places: int) -> Column:
    """``factor * n / total`` rounded to ``places`` decimals; NULL when total is 0 or NULL."""
    scale = float(10 ** places)
    raw = n.cast("double") * F.lit(factor * scale) / total.cast("double")
    return F.when(total != 0, F.round(raw, 0) / F.lit(scale))


def percent(n: Column, total: Column) -> Column:
    """``100 * n / total`` rounded to 2 decimals."""
    return rounded_ratio(n, total, 100.0, 2)


def share(n: Column, total: Column, places: int = 4) -> Column:
    """``n / total`` rounded to ``places`` decimals."""
    return rounded_ratio(n, total, 1.0, places)
