"""Null-safe arithmetic on measures and loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as a missing observation."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def relative_deviation(actual: Column | str, baseline: Column | str) -> Column:
    """(actual - baseline) / baseline; NULL when a part is NULL or the baseline is 0."""
    a, b = _col(actual), _col(baseline)
    return F.try_divide(a - b, b)
