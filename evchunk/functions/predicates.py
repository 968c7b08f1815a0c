"""Numeric comparisons that treat NaN the way NumPy does.

Spark orders NaN above every number, so ``x >= cut`` keeps NaN.  Event cuts must
drop it, and a null compares to unknown, which a filter also drops.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def not_nan(x) -> Column:
    return ~F.isnan(_c(x))


def num_ge(x, value) -> Column:
    c = _c(x)
    return (c >= value) & ~F.isnan(c)


def num_gt(x, value) -> Column:
    c = _c(x)
    return (c > value) & ~F.isnan(c)


def num_lt(x, value) -> Column:
    c = _c(x)
    return (c < value) & ~F.isnan(c)


def num_range(x, lo, hi) -> Column:
    """``lo <= x < hi``, false for NaN."""
    c = _c(x)
    return (c >= lo) & (c < hi) & ~F.isnan(c)
