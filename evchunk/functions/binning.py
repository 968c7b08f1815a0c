"""Histogram bins with underflow and overflow: regular, between given edges, or one for each category.

Bin 0 holds ``x < lo``, bins 1..n the intervals ``[lo + (i-1) w, lo + i w)`` and
bin ``n + 1`` holds ``x >= hi``.  Null and NaN get a null bin and are left out of
histograms.  The bin is computed in double as ``floor((x - lo) / w) + 1``.  Uneven bins are
numbered in the same way; categories from 1, with 0 for any other value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Axis:
    """One histogram axis over column ``column``: ``n`` bins on ``[lo, hi)``."""

    column: str
    n: int
    lo: float
    hi: float
    name: str = "bin"

    @property
    def width(self) -> float:
        return (self.hi - self.lo) / self.n


def regular_bin(x, n: int, lo: float, hi: float) -> Column:
    c = (F.col(x) if isinstance(x, str) else x).cast("double")
    width = (hi - lo) / n
    inner = (F.floor((c - F.lit(float(lo))) / F.lit(float(width))) + 1).cast("bigint")
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("bigint"))
        .when(c < lo, F.lit(0).cast("bigint"))
        .when(c >= hi, F.lit(n + 1).cast("bigint"))
        .otherwise(inner)
    )


def edges_up_to(value: Column, edges: Sequence[float], before: int = 0) -> Column:
    """How many of the rising ``edges`` are at most ``value``, found by halving them; NaN is above all."""
    if not edges:
        return F.lit(before)
    middle = len(edges) // 2
    return F.when(value < F.lit(float(edges[middle])), edges_up_to(value, edges[:middle], before)).otherwise(
        edges_up_to(value, edges[middle + 1 :], before + middle + 1)
    )


@dataclass(frozen=True)
class EdgesAxis:
    """An axis of uneven bins: ``edges[i - 1] <= x < edges[i]`` is bin ``i``."""

    column: str
    edges: tuple[float, ...]
    name: str = "bin"


@dataclass(frozen=True)
class CategoryAxis:
    """An axis with one bin for each of ``categories``, in their order."""

    column: str
    categories: tuple[str | int, ...]
    name: str = "bin"


AnyAxis = Axis | EdgesAxis | CategoryAxis


def axis_bin(axis: AnyAxis) -> Column:
    """The bin of a row on ``axis``."""
    if isinstance(axis, CategoryAxis):
        return F.array_position(F.array(*map(F.lit, axis.categories)), F.col(axis.column)).cast("bigint")
    if isinstance(axis, EdgesAxis):
        value = F.col(axis.column).cast("double")
        return F.when(value.isNotNull() & ~F.isnan(value), edges_up_to(value, axis.edges)).cast("bigint")
    return regular_bin(axis.column, axis.n, axis.lo, axis.hi)


# The analysis's jet-mass axis: 20 bins of 10 GeV over [0, 200).
MASS_AXIS = Axis("AK8Puppijet0_msd", 20, 0.0, 200.0)
