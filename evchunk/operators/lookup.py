"""Range lookups in the corrections table, and checks of that table.

A correction is a set of ranges ``lo <= x < hi`` (``hi`` null: no upper edge), each
with a factor, or a grid of cells with ranges in two variables.  Ranges and cells are spread over
buckets that hold about equally many, so that a lookup is an equi-join on the bucket followed by a
few comparisons, whatever their number and width.  The table of ranges is broadcast when its checked size allows; beyond that
Spark shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast
from evchunk.functions.binning import edges_up_to

# Few enough to keep the table small, enough to compare few cells per event.
BUCKETS_PER_CELL = 1
# Edges are part of the expression that finds a value's bucket.
MAX_EDGES = 512


class Bounds(NamedTuple):
    """An event column, and the columns of the lookup that hold its range (``hi`` null: no upper edge)."""

    variable: str
    lo: str
    hi: str


def ranges_of(corrections: DataFrame, corr_name: str) -> DataFrame:
    return corrections.where(F.col("corr_name") == corr_name).select("lo", "hi", "factor")


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """The same lookup without overlaps: where ranges overlap, the first by ``lo``, then ``hi``, keeps the values."""
    top = F.coalesce("hi", F.lit(float("inf")))
    before = Window.orderBy("lo", top).rowsBetween(Window.unboundedPreceding, -1)
    free_from = F.greatest("lo", F.max(top).over(before))
    return ranges.select(free_from.alias("lo"), top.alias("hi"), "factor").where("lo < hi")


def with_cell_factor(df: DataFrame, cells: DataFrame, bounds: Sequence[Bounds], out: str) -> DataFrame:
    """Attach the ``factor`` of the cell that holds an event as column ``out``; null where none does.

    A cell is a range in each of one or more variables, and no two cells overlap.  The variables
    are cut into buckets at lower edges that stand about equally far apart in the sorted edges, so that
    crowded regions get narrow buckets; an event is compared with the cells that touch its bucket.
    """
    lows = [F.col(b.lo).cast("double") for b in bounds]
    n = cells.count()
    per_variable = min(MAX_EDGES, max(1, round((BUCKETS_PER_CELL * n) ** (1 / len(bounds)))))
    shares = [i / per_variable for i in range(per_variable)]
    edges = [sorted(set(found or ())) for found in cells.agg(*[F.percentile_approx(low, shares, 10_000) for low in lows]).first()]

    names = [f"_bucket_{i}" for i in range(len(bounds))]
    highs = [F.coalesce(F.col(b.hi).cast("double"), F.lit(float("inf"))) for b in bounds]
    ends = [c.alias(f"_{side}_{i}") for side, columns in (("lo", lows), ("hi", highs)) for i, c in enumerate(columns)]
    spread = cells.select(*ends, F.col("factor").cast("double").alias(out))
    for i, name in enumerate(names):
        touched = F.sequence(edges_up_to(F.col(f"_lo_{i}"), edges[i]), edges_up_to(F.col(f"_hi_{i}"), edges[i]))
        spread = spread.where(F.col(f"_lo_{i}") < F.col(f"_hi_{i}")).withColumn(name, F.explode(touched))
    values = [F.col(b.variable).cast("double") for b in bounds]
    inside = F.lit(True)
    for i, (value, edge) in enumerate(zip(values, edges)):
        inside &= (edges_up_to(value, edge) == F.col(names[i])) & (value >= F.col(f"_lo_{i}")) & (value < F.col(f"_hi_{i}"))
    side = checked_broadcast(df.sparkSession, spread)
    return df.join(side, inside, "left").select(*df.columns, out)


def with_factor(df: DataFrame, corrections: DataFrame, corr_name: str, x: str, out: str) -> DataFrame:
    """Attach the factor of the range holding column ``x`` as column ``out``; null where none does, as for NaN."""
    ranges = disjoint_ranges(ranges_of(corrections, corr_name))
    return with_cell_factor(df, ranges, [Bounds(x, "lo", "hi")], out)


def with_grid_factor(df: DataFrame, grid: DataFrame, corr_name: str, out: str) -> DataFrame:
    """Attach the factor of correction ``corr_name`` of ``grid``, which names its own two variables."""
    cells = grid.where(F.col("corr_name") == corr_name)
    named = cells.select("x_variable", "y_variable").distinct().take(2)
    if len(named) != 1:
        raise ValueError(f"correction {corr_name!r} must name one pair of variables, not {len(named)}")
    bounds = [Bounds(named[0][f"{side}_variable"], f"{side}_lo", f"{side}_hi") for side in ("x", "y")]
    return with_cell_factor(df, cells, bounds, out)


def validate_corrections(corrections: DataFrame) -> DataFrame:
    """Per correction: its variable, ranges, overlapping pairs, gaps, open top and smallest lo.

    Overlaps are counted between ranges adjacent in ``lo`` order and every
    later range that starts before the earlier one ends; the per-correction
    range lists are small and fixed, so each correction is checked as one array.
    """
    hi_inf = F.coalesce(F.col("hi"), F.lit(float("inf")))
    per = corrections.groupBy("corr_name").agg(
        F.when(F.countDistinct("variable") == 1, F.first("variable", ignorenulls=True)).alias("variable"),
        F.count(F.lit(1)).alias("n_ranges"),
        F.max(F.col("hi").isNull().cast("int")).cast("boolean").alias("open_top"),
        F.min("lo").alias("min_lo"),
        F.array_sort(F.collect_list(F.struct(F.col("lo"), hi_inf.alias("hi")))).alias("r"),
    )
    idx = F.sequence(F.lit(0), F.size("r") - 1)
    overlaps = F.aggregate(
        F.transform(
            idx,
            lambda i: F.size(
                F.filter(
                    F.slice("r", i + 2, F.greatest(F.size("r"), F.lit(1))),
                    lambda o: (o["lo"] < F.element_at("r", i + 1)["hi"])
                    & (o["lo"] < o["hi"])
                    & (F.element_at("r", i + 1)["lo"] < F.element_at("r", i + 1)["hi"]),
                )
            ),
        ),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + v,
    )
    gaps = F.aggregate(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("r") - 1, F.lit(1))),
            lambda i: F.when(
                (F.size("r") > 1)
                & (F.element_at("r", i)["hi"] < F.element_at("r", i + 1)["lo"]),
                1,
            ).otherwise(0),
        ),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + v,
    )
    return per.select(
        "corr_name", "variable", "n_ranges",
        overlaps.alias("n_overlaps"), gaps.alias("n_gaps"),
        "open_top", "min_lo",
    )
