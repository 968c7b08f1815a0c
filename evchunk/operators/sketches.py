"""Mergeable sketches: approximate quantiles and distinct counts per group.

Both are partial aggregations: each task builds a small sketch per group and
the sketches merge after the shuffle, so a dataset holding a third of all
events costs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_quantiles(
    df: DataFrame, value: str, by: Sequence[str] = ("dataset",), qs: Sequence[float] = DECILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, ``value`` at each quantile in ``qs``; rank error at most about n / accuracy.

    Every returned value is one of the group's values.  Nulls are ignored;
    filter NaN out first.
    """
    agg = df.groupBy(*by).agg(
        F.percentile_approx(F.col(value), list(qs), accuracy).alias("_q")
    )
    return agg.select(
        *by,
        F.posexplode("_q").alias("_i", "_v"),
    ).select(
        *by,
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("_v").cast("double").alias(f"{value}_q"),
    )


def approx_distinct(df: DataFrame, key: Sequence[str], by: Sequence[str] = ("dataset",), rsd: float = 0.01) -> DataFrame:
    """Per group, an estimate of the number of distinct ``key`` tuples (HyperLogLog++)."""
    return df.groupBy(*by).agg(
        F.approx_count_distinct(F.struct(*key), rsd=rsd).cast("bigint").alias("n_distinct_est")
    )
