"""Weighted histograms as tables of keys and additive measures.

A histogram is a DataFrame of key columns (dataset, bin numbers, ...) and the
measures ``n`` (events), ``sumw`` (sum of weights) and ``sumw2`` (sum of squared
weights).  All three add, so histograms of disjoint inputs merge with an
ordinary ``groupBy().sum()``, which Spark runs as a partial aggregation in each
task followed by a final one after a small shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evchunk.functions.binning import MASS_AXIS, AnyAxis, Axis, axis_bin
from evchunk.functions.predicates import num_ge

MEASURES = ("n", "sumw", "sumw2")


def fill_histogram(
    df: DataFrame,
    axes: Sequence[AnyAxis],
    weight: Column,
    by: Sequence[str] = ("dataset",),
    extra_keys: Mapping[str, Column] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Bin ``df`` on ``axes`` with ``weight``; rows with a null bin are left out.

    Returns one row per non-empty key: ``*by``, extra keys, one bin column per
    axis, ``n``, ``sumw`` and ``sumw2``.
    """
    extra_keys = dict(extra_keys or {})
    if where is not None:
        df = df.where(where)
    bin_cols = [axis_bin(a).alias(a.name) for a in axes]
    keyed = df.select(
        *by,
        *[c.alias(k) for k, c in extra_keys.items()],
        *bin_cols,
        weight.cast("double").alias("_w"),
    )
    for a in axes:
        keyed = keyed.where(F.col(a.name).isNotNull())
    keys = [*by, *extra_keys.keys(), *[a.name for a in axes]]
    return keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_w").alias("sumw"),
        F.sum(F.col("_w") * F.col("_w")).alias("sumw2"),
    )


def add_histograms(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add histogram rows per key.  Associative and commutative; needs no zero value."""
    return partials.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("sumw").alias("sumw"),
        F.sum("sumw2").alias("sumw2"),
    )


def analysis_selection() -> Column:
    """The analysis cut: certified luminosity and a hard leading wide jet."""
    return (F.col("passJson") == 1) & num_ge("AK8Puppijet0_pt", 450.0)


ANALYSIS_COLUMNS = ("passJson", "AK8Puppijet0_pt", "AK8Puppijet0_msd", "scale1fb")


def mass_histogram(store: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """The analysis histogram: jet mass in 20 bins of 10 GeV, weighted by scale1fb."""
    return fill_histogram(
        store,
        [MASS_AXIS],
        F.col("scale1fb"),
        by=by,
        where=analysis_selection(),
    )


def profile_histogram(
    df: DataFrame, axis: Axis, value: str, weight: Column, by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Weighted mean of ``value`` per bin: n, sumw and mean (null when sumw is 0)."""
    keyed = df.select(
        *by, axis_bin(axis).alias(axis.name), weight.cast("double").alias("_w"),
        F.col(value).cast("double").alias("_v"),
    ).where(F.col(axis.name).isNotNull())
    agg = keyed.groupBy(*by, axis.name).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_w").alias("sumw"),
        F.sum(F.col("_w") * F.col("_v")).alias("_swv"),
    )
    return agg.select(
        *by, axis.name, "n", "sumw",
        F.when(F.col("sumw") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_swv") / F.col("sumw"))
        .alias("mean_value"),
    )


def rebin_min_content(
    hist: DataFrame, min_n: int, n_bins: int, width: float, lo: float = 0.0
) -> DataFrame:
    """Merge adjacent in-range bins per dataset until each group holds ``min_n`` events.

    Bins 1..n_bins are taken in order (absent bins count zero).  A group closes as
    soon as its count reaches ``min_n``; a last group below ``min_n`` joins the one
    before it.  Each dataset has at most ``n_bins`` rows here, so the running sums
    are over tiny groups.
    """
    # Per dataset, the in-range bins as a map (at most n_bins entries), then the
    # full run of bins 1..n_bins with absent ones counting zero.
    in_range = F.col("bin").between(1, n_bins)
    per_ds = hist.groupBy("dataset").agg(
        F.map_from_entries(
            F.collect_list(
                F.when(in_range, F.struct(F.col("bin").cast("bigint"), F.struct("n", "sumw")))
            )
        ).alias("m")
    ).select(
        "dataset",
        F.transform(
            F.sequence(F.lit(1).cast("bigint"), F.lit(n_bins).cast("bigint")),
            lambda i: F.struct(
                i.alias("bin"),
                F.coalesce(F.col("m")[i]["n"], F.lit(0)).cast("bigint").alias("n"),
                F.coalesce(F.col("m")[i]["sumw"], F.lit(0.0)).cast("double").alias("sumw"),
            ),
        ).alias("bins"),
    )
    closing = F.aggregate(
        "bins",
        F.struct(
            F.lit(0).alias("gid"),
            F.lit(0).cast("bigint").alias("acc"),
            F.array().cast("array<int>").alias("gids"),
        ),
        lambda s, b: F.struct(
            F.when(s["acc"] >= min_n, s["gid"] + 1).otherwise(s["gid"]).alias("gid"),
            (F.when(s["acc"] >= min_n, F.lit(0).cast("bigint")).otherwise(s["acc"]) + b["n"]).alias("acc"),
            F.concat(
                s["gids"],
                F.array(F.when(s["acc"] >= min_n, s["gid"] + 1).otherwise(s["gid"])),
            ).alias("gids"),
        ),
    )
    labelled = per_ds.select("dataset", "bins", closing.alias("g")).select(
        "dataset",
        F.posexplode("bins").alias("i", "b"),
        F.col("g.gids").alias("gids"),
        F.col("g.gid").alias("last_gid"),
        F.col("g.acc").alias("last_acc"),
    ).select(
        "dataset",
        F.col("b.bin").alias("bin"),
        F.col("b.n").alias("n"),
        F.col("b.sumw").alias("sumw"),
        F.element_at("gids", F.col("i") + 1).alias("gid"),
        "last_gid",
        "last_acc",
    )
    # A short last group joins the group before it, if there is one.
    gid = F.when(
        (F.col("gid") == F.col("last_gid")) & (F.col("last_acc") < min_n) & (F.col("last_gid") > 0),
        F.col("last_gid") - 1,
    ).otherwise(F.col("gid"))
    return (
        labelled.withColumn("grp", gid)
        .groupBy("dataset", "grp")
        .agg(
            F.min("bin").alias("first_bin"),
            F.max("bin").alias("last_bin"),
            F.sum("n").cast("bigint").alias("n"),
            F.sum("sumw").alias("sumw"),
        )
        .select(
            "dataset",
            (F.lit(lo) + F.lit(width) * (F.col("first_bin") - 1)).cast("double").alias("lo_edge"),
            (F.lit(lo) + F.lit(width) * F.col("last_bin")).cast("double").alias("hi_edge"),
            "n",
            "sumw",
        )
    )
