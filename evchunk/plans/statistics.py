"""Statistical jobs over the event store: quantiles, distinct counts, peak fits, rebinning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.functions.predicates import num_gt, num_range
from evchunk.operators.chunking import labelled_events
from evchunk.operators.fitting import iterate_peak
from evchunk.operators.histogram import analysis_selection, rebin_min_content
from evchunk.operators.sketches import approx_distinct, approx_quantiles
from evchunk.plans.analysis import analysis_job


def approx_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jet-mass deciles per dataset over events with positive mass, for choosing bin edges."""
    store = labelled_events(spark, tables_dir)
    msd = store.where(num_gt("AK8Puppijet0_msd", 0.0)).select("dataset", "AK8Puppijet0_msd")
    q = approx_quantiles(msd, "AK8Puppijet0_msd")
    return q.select("dataset", "q", F.col("AK8Puppijet0_msd_q").alias("msd_q"))


def approx_distinct_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct physical events (runNum, lumi, evt) per dataset."""
    store = labelled_events(spark, tables_dir)
    return approx_distinct(store, ["runNum", "lumi", "evt"])


def peak_fit_iterative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each simulated sample's jet-mass peak by iterated two-sigma windows (unweighted)."""
    store = labelled_events(spark, tables_dir)
    selected = store.where(
        (F.col("runNum") == 1) & analysis_selection() & num_range("AK8Puppijet0_msd", 40.0, 201.0)
    ).select("dataset", "AK8Puppijet0_msd")
    return iterate_peak(selected, "AK8Puppijet0_msd")


def rebin_min_content_job(spark: SparkSession, tables_dir: str, min_n: int = 50) -> DataFrame:
    """Adjacent in-range mass bins of the analysis histogram merged until each holds ``min_n``."""
    hist = analysis_job(spark, tables_dir)
    return rebin_min_content(hist, min_n, n_bins=20, width=10.0)
