"""The analysis job: scan the needed columns of the event store, histogram, merge, save.

The expression form keeps every step inside the JVM: the scan reads only the
analysis columns (plus the file id and position the chunk labels need), the cut
is pushed to the Parquet reader, and the histogram is a partial aggregation in
each task followed by one small shuffle of at most (datasets x bins) rows per
task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast, scratch_path
from evchunk.errors import ColumnRequestError
from evchunk.operators.chunking import EVENT_STORE_CTE, labelled_events
from evchunk.operators.histogram import (
    ANALYSIS_COLUMNS,
    add_histograms,
    analysis_selection,
    fill_histogram,
    mass_histogram,
)
from evchunk.functions.binning import MASS_AXIS
from evchunk.sources.manifest import listed_files
from evchunk.sources.store import save_result
from evchunk.sources.tables import read_table

HIST_COLUMNS = ("dataset", "bin", "n", "sumw", "sumw2")


def check_columns(store: DataFrame, columns: Sequence[str]) -> list[str]:
    """The requested columns, after checking the list is not empty and all are stored."""
    columns = list(columns)
    if not columns:
        raise ColumnRequestError("an analysis must name at least one column")
    missing = [c for c in columns if c not in store.columns]
    if missing:
        raise ColumnRequestError(f"requested columns are not stored: {missing}")
    return columns


def run_analysis(
    store: DataFrame,
    columns: Sequence[str],
    analysis: Callable[[DataFrame], DataFrame] = mass_histogram,
) -> DataFrame:
    """Scan the named columns of ``store``, run ``analysis`` over them, return the merged result.

    Lazy: nothing runs until the result is written or collected.  ``analysis``
    is a function of DataFrames built from Spark expressions; for Python code
    run per chunk see :mod:`evchunk.plans.processors`.
    """
    cols = check_columns(store, columns)
    return analysis(store.select("dataset", *[c for c in cols if c != "dataset"]))


def ordered_hist(df: DataFrame, keys: Sequence[str] = ("dataset", "bin")) -> DataFrame:
    return df.select(*keys, "n", "sumw", "sumw2")


def run_analysis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end analysis over the store, returned lazily (nothing saved)."""
    store = labelled_events(spark, tables_dir)
    return ordered_hist(run_analysis(store, ANALYSIS_COLUMNS))


def analysis_job(spark: SparkSession, tables_dir: str, result_path: str | None = None) -> DataFrame:
    """Histogram the store and save the merged result as a table; return it read back."""
    store = labelled_events(spark, tables_dir)
    hist = ordered_hist(run_analysis(store, ANALYSIS_COLUMNS))
    path = result_path or scratch_path(spark, "analysis-result")
    return save_result(hist, path)


def save_result_job(spark: SparkSession, tables_dir: str, result_path: str | None = None) -> DataFrame:
    """Save the analysis result twice to one location (the second replaces the first)."""
    store = labelled_events(spark, tables_dir)
    hist = ordered_hist(run_analysis(store, ANALYSIS_COLUMNS))
    path = result_path or scratch_path(spark, "saved-result")
    save_result(hist, path)
    return save_result(hist, path)


def two_axis_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jet mass and jet multiplicity per dataset, after the analysis cut."""
    store = labelled_events(spark, tables_dir)
    h = fill_histogram(
        store,
        [MASS_AXIS],
        F.col("scale1fb"),
        extra_keys={"njet": F.col("nAK4PuppijetsPt30").cast("int")},
        where=analysis_selection(),
    )
    return h.select("dataset", "bin", "njet", "n", "sumw", "sumw2")


def combine_results(results: Sequence[DataFrame]) -> DataFrame:
    """Add saved histogram results of disjoint inputs; a key in one result only is kept."""
    if not results:
        raise ValueError("nothing to combine")
    union = results[0]
    for r in results[1:]:
        union = union.unionByName(r)
    return ordered_hist(add_histograms(union, ["dataset", "bin"]))


def histogram_of_files(store: DataFrame, file_ids: DataFrame) -> DataFrame:
    """The analysis histogram over the store events of the given files only."""
    ids = checked_broadcast(store.sparkSession, file_ids.select("file_id").distinct())
    return ordered_hist(mass_histogram(store.join(ids, "file_id", "left_semi")))


# The analysis histogram in SQL (DuckDB), for checking the Spark jobs.
HIST_SELECT = """
SELECT dataset,
       CAST(CASE WHEN x < 0 THEN 0 WHEN x >= 200 THEN 21 ELSE floor(x / 10) + 1 END AS BIGINT) AS bin,
       count(*) AS n, sum(w) AS sumw, sum(w * w) AS sumw2
FROM (SELECT dataset, CAST(AK8Puppijet0_msd AS DOUBLE) AS x, CAST(scale1fb AS DOUBLE) AS w
      FROM store
      WHERE passJson = 1 AND AK8Puppijet0_pt >= 450 AND NOT isnan(AK8Puppijet0_pt))
WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY 1, 2
"""

MASS_HISTOGRAM_SQL = EVENT_STORE_CTE + HIST_SELECT
