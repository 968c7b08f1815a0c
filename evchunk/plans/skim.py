"""Skims: reduced copies of the events, with the totals they were cut from.

A skim is a folder of three tables: ``events``, the selected rows and columns by dataset;
``files``, the manifest of the new sample set; and ``totals``, how many events and how much
weight each source file held before and after the selection, which normalisation needs later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import scratch_path
from evchunk.functions.predicates import num_ge
from evchunk.operators.chunking import EVENT_STORE_CTE, labelled_events
from evchunk.sources.store import replace_table, save_result, scan_store

SKIM_COLUMNS = ("runNum", "lumi", "evt", "AK8Puppijet0_pt", "AK8Puppijet0_msd", "scale1fb")


def hard_heavy_jets() -> Column:
    return num_ge("AK8Puppijet0_pt", 450.0) & num_ge("AK8Puppijet0_msd", 40.0)


def skim(events: DataFrame, selection: Column, columns: Sequence[str], sample_set: str, path: str) -> DataFrame:
    """Write the skim ``sample_set`` under ``path`` and return its totals, one row per source file.

    Selected events keep their order within each source file: they are dealt by ranges of
    (dataset, file, position), so that a large file is spread over many tasks.
    """
    spark = events.sparkSession
    order = ("dataset", "file_id", "src_entry")
    ranged = events.where(selection).select(*dict.fromkeys([*order, *columns])).repartitionByRange(*order)
    # A partition column that may be null would make the writer sort again and lose the order.
    dataset = F.coalesce("dataset", F.lit("")).alias("dataset")
    kept = ranged.withColumn("dataset", dataset).sortWithinPartitions(*order).select("dataset", *columns)
    replace_table(kept, f"{path}/events", partition_by=("dataset",))

    written = scan_store(spark, f"{path}/events").groupBy("dataset", F.col("_metadata.file_path").alias("file_path"))
    listed = written.agg(F.count(F.lit(1)).alias("n_entries")).select(F.lit(sample_set).alias("sample_set"), "dataset", "file_path", "n_entries")
    replace_table(listed, f"{path}/files")

    weight = F.col("scale1fb").cast("double")
    totals = events.groupBy("dataset", "file_id").agg(
        F.count(F.lit(1)).alias("n_in"),
        F.sum(weight).alias("sumw_in"),
        F.count(F.when(selection, 1)).alias("n_out"),
        F.coalesce(F.sum(F.when(selection, weight)), F.lit(0.0)).alias("sumw_out"),
    )
    return save_result(totals, f"{path}/totals")


def skim_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Skim events with a hard, heavy leading jet into a new sample set."""
    events = labelled_events(spark, tables_dir)
    return skim(events, hard_heavy_jets(), SKIM_COLUMNS, "skim_heavy_jets", path or scratch_path(spark, "skim"))


# What skim_job returns, in SQL (DuckDB) over the same tables.
SKIM_SQL = EVENT_STORE_CTE + """
, marked AS (
    SELECT dataset, file_id, CAST(scale1fb AS DOUBLE) AS w,
           coalesce(AK8Puppijet0_pt >= 450 AND NOT isnan(AK8Puppijet0_pt)
                    AND AK8Puppijet0_msd >= 40 AND NOT isnan(AK8Puppijet0_msd), false) AS kept
    FROM store
)
SELECT dataset, file_id, count(*) AS n_in, sum(w) AS sumw_in, count(*) FILTER (kept) AS n_out,
       coalesce(sum(w) FILTER (kept), 0) AS sumw_out
FROM marked GROUP BY 1, 2
"""
