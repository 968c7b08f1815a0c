"""Keeping a saved histogram result up to date as files are listed.

A version of the saved result is a folder holding two tables written together:
``hist`` (the histogram) and ``files`` (the ids of the files it counts).  An update
histograms only the store events of listed files not yet counted, adds them
to the saved rows per (dataset, bin), and writes the new ``hist`` and ``files``
side by side as the next version.  A run that stops at any point leaves the old
result with its ledger or the new one with its own, so rerunning never counts a
file twice and never loses one.  A file counts once the store holds events of it; one
that is listed before it is loaded waits for a later update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast
from evchunk.operators.histogram import add_histograms, mass_histogram
from evchunk.sources.store import current_path, new_version_path, publish, table_exists

HIST_KEYS = ("dataset", "bin")


def first_listing(manifest: DataFrame) -> DataFrame:
    """Each file's earliest listing time over all its listings."""
    return manifest.groupBy("file_id").agg(F.min("added_at").alias("first_added"))


def read_saved(spark: SparkSession, result_path: str) -> tuple[DataFrame | None, DataFrame | None]:
    if not table_exists(spark, result_path):
        return None, None
    saved = current_path(spark, result_path)
    return spark.read.parquet(f"{saved}/hist"), spark.read.parquet(f"{saved}/files")


def update_result(
    spark: SparkSession,
    store: DataFrame,
    listed: DataFrame,
    result_path: str,
) -> DataFrame:
    """Add the histogram of not-yet-counted files among ``listed`` (file_id) to the saved result."""
    hist, counted = read_saved(spark, result_path)
    todo = listed.select("file_id").distinct()
    if counted is not None:
        todo = todo.join(counted, "file_id", "left_anti")
    todo = todo.join(store.select("file_id").distinct(), "file_id", "left_semi").checkpoint(eager=True)
    n_todo = todo.count()
    new_events = store.join(checked_broadcast(spark, todo, n_todo), "file_id", "left_semi")
    new_hist = mass_histogram(new_events).select("dataset", "bin", "n", "sumw", "sumw2")
    merged = new_hist if hist is None else add_histograms(hist.unionByName(new_hist), list(HIST_KEYS))
    files = todo if counted is None else counted.unionByName(todo)
    folder = new_version_path(result_path)
    merged.write.parquet(f"{folder}/hist")
    files.write.parquet(f"{folder}/files")
    publish(spark, folder, result_path)
    return spark.read.parquet(f"{folder}/hist")
