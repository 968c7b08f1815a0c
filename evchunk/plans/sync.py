"""Keeping a stored event table in line with a changing file listing.

The store is a folder of two tables.  ``events`` holds the events by dataset and load; a load
only ever adds to it.  ``files`` says which files are stored, and in which load; events of other
files or loads do not count.  A sync first adds the new files' events and then replaces ``files``,
so a stop at any point leaves the old or the new store, and kept events are never touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast, checkpointed
from evchunk.operators.chunking import DEFAULT_CHUNK_SIZE, assign_chunks
from evchunk.sources.store import append_table, read_result, replace_table, scan_store, table_exists

FILE = ["dataset", "file_id"]
FILES = "dataset string, file_id long, load string, n_events long, last_chunk int"


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """The files whose events the store holds; none if there is no store yet."""
    if table_exists(spark, f"{path}/files"):
        return read_result(spark, f"{path}/files")
    return spark.createDataFrame([], FILES)


def synced_events(spark: SparkSession, path: str) -> DataFrame:
    """The events of the files that the store holds now."""
    files = checked_broadcast(spark, stored_files(spark, path).select(*FILE, "load"))
    return scan_store(spark, f"{path}/events").join(files, [*FILE, "load"], "left_semi").drop("load")


def _load_added(spark: SparkSession, path: str, added: DataFrame, events: DataFrame, old: DataFrame, n: int) -> DataFrame:
    """Store the events of the added files and return their rows for ``files``."""
    load = f"load-{uuid.uuid4().hex}"
    used = old.groupBy("dataset").agg((F.max("last_chunk") + 1).alias("_used"))
    chunked = assign_chunks(spark, added, events, n).join(checked_broadcast(spark, used), "dataset", "left")
    number = (F.col("chunkindex") + F.coalesce("_used", F.lit(0))).cast("int")
    new = chunked.withColumn("chunkindex", number).drop("_used").withColumn("load", F.lit(load))
    append_table(new, f"{path}/events", partition_by=("dataset", "load"))
    stored = scan_store(spark, f"{path}/events", where=F.col("load") == load)
    return stored.groupBy(*FILE, "load").agg(F.count(F.lit(1)).alias("n_events"), F.max("chunkindex").alias("last_chunk"))


def sync_store(
    spark: SparkSession, path: str, listing: DataFrame, events: DataFrame, n: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Make the store under ``path`` hold exactly the events of the files in ``listing``.

    ``listing`` has ``dataset, file_id, file_seq``, one row per file.  Added files get chunk numbers above
    those in use.  Returns what became of each file: ``dataset, file_id, action, n_events``.
    """
    old = checkpointed(stored_files(spark, path))
    with_events = listing.join(events.select("file_id").distinct(), "file_id", "left_semi")
    added = checkpointed(with_events.join(old, FILE, "left_anti"))
    kept = old.join(listing, FILE, "left_semi")
    removed = old.join(listing, FILE, "left_anti")
    new = spark.createDataFrame([], FILES) if added.isEmpty() else _load_added(spark, path, added, events, old, n)
    actions = checkpointed(
        kept.select(*FILE, F.lit("kept").alias("action"), "n_events")
        .union(new.select(*FILE, F.lit("added"), "n_events"))
        .union(removed.select(*FILE, F.lit("removed"), F.lit(0).cast("long")))
    )
    if not actions.where("action <> 'kept'").isEmpty():
        replace_table(kept.unionByName(new), f"{path}/files")
    return actions
