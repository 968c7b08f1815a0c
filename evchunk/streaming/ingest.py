"""Loading event files into the event store as they are listed.

A ledger, one row per listed file, hands out chunk numbers.  Each batch of the listing first adds its
files to the ledger, in one step that happens wholly or not at all, and then writes their events.  A
batch that is repeated after a stop finds its files in the ledger, keeps their numbers and writes the
same events over what it had written, so no number is skipped or given twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evchunk.operators.chunking import DEFAULT_CHUNK_SIZE, DEFAULT_SAMPLE_SET, label_events
from evchunk.sources.manifest import file_event_counts
from evchunk.sources.store import read_result, replace_table, scan_store, table_exists

LEDGER = "file_id, dataset, first_chunk, n_chunks, n_events, dense, batch".split(", ")


class StreamIngest:
    """Event store at ``store_path``, fed by a stream of listing rows (``sample_set, dataset, file_id, added_at``).

    ``read_events`` returns the events of the files in a table with ``file_id``, so that a batch reads
    only its own files.  Rows must arrive in the order of ``added_at``; within a batch, ties go by
    ``file_id``.  A file is loaded when first listed; one without events then takes no number.
    """

    def __init__(
        self,
        store_path: str,
        ledger_path: str,
        read_events: Callable[[DataFrame], DataFrame],
        sample_set: str = DEFAULT_SAMPLE_SET,
        n: int = DEFAULT_CHUNK_SIZE,
    ):
        if n < 1:
            raise ValueError("chunk size must be at least 1")
        self.store_path, self.ledger_path, self.read_events = store_path, ledger_path, read_events
        self.sample_set, self.n = sample_set, n

    def write_batch(self, listing: DataFrame, batch_id: int) -> None:
        spark = listing.sparkSession
        known = read_result(spark, self.ledger_path) if table_exists(spark, self.ledger_path) else None
        if known is None or known.where(F.col("batch") == batch_id).isEmpty():
            new = self._numbered(listing, known).withColumn("batch", F.lit(batch_id).cast("bigint")).select(*LEDGER)
            replace_table(new if known is None else known.unionByName(new), self.ledger_path)
        files = read_result(spark, self.ledger_path).where((F.col("batch") == batch_id) & (F.col("n_events") > 0))
        if files.isEmpty():
            return
        events = label_events(spark, files, self.read_events(files), self.n)
        (
            events.withColumn("_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch", "dataset")
            .parquet(self.store_path)
        )

    def _numbered(self, listing: DataFrame, known: DataFrame | None) -> DataFrame:
        """The batch's new files with their first chunk numbers, which follow those in the ledger."""
        files = listing.where(F.col("sample_set") == self.sample_set).groupBy("file_id").agg(
            F.min(F.struct("added_at", "dataset")).alias("_first")
        ).select("file_id", "_first.*")
        if known is not None:
            files = files.join(known, "file_id", "left_anti")
        counts = file_event_counts(self.read_events(files))
        files = files.join(counts, "file_id", "left").withColumn("n_events", F.coalesce("n_found", F.lit(0)))
        before = Window.partitionBy("dataset").orderBy("added_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
        files = (
            files.withColumn("n_chunks", F.expr(f"(n_events + {self.n} - 1) div {self.n}"))
            .withColumn("first_chunk", F.coalesce(F.sum("n_chunks").over(before), F.lit(0)))
            .withColumn("dense", F.coalesce((F.col("min_entry") == 0) & (F.col("max_entry") == F.col("n_found") - 1), F.lit(True)))
        )
        if known is None:
            return files
        taken = known.groupBy("dataset").agg(F.sum("n_chunks").alias("_taken"))
        return files.join(taken, "dataset", "left").withColumn(
            "first_chunk", F.col("first_chunk") + F.coalesce("_taken", F.lit(0))
        )

    def stored_chunks(self, spark: SparkSession) -> DataFrame:
        """One row per chunk in the store: ``dataset, chunkindex, file_id, n_events``."""
        stored = scan_store(spark, self.store_path)
        return stored.groupBy("dataset", "chunkindex", "file_id").agg(F.count(F.lit(1)).alias("n_events"))

    def files_without_events(self, spark: SparkSession) -> DataFrame:
        """Listed files that had no events when their turn came."""
        return read_result(spark, self.ledger_path).where("n_events = 0").select("dataset", "file_id")
