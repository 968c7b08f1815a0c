"""Streaming versions of the analysis histogram, the run monitor and the record table.

All three are stateful aggregations without a watermark: state is kept for
every key, so a row is counted whenever it arrives, however late.  State and
progress live in the checkpoint location, so a restarted query resumes where
it stopped and counts each input row once.  The sink upserts each batch's
changed keys (output mode ``update``) into an :class:`UpsertTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evchunk.functions.binning import MASS_AXIS, axis_bin
from evchunk.operators.histogram import analysis_selection
from evchunk.streaming.upsert import UpsertTable


def running_histogram(events: DataFrame) -> DataFrame:
    """The analysis histogram as a streaming aggregation over arriving store rows."""
    keyed = events.where(analysis_selection()).select(
        "dataset", axis_bin(MASS_AXIS).alias("bin"), F.col("scale1fb").cast("double").alias("w")
    ).where(F.col("bin").isNotNull())
    return keyed.groupBy("dataset", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("sumw"), F.sum(F.col("w") * F.col("w")).alias("sumw2")
    )


def running_run_lumi(events: DataFrame) -> DataFrame:
    """Recorded and certified counts and time range per data (runNum, lumi), as events arrive."""
    return events.where(F.col("runNum") != 1).groupBy("runNum", "lumi").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("passJson") == 1, 1)).alias("n_certified"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def running_current_records(records: DataFrame) -> DataFrame:
    """Current record per (dataset, chunkindex, column) and records seen, as records arrive.

    The current record is the greatest (written_at, record_id).
    """
    best = F.max(F.struct("written_at", "record_id", F.col("data.size").alias("size")))
    return records.groupBy("dataset", "chunkindex", "column").agg(
        best.alias("_cur"), F.count(F.lit(1)).alias("n_records")
    ).select(
        "dataset", "chunkindex", "column",
        F.col("_cur.record_id").alias("record_id"),
        F.col("_cur.written_at").alias("written_at"),
        F.col("_cur.size").alias("size"),
        "n_records",
    )


def run_to_table(aggregated: DataFrame, target: UpsertTable, checkpoint: str, name: str) -> None:
    """Run a streaming aggregation over everything available now, upserting into ``target``."""
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(target.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
