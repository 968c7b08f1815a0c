from pyspark.sql import functions as F

from evchunk.context import scratch_path
from evchunk.operators.chunking import load_event_store
from evchunk.operators.histogram import mass_histogram
from evchunk.streaming.jobs import run_to_table, running_histogram
from evchunk.streaming.upsert import UpsertTable


def test_stream_histogram_counts_late_rows_once_across_restarts(spark, sf001):
    store = load_event_store(spark, sf001).select(
        "dataset", "event_time", "passJson", "AK8Puppijet0_pt", "AK8Puppijet0_msd", "scale1fb"
    )
    src = scratch_path(spark, "stream-src")
    # Arrival slots out of time order: the last slot holds the oldest rows.
    slot = F.when(F.col("event_time").isNull(), 1).when(F.col("event_time") < "2026-07-01", 2).otherwise(0)
    keyed = store.withColumn("_slot", slot)
    for s in range(3):
        keyed.where(F.col("_slot") == s).drop("_slot").coalesce(1).write.mode("append").parquet(src)
    stream = lambda: spark.readStream.schema(store.schema).option("maxFilesPerTrigger", 1).parquet(src)
    target = UpsertTable(scratch_path(spark, "stream-target"), ["dataset", "bin"])
    ckpt = scratch_path(spark, "stream-ckpt")
    run_to_table(running_histogram(stream()), target, ckpt, "t1")
    run_to_table(running_histogram(stream()), target, ckpt, "t1")
    got = sorted((r["dataset"], r["bin"], r["n"]) for r in target.read(spark).collect())
    want = sorted((r["dataset"], r["bin"], r["n"]) for r in mass_histogram(store).collect())
    assert got == want


def test_compacting_the_upsert_table_keeps_current_rows(spark):
    target = UpsertTable(scratch_path(spark, "compact"), ["k"])
    target.write_batch(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), 0)
    target.write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    before = sorted(tuple(r) for r in target.read(spark).collect())
    target.compact(spark)
    assert sorted(tuple(r) for r in target.read(spark).collect()) == before == [(1, 11), (2, 20)]
    # After a restart the stream writes its newest batch again.
    target.write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    assert sorted(tuple(r) for r in target.read(spark).collect()) == before
    target.write_batch(spark.createDataFrame([(2, 21)], "k int, v int"), 2)
    assert sorted(tuple(r) for r in target.read(spark).collect()) == [(1, 11), (2, 21)]
