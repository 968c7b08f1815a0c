import pytest
from pyspark.sql import functions as F

from evchunk.context import scratch_path
from evchunk.sources import store
from evchunk.plans.incremental import update_result
from evchunk.sources.store import (
    append_table, older_versions, read_result, replace_table, scan_store, stage_table, table_exists,
)


def test_failed_replace_keeps_old_table(spark):
    path = scratch_path(spark, "replace")
    replace_table(spark.range(3), path)
    bad = spark.range(5).select(F.assert_true(F.col("id") < 2).alias("x"))
    with pytest.raises(Exception):
        replace_table(bad, path)
    assert read_result(spark, path).count() == 3


def test_dataset_named_like_a_number_stays_a_string(spark):
    path = scratch_path(spark, "numeric-dataset")
    df = spark.createDataFrame([("007", 1)], "dataset string, v int")
    replace_table(df, path, partition_by=("dataset",))
    got = scan_store(spark, path).first()
    assert got["dataset"] == "007"


def test_scan_merges_schemas_of_separate_writes(spark):
    path = scratch_path(spark, "two-writes")
    append_table(spark.createDataFrame([("a", 1.0)], "dataset string, x double"), path, partition_by=("dataset",))
    append_table(spark.createDataFrame([("b", 2.0)], "dataset string, y double"), path, partition_by=("dataset",))
    rows = {r["dataset"]: (r["x"], r["y"]) for r in scan_store(spark, path).collect()}
    assert rows == {"a": (1.0, None), "b": (None, 2.0)}


def test_a_reader_at_any_step_of_a_replace_gets_a_whole_table(spark, monkeypatch):
    path = scratch_path(spark, "watched")
    replace_table(spark.range(3), path)
    early = read_result(spark, path)
    seen = []

    def watched(function):
        def run(*args):
            seen.append(scan_store(spark, path).count())
            out = function(*args)
            seen.append(scan_store(spark, path).count())
            return out

        return run

    monkeypatch.setattr(store, "stage_table", watched(store.stage_table))
    monkeypatch.setattr(store, "publish", watched(store.publish))
    replace_table(spark.range(5), path)
    assert seen == [3, 3, 3, 5]
    # A table opened before the replace can still be read to its end.
    assert early.count() == 3
    assert [spark.read.parquet(old).count() for old in older_versions(spark, path)] == [3]


def test_a_stop_before_publishing_leaves_the_old_table(spark):
    path = scratch_path(spark, "stopped")
    replace_table(spark.range(3), path)
    stage_table(spark.range(5), path)
    assert scan_store(spark, path).count() == 3
    replace_table(spark.range(7), path)
    assert scan_store(spark, path).count() == 7


def test_replacing_and_adding_to_a_table_written_by_other_means(spark):
    path = scratch_path(spark, "plain")
    spark.range(2).write.parquet(path)
    assert table_exists(spark, path) and scan_store(spark, path).count() == 2
    replace_table(spark.range(4), path)
    append_table(spark.range(1), path)
    assert scan_store(spark, path).count() == 5
    assert not table_exists(spark, path + "-absent")


def test_events_that_come_after_their_listing_are_counted_once(spark):
    path = scratch_path(spark, "late-events")
    listed = spark.createDataFrame([(1,), (2,)], "file_id long")
    events = spark.createDataFrame(
        [("a", f, 1, 500.0, 15.0, 1.0) for f in (1, 1, 2)],
        "dataset string, file_id long, passJson int, AK8Puppijet0_pt double, AK8Puppijet0_msd double, scale1fb double",
    )
    counts = [
        update_result(spark, events.where(F.col("file_id") <= loaded), listed, path).agg(F.sum("n")).first()[0]
        for loaded in (1, 2, 2)
    ]
    assert counts == [2, 3, 3]
