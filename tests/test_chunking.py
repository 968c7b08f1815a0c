import pytest
from pyspark.sql import functions as F

from evchunk.errors import SchemaError
from evchunk.operators.chunking import assign_chunks, event_store, rechunk


def _manifest(spark, rows):
    return spark.createDataFrame(
        rows,
        "file_id bigint, sample_set string, dataset string, file_seq int, file_path string, "
        "tree_name string, n_entries bigint, added_at timestamp_ntz",
    )


def _events(spark, sizes):
    rows = [(fid, e, float(e)) for fid, n in sizes.items() for e in range(n)]
    return spark.createDataFrame(rows, "file_id bigint, entry int, x double")


def test_files_of_five_and_three_with_n_two(spark):
    files = spark.createDataFrame([(1, "d", 0), (2, "d", 1)], "file_id bigint, dataset string, file_seq int")
    out = assign_chunks(spark, files, _events(spark, {1: 5, 2: 3}), n=2)
    sizes = {r["chunkindex"]: r["count"] for r in out.groupBy("chunkindex").count().collect()}
    assert sizes == {0: 2, 1: 2, 2: 1, 3: 2, 4: 1}
    # A chunk never spans two files, and entries restart at 0 in each chunk.
    spans = out.groupBy("chunkindex").agg(F.countDistinct("file_id").alias("f"), F.min("entry").alias("e")).collect()
    assert all(r["f"] == 1 and r["e"] == 0 for r in spans)


def test_numbering_ignores_row_order_and_partitions(spark):
    files = spark.createDataFrame([(1, "d", 0), (2, "d", 1)], "file_id bigint, dataset string, file_seq int")
    ev = _events(spark, {1: 5, 2: 3})
    a = assign_chunks(spark, files, ev, n=2).collect()
    b = assign_chunks(spark, files, ev.orderBy(F.rand(3)).repartition(5), n=2).collect()
    key = lambda r: (r["file_id"], r["src_entry"])
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_positions_with_gaps_are_ranked(spark):
    files = spark.createDataFrame([(1, "d", 0)], "file_id bigint, dataset string, file_seq int")
    ev = spark.createDataFrame([(1, 0, 0.0), (1, 4, 1.0), (1, 9, 2.0)], "file_id bigint, entry int, x double")
    out = {r["src_entry"]: (r["chunkindex"], r["entry"]) for r in assign_chunks(spark, files, ev, n=2).collect()}
    assert out == {0: (0, 0), 4: (0, 1), 9: (1, 0)}


def test_store_reads_a_repeated_listing_once_and_skips_missing_files(spark):
    # Made-up listings: file 1 twice in one set, file 9 with no event rows, file 2 in two sets.
    t = "2026-10-01 00:00:00"
    manifest = _manifest(
        spark,
        [
            (1, "skim_full", "d", 0, "root://a//1.root", "otree", 3, None),
            (1, "skim_full", "d", 0, "root://a//1.root", "otree", 3, None),
            (9, "skim_full", "d", 1, "root://a//9.root", "otree", 7, None),
            (2, "skim_full", "d", 2, "root://a//2.root", "otree", 2, None),
            (2, "skim_quick", "d", 2, "root://a//2.root", "otree", 2, None),
        ],
    ).withColumn("added_at", F.lit(t).cast("timestamp_ntz"))
    store = event_store(spark, manifest, _events(spark, {1: 3, 2: 2}), n=500_000)
    got = sorted((r["file_id"], r["chunkindex"], r["entry"]) for r in store.collect())
    assert got == [(1, 0, 0), (1, 0, 1), (1, 0, 2), (2, 1, 0), (2, 1, 1)]


def test_event_column_named_dataset_is_refused(spark):
    files = spark.createDataFrame([(1, "d", 0)], "file_id bigint, dataset string, file_seq int")
    ev = spark.createDataFrame([(1, 0, "x")], "file_id bigint, entry int, dataset string")
    with pytest.raises(SchemaError):
        assign_chunks(spark, files, ev, n=2)


def test_rechunk_spans_old_chunks(spark):
    rows = [("d", c, e) for c, n in [(0, 3), (1, 2)] for e in range(n)]
    store = spark.createDataFrame(rows, "dataset string, chunkindex int, entry int")
    out = sorted(tuple(r) for r in rechunk(spark, store, 2).collect())
    assert out == [("d", 0, 0, 0, 0), ("d", 0, 1, 0, 1), ("d", 0, 2, 1, 0), ("d", 1, 0, 1, 1), ("d", 1, 1, 2, 0)]


def test_bucketed_rank_matches_sorting(spark):
    from evchunk.operators.chunking import with_rank_in_file

    entries = {1: [0, 2, 3, 7, 8, 9, 15, 40], 2: [5, 6, 100]}
    ev = spark.createDataFrame(
        [(f, e) for f, es in entries.items() for e in es], "file_id bigint, src_entry int"
    ).repartition(3)
    got = {(r["file_id"], r["src_entry"]): r["_pos"] for r in with_rank_in_file(ev, bucket=3).collect()}
    want = {(f, e): i for f, es in entries.items() for i, e in enumerate(sorted(es))}
    assert got == want
