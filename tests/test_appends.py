from pyspark.sql import functions as F

from evchunk.context import scratch_path
from evchunk.operators.layouts import merge_documents
from evchunk.plans.long_store import append_derived_records, scan_long_store, write_long_store
from evchunk.plans.nested_store import derive_append, write_nested_store
from evchunk.sources.store import scan_store
from evchunk.sources.tables import read_table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_long_append_leaves_stored_records_and_newest_wins(spark, sf001):
    records = read_table(spark, sf001, "column_records")
    path = scratch_path(spark, "long")
    write_long_store(records, path)
    before = _sorted(scan_long_store(spark, path).select("record_id", "data").collect())
    first = append_derived_records(spark, path, scratch_path(spark, "r1"))
    second = append_derived_records(spark, path, scratch_path(spark, "r2"))
    after = scan_long_store(spark, path)
    old_ids = {r[0] for r in before}
    kept = _sorted(after.where(F.col("record_id").isin(list(old_ids))).select("record_id", "data").collect())
    assert kept == before
    assert after.count() > len(before)
    # Deriving twice gives one current derived record per chunk, the newest.
    assert _sorted(first.collect()) == _sorted(second.collect())
    new_ids = after.where(~F.col("record_id").isin(list(old_ids))).select("record_id").collect()
    assert len({r[0] for r in new_ids}) == len(new_ids)


def test_nested_append_never_rewrites_documents(spark, sf001):
    docs = read_table(spark, sf001, "chunk_docs")
    path = scratch_path(spark, "nested")
    write_nested_store(docs, path)
    n_before = scan_store(spark, path).count()
    appended = derive_append(spark, path, scratch_path(spark, "skipped"))
    after = scan_store(spark, path)
    n_new = appended.select("dataset", "chunkindex").distinct().count()
    assert after.count() == n_before + n_new
    merged = merge_documents(after).select("dataset", "chunkindex", F.col("columns")["derived"]["doubles"].alias("d"))
    by_chunk = {(r["dataset"], r["chunkindex"]): r["d"] for r in merged.collect()}
    for r in appended.collect():
        assert by_chunk[(r["dataset"], r["chunkindex"])][r["entry"]] == r["derived"]
