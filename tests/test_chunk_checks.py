import pytest

from evchunk.context import scratch_path
from evchunk.plans.long_store import check_chunk_sizes, pivot_to_events
from evchunk.sources.store import read_result

SCHEMA = (
    "record_id long, dataset string, chunkindex int, column string, "
    "data struct<size:int,dtype:string,longs:array<bigint>,doubles:array<double>>, written_at timestamp"
)


def record(i, chunk, column, values, size=None):
    return (i, "d", chunk, column, (len(values) if size is None else size, "int32", values, None), None)


@pytest.fixture
def records(spark):
    rows = [
        record(1, 0, "a", [1, 2, 3]), record(2, 0, "b", [4, 5, 6]),
        record(3, 1, "a", [1, 2, 3]), record(4, 1, "b", [4, 5]), record(5, 1, "c", [7, 8, 9]),
        record(6, 2, "other", [1]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_bad_chunk_is_reported_whatever_the_ansi_mode(spark, records, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        path = scratch_path(spark, "test-quarantine")
        good = pivot_to_events(spark, records, {"a": "int32", "b": "int32"}, path)
        assert sorted((r["chunkindex"], r["a"], r["b"]) for r in good.collect()) == [(0, 1, 4), (0, 2, 5), (0, 3, 6)]
        bad = {(r["chunkindex"], r["column"], r["reason"]) for r in read_result(spark, path).collect()}
        assert bad == {(1, "b", "size_mismatch"), (2, "a", "missing"), (2, "b", "missing")}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_guard_names_the_column_that_disagrees(records):
    with pytest.raises(Exception, match=r"chunkindex=1\) column b"):
        check_chunk_sizes(records, guard=True).collect()
