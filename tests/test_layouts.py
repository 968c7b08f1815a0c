import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from evchunk.operators import layouts
from evchunk.plans.layout_jobs import round_trip_long, round_trip_nested

EVENT_SCHEMA = "dataset string, chunkindex int, entry int, x float, k int, big bigint, mask decimal(20,0)"


def _odd_events(spark):
    # Made-up rows covering NaN, nulls, a 2^53 + 1 integer and an unsigned mask with bit 63 set.
    rows = [
        ("a", 0, 2, 1.5, 1, 9007199254740993, Decimal(2**63 + 1)),
        ("a", 0, 0, float("nan"), None, -1, Decimal(0)),
        ("a", 0, 1, None, 3, 0, Decimal(2**64 - 1)),
        ("b", 0, 0, -999.0, 7, 2**62, Decimal(5)),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=str)


@pytest.mark.parametrize("trip", [round_trip_long, round_trip_nested])
def test_round_trip_is_exact(spark, trip):
    ev = _odd_events(spark)
    cols = ["x", "k", "big", "mask"]
    back = trip(ev.repartition(3), cols)
    assert back.schema["mask"].dataType.simpleString() == "decimal(20,0)"
    assert back.schema["x"].dataType.simpleString() == "float"
    assert _norm(back.select("dataset", "chunkindex", "entry", *cols).collect()) == _norm(ev.collect())


def test_pack_orders_by_entry(spark):
    packed = layouts.pack_chunks(_odd_events(spark).orderBy(F.rand(1)), ["k"]).where("dataset = 'a'").first()
    assert packed["size"] == 3 and packed["k"] == [None, 3, 1]


def test_latest_document_wins_across_partitions(spark):
    docs = spark.createDataFrame(
        [
            ("d", 0, {"a": (1, "int64", [1], None)}, "2026-01-01 00:00:00"),
            ("d", 0, {"b": (1, "int64", [2], None)}, "2026-01-01 00:00:00"),
            ("d", 0, {"a": (1, "int64", [9], None)}, "2026-01-02 00:00:00"),
        ],
        "dataset string, chunkindex int, columns map<string, struct<size int, dtype string, longs array<bigint>, "
        "doubles array<double>>>, written_at string",
    ).withColumn("written_at", F.col("written_at").cast("timestamp_ntz")).repartition(3)
    merged = layouts.merge_documents(docs).first()
    assert {k: v["longs"] for k, v in merged["columns"].items()} == {"a": [9], "b": [2]}


def _records(spark, rows):
    return spark.createDataFrame(
        rows,
        "record_id bigint, dataset string, chunkindex int, column string, "
        "data struct<size int, dtype string, longs array<bigint>, doubles array<double>>, written_at string",
    ).withColumn("written_at", F.col("written_at").cast("timestamp_ntz"))


def test_pivot_takes_newest_record_and_flags_short_columns(spark):
    recs = _records(
        spark,
        [
            (1, "d", 0, "pt", (3, "float32", None, [1.0, 2.0, 3.0]), "2026-01-01 00:00:00"),
            (2, "d", 0, "pt", (3, "float32", None, [4.0, 5.0, 6.0]), "2026-01-02 00:00:00"),
            (3, "d", 0, "n", (3, "int32", [1, 2, 3], None), "2026-01-01 00:00:00"),
            (4, "d", 1, "pt", (3, "float32", None, [1.0, 2.0, 3.0]), "2026-01-01 00:00:00"),
            (5, "d", 1, "n", (2, "int32", [1, 2], None), "2026-01-01 00:00:00"),
        ],
    )
    chunks = layouts.chunk_length_problems(layouts.assemble_long(recs, ["pt", "n"]), ["pt", "n"])
    bad = [tuple(r) for r in layouts.quarantine_rows(chunks).collect()]
    assert bad == [("d", 1, "n", "size_mismatch")]
    good = chunks.where(F.size("_problems") == 0).drop("_problems")
    rows = sorted(tuple(r) for r in layouts.expand_chunks(good, {"pt": "float32", "n": "int32"}).collect())
    assert rows == [("d", 0, 0, 4.0, 1), ("d", 0, 1, 5.0, 2), ("d", 0, 2, 6.0, 3)]


def test_guard_names_chunk_and_column(spark):
    recs = _records(
        spark,
        [
            (1, "d", 0, "pt", (3, "float32", None, [1.0, 2.0, 3.0]), "2026-01-01 00:00:00"),
            (2, "d", 0, "n", (2, "int32", [1, 2], None), "2026-01-01 00:00:00"),
        ],
    )
    chunks = layouts.guard_consistent(
        layouts.chunk_length_problems(layouts.assemble_long(recs, ["pt", "n"]), ["pt", "n"])
    )
    with pytest.raises(Exception, match=r"dataset=d, chunkindex=0\) column n"):
        chunks.collect()
