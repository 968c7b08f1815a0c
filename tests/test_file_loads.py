"""Loading listed files, and keeping a store in line with a changing listing."""

import pytest

from evchunk.plans.load_files import load_files
from evchunk.plans.sync import sync_store, synced_events
from evchunk.sources.store import read_result


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_listed_files_become_numbered_chunks(spark, tmp_path, fmt):
    # Values made up for the test: file "b c" comes first and is listed twice, file "gone" does not exist.
    for name, values in {"a": [10, 11, 12], "b c": [20, 21, 22, 23, 24]}.items():
        rows = spark.createDataFrame([(v, [v]) for v in values], "evt long, tags array<long>").coalesce(1)
        rows.write.format(fmt).save(str(tmp_path / name))
    a, b = (str(next((tmp_path / name).glob("part-*"))) for name in ("a", "b c"))
    manifest = {"all": {"007": [b, str(tmp_path / "gone"), a, b]}}
    store = load_files(spark, manifest, "all", str(tmp_path / "store"), str(tmp_path / "reports"), fmt, n=3)
    found = sorted(tuple(r) for r in store.select("dataset", "chunkindex", "entry", "evt").collect())
    assert found == [
        ("007", 0, 0, 20), ("007", 0, 1, 21), ("007", 0, 2, 22), ("007", 1, 0, 23), ("007", 1, 1, 24),
        ("007", 2, 0, 10), ("007", 2, 1, 11), ("007", 2, 2, 12),
    ]
    missing = read_result(spark, str(tmp_path / "reports/missing_files")).collect()
    assert [tuple(r) for r in missing] == [("007", str(tmp_path / "gone"))]
    assert [r["column"] for r in read_result(spark, str(tmp_path / "reports/dropped_columns")).collect()] == ["tags"]


def test_no_listed_file_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_files(spark, {"all": {"x": [str(tmp_path / "gone")]}}, "all", str(tmp_path / "s"), str(tmp_path / "r"))


def test_sync_adds_removes_and_keeps(spark, tmp_path):
    events = spark.createDataFrame([(f, e, 10 * f + e) for f in (1, 2, 3) for e in range(3)], "file_id long, entry int, evt long")
    listing = lambda *ids: spark.createDataFrame([("x", i, i) for i in ids], "dataset string, file_id long, file_seq int")
    path = str(tmp_path / "store")
    state = lambda: sorted(tuple(r) for r in synced_events(spark, path).select("file_id", "chunkindex", "entry", "evt").collect())

    sync_store(spark, path, listing(1, 2, 9), events, n=2)
    first = state()
    assert [r[1] for r in first] == [0, 0, 1, 2, 2, 3]
    actions = {r["file_id"]: (r["action"], r["n_events"]) for r in sync_store(spark, path, listing(2, 3), events, n=2).collect()}
    assert actions == {1: ("removed", 0), 2: ("kept", 3), 3: ("added", 3)}
    second = state()
    assert second[:3] == first[3:]
    assert second[3:] == [(3, 4, 0, 30), (3, 4, 1, 31), (3, 5, 0, 32)]

    files = sorted(p.name for p in tmp_path.rglob("*.parquet"))
    assert {r["action"] for r in sync_store(spark, path, listing(2, 3), events, n=2).collect()} == {"kept"}
    assert (state(), sorted(p.name for p in tmp_path.rglob("*.parquet"))) == (second, files)
    # A file that comes back is stored once.
    sync_store(spark, path, listing(1, 2, 3), events, n=2)
    assert [r[3] for r in state()] == [10, 11, 12, 20, 21, 22, 30, 31, 32]
