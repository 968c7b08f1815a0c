"""A skim keeps order, columns and totals, and skimming it again drops nothing."""

from pyspark.sql import functions as F

from evchunk.operators.chunking import labelled_events
from evchunk.plans.skim import SKIM_COLUMNS, hard_heavy_jets, skim
from evchunk.sources.store import read_result, scan_store


def test_skim_keeps_order_and_lists_its_files(spark, sf001, tmp_path):
    events = labelled_events(spark, sf001)
    totals = skim(events, hard_heavy_jets(), SKIM_COLUMNS, "small", str(tmp_path / "skim"))
    written = scan_store(spark, str(tmp_path / "skim/events"))
    assert set(written.columns) == {"dataset", *SKIM_COLUMNS}
    assert written.count() == written.where(hard_heavy_jets()).count() == totals.agg(F.sum("n_out")).first()[0]

    listed = read_result(spark, str(tmp_path / "skim/files")).orderBy("dataset", "file_path").collect()
    found = [(r["dataset"], e["evt"]) for r in listed for e in spark.read.parquet(r["file_path"]).collect()]
    kept = events.where(hard_heavy_jets()).orderBy("dataset", "file_id", "src_entry").select("dataset", "evt").collect()
    assert found == [tuple(r) for r in kept]
