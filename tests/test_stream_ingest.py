"""Chunk numbers of files that arrive as a stream; listings and events are made up for the test."""

import pytest

from evchunk.context import scratch_path
from evchunk.streaming.ingest import StreamIngest
from evchunk.streaming.jobs import run_to_table

LISTING = "sample_set string, dataset string, file_id long, added_at long"
ARRIVALS = [
    [("skim_full", "007", 5, 1), ("skim_full", "007", 3, 1), ("skim_quick", "007", 9, 1)],
    [("skim_full", "007", 3, 2), ("skim_full", "b", 8, 2), ("skim_full", "007", 1, 3), ("skim_full", "b", 6, 3)],
    [("skim_full", "007", 2, 4), ("skim_full", "007", 2, 4)],
]
#: File 6 has no events, and the positions in file 1 have a gap.
POSITIONS = {5: [0], 3: [0, 1, 2, 3, 4], 9: [0], 8: [0, 1], 1: [0, 7, 9], 2: [0, 1]}
CHUNKS = [("007", 0, 3, 2), ("007", 1, 3, 2), ("007", 2, 3, 1), ("007", 3, 5, 1), ("007", 4, 1, 2), ("007", 5, 1, 1),
          ("007", 6, 2, 2), ("b", 0, 8, 2)]


@pytest.mark.parametrize("stops_at", [None, "before events", "after events"])
def test_numbers_are_given_once_whatever_stops(spark, stops_at):
    events = spark.createDataFrame([(f, e) for f, found in POSITIONS.items() for e in found], "file_id long, entry int")
    target = StreamIngest(scratch_path(spark, "store"), scratch_path(spark, "ledger"),
                          lambda files: events.join(files.select("file_id"), "file_id", "left_semi"), n=2)

    class Stopping:
        def write_batch(self, listing, batch_id):
            if stops_at == "before events":
                read, calls = target.read_events, []

                def read_once(files):
                    calls.append(files)
                    if len(calls) > 1:
                        raise RuntimeError("stopped")
                    return read(files)

                target.read_events = read_once
                try:
                    target.write_batch(listing, batch_id)
                finally:
                    target.read_events = read
            target.write_batch(listing, batch_id)
            raise RuntimeError("stopped")

    source, checkpoint = scratch_path(spark, "listing"), scratch_path(spark, "checkpoint")
    for at, rows in enumerate(ARRIVALS):
        spark.createDataFrame(rows, LISTING).repartition(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LISTING).parquet(source)
        if stops_at and at == 1:
            with pytest.raises(Exception, match="stopped"):
                run_to_table(stream, Stopping(), checkpoint, "stopping")
        run_to_table(stream, target, checkpoint, "ingest")
    assert sorted(map(tuple, target.stored_chunks(spark).collect())) == CHUNKS
    assert [tuple(r) for r in target.files_without_events(spark).collect()] == [("b", 6)]
