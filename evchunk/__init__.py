"""evchunk: chunked collider-event analysis on Spark.

Event tables are kept as ordinary Parquet rows (one row per event, labelled by
dataset, chunk and position), or as packed column chunks in a long store (one
record per chunk and column) or a nested store (documents mapping column names to
packed columns).  Analyses are Spark expressions, or vectorized Python called
once per chunk, and their partial results are tables of keys and additive
measures that merge with an ordinary aggregation.
"""

from evchunk.context import scratch_path, ensure_checkpoint_dir

__all__ = ["scratch_path", "ensure_checkpoint_dir"]
