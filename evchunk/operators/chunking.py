"""Cutting datasets into chunks, and the event store built from the manifest.

A dataset's files are taken in ``file_seq`` order and each file is cut into
consecutive chunks of at most ``n`` events starting at its first event, so a
chunk never spans two files.  Chunk numbers run from 0 across the dataset.

At scale the numbering never orders a dataset's events in one task: a small
per-file table (one row per file) gets each file's first chunk number from a
running sum of ``ceil(rows / n)``, and each event's chunk and position follow
from its position in its file.  The per-file table is joined back by broadcast
after its size is checked, so the events themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast, checkpointed
from evchunk.errors import SchemaError
from evchunk.sources.manifest import file_event_counts, listed_files
from evchunk.sources.tables import read_table

DEFAULT_CHUNK_SIZE = 500_000
DEFAULT_SAMPLE_SET = "skim_full"
CHUNK_KEY = ("dataset", "chunkindex")
STORE_KEY = ("dataset", "chunkindex", "entry")
RESERVED = ("dataset", "chunkindex", "entry")


def chunk_offsets(files: DataFrame, events: DataFrame, n: int) -> DataFrame:
    """Per file with events: dataset, rows found, chunks, first chunk number, and
    whether its in-file positions are exactly 0..rows-1."""
    if n < 1:
        raise ValueError("chunk size must be at least 1")
    counts = file_event_counts(events)
    per_file = files.select("file_id", "dataset", "file_seq").join(counts, "file_id")
    n_chunks = F.expr(f"(n_found + {n} - 1) div {n}")
    before = (
        Window.partitionBy("dataset")
        .orderBy("file_seq", "file_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_file.withColumn("n_chunks", n_chunks)
        .withColumn("first_chunk", F.coalesce(F.sum("n_chunks").over(before), F.lit(0)))
        .withColumn(
            "dense",
            (F.col("min_entry") == 0) & (F.col("max_entry") == F.col("n_found") - 1),
        )
    )


def assign_chunks(
    spark: SparkSession,
    files: DataFrame,
    events: DataFrame,
    n: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Label events with dataset, chunkindex and entry (position in the chunk).

    ``events`` has ``file_id`` and ``entry`` (position in the source file) plus
    any event columns; the position in the file is kept as ``src_entry``.  Only
    events of listed files are kept.  Event columns named like the labels are an
    error, since the label would overwrite them.
    """
    clash = [c for c in events.columns if c in ("dataset", "chunkindex", "src_entry")]
    if clash:
        raise SchemaError(f"event columns {clash} clash with the names the store reserves")
    return label_events(spark, checkpointed(chunk_offsets(files, events, n)), events, n)


def label_events(spark: SparkSession, offsets: DataFrame, events: DataFrame, n: int) -> DataFrame:
    """Label the events of the files in ``offsets``, which names each one's dataset and first chunk.

    ``offsets`` is read twice, so it must be stored; ``dense`` in it tells whether positions in a file have no gaps.
    """
    summary = offsets.agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.min(F.col("dense").cast("int")), F.lit(1)).alias("dense")
    ).first()
    n_files, all_dense = summary["n_files"], summary["dense"] == 1
    table = checked_broadcast(
        spark, offsets.select("file_id", "dataset", "first_chunk"), n_files
    )
    ev = events.withColumnRenamed("entry", "src_entry")
    if all_dense:
        pos = F.col("src_entry").cast("bigint")
    else:
        ev = with_rank_in_file(ev)
        pos = F.col("_pos")
    value_cols = [c for c in ev.columns if c not in ("file_id", "src_entry", "_pos")]
    return ev.join(table, "file_id").select(
        "dataset",
        (F.col("first_chunk") + F.floor(pos / n)).cast("int").alias("chunkindex"),
        (pos % n).cast("int").alias("entry"),
        "file_id",
        F.col("src_entry").cast("int").alias("src_entry"),
        *value_cols,
    )


RANK_BUCKET = 1 << 16


def with_rank_in_file(ev: DataFrame, bucket: int = RANK_BUCKET) -> DataFrame:
    """Add ``_pos``, the 0-based rank of ``src_entry`` within its file, for positions with gaps.

    Exact and bounded: positions are grouped in buckets of ``bucket`` values; a
    small table of per-(file, bucket) counts gives each bucket's starting rank,
    and only rows of one bucket are ever sorted together, so a file holding a
    large share of all events is still spread over many tasks.
    """
    b = F.floor(F.col("src_entry") / bucket).cast("bigint")
    keyed = ev.withColumn("_bucket", b)
    counts = keyed.groupBy("file_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy("file_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = checkpointed(
        counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    )
    within = F.row_number().over(Window.partitionBy("file_id", "_bucket").orderBy("src_entry")) - 1
    spark = ev.sparkSession
    return (
        keyed.join(checked_broadcast(spark, starts), ["file_id", "_bucket"])
        .withColumn("_pos", (F.col("_start") + within).cast("bigint"))
        .drop("_bucket", "_start")
    )


def event_store(
    spark: SparkSession,
    manifest: DataFrame,
    events: DataFrame,
    sample_set: str = DEFAULT_SAMPLE_SET,
    n: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """The event store of a sample set: every event of its distinct files, labelled.

    Columns: dataset, chunkindex, entry, file_id, src_entry, then the event
    columns in source order.  Each listed file is read once however often it is
    listed; files without event rows add no chunks.
    """
    files = listed_files(manifest, sample_set)
    return assign_chunks(spark, files, events, n)


def load_event_store(
    spark: SparkSession,
    tables_dir: str,
    sample_set: str = DEFAULT_SAMPLE_SET,
    n: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    manifest = read_table(spark, tables_dir, "sample_files")
    events = read_table(spark, tables_dir, "collision_events")
    return event_store(spark, manifest, events, sample_set, n)


def labelled_events(spark: SparkSession, tables_dir: str, sample_set: str = DEFAULT_SAMPLE_SET) -> DataFrame:
    """The events of a sample set with their dataset, for analyses that need no chunk number.

    Lazy, and reads the events once: chunk numbers would take a count of each file's events first.
    Columns as in the event store, without ``chunkindex`` and ``entry``.
    """
    files = listed_files(read_table(spark, tables_dir, "sample_files"), sample_set).select("file_id", "dataset")
    events = read_table(spark, tables_dir, "collision_events").withColumnRenamed("entry", "src_entry")
    return events.join(files, "file_id").select("dataset", *events.columns)


def rechunk(spark: SparkSession, store: DataFrame, m: int) -> DataFrame:
    """Re-cut each dataset into chunks of at most ``m`` events across old boundaries.

    Events keep their order (chunkindex, entry).  A per-chunk table of sizes
    (one row per old chunk) gives each old chunk its starting position in the
    dataset; events are then renumbered without being shuffled.
    """
    if m < 1:
        raise ValueError("chunk size must be at least 1")
    sizes = store.groupBy("dataset", "chunkindex").agg(F.count(F.lit(1)).alias("n_events"))
    before = (
        Window.partitionBy("dataset")
        .orderBy("chunkindex")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = checkpointed(
        sizes.withColumn("start", F.coalesce(F.sum("n_events").over(before), F.lit(0))).select(
            "dataset", "chunkindex", "start"
        )
    )
    table = checked_broadcast(spark, starts)
    pos = F.col("start") + F.col("entry")
    return store.select("dataset", "chunkindex", "entry").join(
        table, ["dataset", "chunkindex"]
    ).select(
        "dataset",
        F.col("chunkindex").alias("old_chunkindex"),
        F.col("entry").alias("old_entry"),
        F.floor(pos / m).cast("int").alias("chunkindex"),
        (pos % m).cast("int").alias("entry"),
    )


# The event store in SQL (DuckDB dialect), for checking the Spark jobs: files of
# skim_full read once, numbered by file_seq, 500,000 events per chunk at most.
EVENT_STORE_CTE = """
WITH listed AS (
    SELECT DISTINCT file_id, dataset, file_seq FROM sample_files WHERE sample_set = 'skim_full'
), found AS (
    SELECT file_id, count(*) AS n_found FROM collision_events GROUP BY file_id
), offsets AS (
    SELECT l.file_id, l.dataset,
           coalesce(sum((f.n_found + 499999) // 500000) OVER (
               PARTITION BY l.dataset ORDER BY l.file_seq, l.file_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_chunk
    FROM listed l JOIN found f USING (file_id)
), store AS (
    SELECT o.dataset,
           CAST(o.first_chunk + e.entry // 500000 AS INTEGER) AS chunkindex,
           CAST(e.entry % 500000 AS INTEGER) AS entry,
           e.file_id, e.entry AS src_entry,
           e.* EXCLUDE (file_id, entry)
    FROM collision_events e JOIN offsets o USING (file_id)
)
"""
