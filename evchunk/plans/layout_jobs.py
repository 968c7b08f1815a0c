"""Jobs that convert the event store between layouts, and re-cut its chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.operators import layouts
from evchunk.operators.chunking import CHUNK_KEY, EVENT_STORE_CTE, assign_chunks, load_event_store, rechunk
from evchunk.sources.manifest import listed_files
from evchunk.sources.tables import read_table


def pack_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = load_event_store(spark, tables_dir)
    return layouts.pack_chunks(store, ["AK8Puppijet0_pt", "nphoLoose"])


MELT_COLUMNS = ("AK8Puppijet0_pt", "nphoLoose", "passJson", "triggerBits")


def melt_to_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = load_event_store(spark, tables_dir)
    dtypes = layouts.column_dtypes(store, MELT_COLUMNS)
    long = layouts.melt_to_long(layouts.pack_chunks(store, list(MELT_COLUMNS)), dtypes)
    return layouts.flat_payload(long)


def melt_to_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = load_event_store(spark, tables_dir)
    dtypes = layouts.column_dtypes(store, MELT_COLUMNS)
    docs = layouts.melt_to_nested(layouts.pack_chunks(store, list(MELT_COLUMNS)), dtypes)
    return docs.select(*CHUNK_KEY, F.explode("columns").alias("column", "data")).select(
        *CHUNK_KEY, "column", F.col("data.size").alias("size"), F.col("data.dtype").alias("dtype")
    )


ROUND_TRIP_COLUMNS = (
    "AK8Puppijet0_pt", "AK8Puppijet0_deepdoublecvb", "AK8Puppijet1_tau32", "nphoLoose", "evt", "triggerBits",
)


def round_trip_long(store: DataFrame, columns: Sequence[str]) -> DataFrame:
    """E -> C -> L -> C -> E for ``columns``; the result equals the input rows."""
    dtypes = layouts.column_dtypes(store, columns)
    long = layouts.melt_to_long(layouts.pack_chunks(store, list(columns)), dtypes)
    chunks = layouts.assemble_long(long, list(columns))
    return layouts.expand_chunks(chunks, dtypes)


def split_documents(docs: DataFrame, first: Sequence[str]) -> DataFrame:
    """Split each document in two: the ``first`` names, then the rest, written one after the other."""
    names = F.array(*[F.lit(n) for n in first])
    a = docs.select(
        *CHUNK_KEY,
        F.map_filter("columns", lambda k, v: F.array_contains(names, k)).alias("columns"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("written_at"),
    )
    b = docs.select(
        *CHUNK_KEY,
        F.map_filter("columns", lambda k, v: ~F.array_contains(names, k)).alias("columns"),
        F.lit("2026-01-01 00:00:01").cast("timestamp_ntz").alias("written_at"),
    )
    return a.unionByName(b)


def round_trip_nested(store: DataFrame, columns: Sequence[str]) -> DataFrame:
    """E -> C -> N (two documents per chunk) -> merged -> C -> E; equals the input rows."""
    dtypes = layouts.column_dtypes(store, columns)
    docs = layouts.melt_to_nested(layouts.pack_chunks(store, list(columns)), dtypes)
    split = split_documents(docs, list(columns)[: len(columns) // 2])
    merged = layouts.merge_documents(split)
    return layouts.expand_chunks(layouts.nested_to_chunks(merged, list(columns)), dtypes)


def round_trip_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_trip_long(load_event_store(spark, tables_dir), ROUND_TRIP_COLUMNS)


def round_trip_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_trip_nested(load_event_store(spark, tables_dir), ROUND_TRIP_COLUMNS)


def assign_chunks_job(spark: SparkSession, tables_dir: str, n: int = 250) -> DataFrame:
    """Chunk numbers of every skim_full event with chunks of at most ``n`` events."""
    manifest = read_table(spark, tables_dir, "sample_files")
    events = read_table(spark, tables_dir, "collision_events").select("file_id", "entry")
    labelled = assign_chunks(spark, listed_files(manifest, "skim_full"), events, n)
    return labelled.select("dataset", "file_id", "src_entry", "chunkindex", "entry")


def rechunk_store_job(spark: SparkSession, tables_dir: str, m: int = 100) -> DataFrame:
    return rechunk(spark, load_event_store(spark, tables_dir), m)


# --- SQL (DuckDB) for the jobs above ---

ROUND_TRIP_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex, entry, AK8Puppijet0_pt, AK8Puppijet0_deepdoublecvb, AK8Puppijet1_tau32,
       nphoLoose, evt, triggerBits
FROM store
"""

ASSIGN_CHUNKS_SQL = """
WITH listed AS (
    SELECT DISTINCT file_id, dataset, file_seq FROM sample_files WHERE sample_set = 'skim_full'
), found AS (
    SELECT file_id, count(*) AS n_found FROM collision_events GROUP BY file_id
), offsets AS (
    SELECT l.file_id, l.dataset,
           coalesce(sum((f.n_found + 249) // 250) OVER (
               PARTITION BY l.dataset ORDER BY l.file_seq, l.file_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_chunk
    FROM listed l JOIN found f USING (file_id)
)
SELECT o.dataset, e.file_id, e.entry AS src_entry,
       CAST(o.first_chunk + e.entry // 250 AS INTEGER) AS chunkindex,
       CAST(e.entry % 250 AS INTEGER) AS entry
FROM collision_events e JOIN offsets o USING (file_id)
"""

RECHUNK_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex AS old_chunkindex, entry AS old_entry,
       CAST((row_number() OVER (PARTITION BY dataset ORDER BY chunkindex, entry) - 1) // 100 AS INTEGER) AS chunkindex,
       CAST((row_number() OVER (PARTITION BY dataset ORDER BY chunkindex, entry) - 1) % 100 AS INTEGER) AS entry
FROM store
"""

PACK_CHUNKS_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex, CAST(count(*) AS INTEGER) AS size,
       list(AK8Puppijet0_pt ORDER BY entry) AS AK8Puppijet0_pt,
       list(nphoLoose ORDER BY entry) AS nphoLoose
FROM store GROUP BY dataset, chunkindex
"""

MELT_TO_NESTED_SQL = EVENT_STORE_CTE + """
SELECT s.dataset, s.chunkindex, c.name AS "column", CAST(s.n AS INTEGER) AS size, c.dtype
FROM (SELECT dataset, chunkindex, count(*) AS n FROM store GROUP BY 1, 2) s,
     (VALUES ('AK8Puppijet0_pt', 'float32'), ('nphoLoose', 'int32'), ('passJson', 'int32'),
             ('triggerBits', 'uint64')) AS c(name, dtype)
"""

# The whole event store, every column, as the load writes it.
STORE_ROWS_SQL = EVENT_STORE_CTE + "SELECT * FROM store"

MELT_TO_LONG_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex, 'AK8Puppijet0_pt' AS "column", CAST(count(*) AS INTEGER) AS size, 'float32' AS dtype,
       CAST(NULL AS BIGINT[]) AS longs, list(CAST(AK8Puppijet0_pt AS DOUBLE) ORDER BY entry) AS doubles
FROM store GROUP BY 1, 2
UNION ALL
SELECT dataset, chunkindex, 'nphoLoose', CAST(count(*) AS INTEGER), 'int32',
       list(CAST(nphoLoose AS BIGINT) ORDER BY entry), CAST(NULL AS DOUBLE[])
FROM store GROUP BY 1, 2
UNION ALL
SELECT dataset, chunkindex, 'passJson', CAST(count(*) AS INTEGER), 'int32',
       list(CAST(passJson AS BIGINT) ORDER BY entry), CAST(NULL AS DOUBLE[])
FROM store GROUP BY 1, 2
UNION ALL
SELECT dataset, chunkindex, 'triggerBits', CAST(count(*) AS INTEGER), 'uint64',
       list(CAST(CASE WHEN triggerBits >= 9223372036854775808
                      THEN CAST(triggerBits AS HUGEINT) - 18446744073709551616
                      ELSE CAST(triggerBits AS HUGEINT) END AS BIGINT) ORDER BY entry),
       CAST(NULL AS DOUBLE[])
FROM store GROUP BY 1, 2
"""
