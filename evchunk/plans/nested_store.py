"""Jobs over the nested store: documents mapping column names to packed columns.

A chunk's columns may be spread over several documents; merging takes, per
name, the entry of the latest written document.  Merging always happens across
all partitions (one shuffle keyed by chunk) before a chunk is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evchunk.context import scratch_path, ship_package
from evchunk.errors import ChunkError
from evchunk.functions.payload import PAYLOAD_TYPE, payload_as_double
from evchunk.operators import layouts
from evchunk.operators.chunking import CHUNK_KEY
from evchunk.operators.schema import DERIVED_ROW_SCHEMA, conform_schema
from evchunk.sources.store import append_table, replace_table, scan_store
from evchunk.sources.tables import read_table

DERIVE_INPUTS = ("AK4Puppijet1_dPhi08", "nphoLoose")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunk_docs")


def filter_has_column_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = layouts.filter_has_column(_docs(spark, tables_dir), DERIVE_INPUTS)
    return kept.select(
        *CHUNK_KEY, "written_at",
        F.size("columns").cast("int").alias("n_keys"),
        F.map_contains_key("columns", "AK4Puppijet1_dPhi08").alias("has_dphi"),
        F.map_contains_key("columns", "nphoLoose").alias("has_npho"),
    )


def list_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.list_columns(_docs(spark, tables_dir))


def merge_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.merged_entries(_docs(spark, tables_dir))


EXPAND_DTYPES = {"AK4Puppijet1_dPhi08": "float32", "nphoLoose": "int32", "AK8Puppijet0_pt": "float32"}


def expand_nested(
    docs: DataFrame, dtypes: dict[str, str], quarantine_path: str | None = None
) -> DataFrame:
    """Merge each chunk's documents, keep chunks holding every column with equal lengths, expand.

    Other chunks give no rows; with ``quarantine_path`` they are written there
    with the offending column and reason.
    """
    names = list(dtypes)
    merged = layouts.merge_documents(layouts.only_columns(docs, names))
    chunks = layouts.chunk_length_problems(layouts.nested_to_chunks(merged, names), names)
    if quarantine_path is not None:
        chunks = chunks.checkpoint(eager=True)
        replace_table(layouts.quarantine_rows(chunks), quarantine_path)
    good = chunks.where(F.size("_problems") == 0).drop("_problems")
    return layouts.expand_chunks(good, dtypes)


def expand_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_nested(
        _docs(spark, tables_dir), EXPAND_DTYPES, scratch_path(spark, "expand-quarantine")
    )


PREVIEW_DTYPES = {"AK4Puppijet1_dPhi08": "float32", "nphoLoose": "int32", "derived": "float64"}


def expand_preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Merge documents including derived columns, expand to declared rows, show the first ``n``."""
    rows = expand_nested(_docs(spark, tables_dir), PREVIEW_DTYPES)
    return conform_schema(rows, DERIVED_ROW_SCHEMA).orderBy(*CHUNK_KEY, "entry").limit(n)


# ---------------------------------------------------------------- user code per chunk
MAPPED_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("chunkindex", T.IntegerType()),
        T.StructField("entry", T.IntegerType()),
        T.StructField("derived", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def sum_of_inputs(chunk: dict[str, np.ndarray], dataset: str, chunkindex: int) -> dict[str, np.ndarray]:
    """User code: derived = dPhi08 + nphoLoose, position by position, in double."""
    for name in DERIVE_INPUTS:
        if chunk.get(name) is None:
            raise ChunkError(f"chunk (dataset={dataset}, chunkindex={chunkindex}) lacks column {name}")
    a, b = (np.asarray(chunk[n], dtype=np.float64) for n in DERIVE_INPUTS)
    if len(a) != len(b):
        raise ChunkError(
            f"column size mismatch in chunk (dataset={dataset}, chunkindex={chunkindex}) column {DERIVE_INPUTS[1]}"
        )
    return {"derived": a + b}


def _payload_array(payloads: pa.StructArray, i: int, chunk: str, column: str) -> np.ndarray | None:
    """Row ``i`` of a payload column as a float64 NumPy array (nulls become NaN)."""
    if not payloads[i].is_valid:
        return None
    doubles = payloads.field("doubles")[i]
    values = doubles if doubles.is_valid else payloads.field("longs")[i]
    if not values.is_valid:
        return None
    arr = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
    size = payloads.field("size")[i].as_py()
    if size is not None and size != len(arr):
        raise ChunkError(f"column size mismatch in chunk ({chunk}) column {column}")
    return arr


def map_chunks(
    merged: DataFrame,
    names: tuple[str, ...],
    fn: Callable[[dict[str, np.ndarray], str, int], dict[str, np.ndarray]],
    out_column: str = "derived",
) -> DataFrame:
    """Run ``fn`` once per merged chunk (Arrow batches of chunks), exploded to one row per entry.

    A chunk whose call raises gives one row with ``error`` set and no values.
    """
    ship_package(merged.sparkSession)
    chunks = layouts.nested_to_chunks(merged, list(names))

    out_schema = pa.schema(
        [
            ("dataset", pa.string()), ("chunkindex", pa.int32()), ("entry", pa.int32()),
            ("derived", pa.float64()), ("error", pa.string()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            datasets = batch.column("dataset").to_pylist()
            chunk_ids = batch.column("chunkindex").to_pylist()
            payloads = {n: batch.column(n) for n in names}
            for i, (ds, ci) in enumerate(zip(datasets, chunk_ids)):
                try:
                    chunk = {
                        n: _payload_array(payloads[n], i, f"dataset={datasets[i]}, chunkindex={chunk_ids[i]}", n)
                        for n in names
                    }
                    out = np.asarray(fn(chunk, ds, ci)[out_column], dtype=np.float64)
                except ChunkError as exc:
                    msg = str(exc)
                    if "chunkindex" not in msg:
                        msg = f"chunk (dataset={ds}, chunkindex={ci}): {msg}"
                    yield pa.RecordBatch.from_pydict(
                        {"dataset": [ds], "chunkindex": [ci], "entry": [None], "derived": [None], "error": [msg]},
                        schema=out_schema,
                    )
                    continue
                n = len(out)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ds] * n, pa.string()),
                        pa.array(np.full(n, ci, dtype=np.int32)),
                        pa.array(np.arange(n, dtype=np.int32)),
                        pa.array(out),
                        pa.nulls(n, pa.string()),
                    ],
                    schema=out_schema,
                )

    return chunks.mapInArrow(run, MAPPED_SCHEMA)


def map_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User code per merged chunk; failing chunks are reported, the rest returned exploded."""
    merged = layouts.merge_documents(layouts.only_columns(_docs(spark, tables_dir), DERIVE_INPUTS))
    mapped = map_chunks(merged, DERIVE_INPUTS, sum_of_inputs).checkpoint(eager=True)
    replace_table(
        mapped.where(F.col("error").isNotNull()).select(*CHUNK_KEY, "error"),
        scratch_path(spark, "map-chunks-report"),
    )
    return mapped.where(F.col("error").isNull()).select(*CHUNK_KEY, "entry", "derived")


# ---------------------------------------------------------------- derive and append
def write_nested_store(docs: DataFrame, path: str) -> str:
    return replace_table(docs, path, partition_by=("dataset",))


def derive_append(spark: SparkSession, store_path: str, report_path: str) -> DataFrame:
    """Append one new document holding ``derived`` per chunk with both inputs of equal length.

    Stored documents are never rewritten.  Chunks lacking an input or with
    unequal lengths are written to ``report_path``.  Returns the appended
    values, one row per (dataset, chunkindex, entry).
    """
    docs = scan_store(spark, store_path)
    latest = docs.agg(F.max("written_at")).first()[0]
    merged = layouts.merge_documents(layouts.only_columns(layouts.filter_has_column(docs, DERIVE_INPUTS), DERIVE_INPUTS))
    names = list(DERIVE_INPUTS)
    chunks = layouts.chunk_length_problems(layouts.nested_to_chunks(merged, names), names).checkpoint(eager=True)
    replace_table(layouts.quarantine_rows(chunks), report_path)
    good = chunks.where(F.size("_problems") == 0)
    values = F.zip_with(payload_as_double(F.col(names[0])), payload_as_double(F.col(names[1])), lambda x, y: x + y)
    payload = F.struct(
        F.size(values).cast("int").alias("size"),
        F.lit("float64").alias("dtype"),
        F.lit(None).cast("array<bigint>").alias("longs"),
        values.alias("doubles"),
    ).cast(PAYLOAD_TYPE)
    written_at = (
        F.greatest(F.localtimestamp(), F.lit(str(latest)).cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND"))
        if latest is not None else F.localtimestamp()
    )
    new_docs = good.select(
        *CHUNK_KEY, F.create_map(F.lit("derived"), payload).alias("columns"), written_at.alias("written_at")
    ).checkpoint(eager=True)
    append_table(new_docs.select(*docs.columns), store_path, partition_by=("dataset",))
    out = new_docs.select(*CHUNK_KEY, F.posexplode(F.col("columns")["derived"]["doubles"]).alias("entry", "derived"))
    return out.select(*CHUNK_KEY, F.col("entry").cast("int"), "derived")


def derive_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store_path = scratch_path(spark, "nested-store")
    write_nested_store(_docs(spark, tables_dir), store_path)
    return derive_append(spark, store_path, scratch_path(spark, "derive-skipped"))


# --- SQL (DuckDB) stating what the jobs above return, over the same tables ---

MERGED_ENTRIES_CTE = """
WITH entries AS (
    SELECT dataset, chunkindex, written_at, unnest(map_entries(columns)) AS e FROM chunk_docs
), merged AS (
    SELECT dataset, chunkindex, e.key AS name, e.value AS data, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, chunkindex, e.key ORDER BY written_at DESC) AS k
        FROM entries) WHERE k = 1
)
"""

FILTER_HAS_COLUMN_SQL = """
SELECT dataset, chunkindex, written_at, CAST(cardinality(columns) AS INTEGER) AS n_keys,
       map_contains(columns, 'AK4Puppijet1_dPhi08') AS has_dphi, map_contains(columns, 'nphoLoose') AS has_npho
FROM chunk_docs
WHERE map_contains(columns, 'AK4Puppijet1_dPhi08') OR map_contains(columns, 'nphoLoose')
"""

LIST_COLUMNS_SQL = """
SELECT DISTINCT dataset, chunkindex, unnest(map_keys(columns)) AS "column" FROM chunk_docs
"""

MERGE_COLUMNS_SQL = MERGED_ENTRIES_CTE + """
SELECT dataset, chunkindex, name AS "column", written_at, data.size AS size FROM merged
"""

_MERGED_VALUES = MERGED_ENTRIES_CTE + """
, vals AS (
    SELECT dataset, chunkindex, name, data.size AS size,
           coalesce(data.doubles, list_transform(data.longs, lambda x: CAST(x AS DOUBLE))) AS d
    FROM merged WHERE name IN ({names})
), good AS (
    SELECT dataset, chunkindex FROM vals GROUP BY 1, 2
    HAVING count(*) = {n} AND min(size) = max(size) AND min(len(d)) = max(len(d)) AND min(size) = min(len(d))
)
"""

DERIVED_VALUES_SQL = _MERGED_VALUES.format(names="'AK4Puppijet1_dPhi08', 'nphoLoose'", n=2) + """
, a AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'AK4Puppijet1_dPhi08'),
  b AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'nphoLoose')
SELECT a.dataset, a.chunkindex, CAST(i AS INTEGER) AS entry, a.d[i + 1] + b.d[i + 1] AS derived
FROM (SELECT *, unnest(range(len(d))) AS i FROM a) a JOIN b USING (dataset, chunkindex)
"""

EXPAND_CHUNKS_SQL = _MERGED_VALUES.format(names="'AK4Puppijet1_dPhi08', 'nphoLoose', 'AK8Puppijet0_pt'", n=3) + """
, a AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'AK4Puppijet1_dPhi08'),
  b AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'nphoLoose'),
  c AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'AK8Puppijet0_pt')
SELECT a.dataset, a.chunkindex, CAST(i AS INTEGER) AS entry, CAST(a.d[i + 1] AS FLOAT) AS AK4Puppijet1_dPhi08,
       CAST(b.d[i + 1] AS INTEGER) AS nphoLoose, CAST(c.d[i + 1] AS FLOAT) AS AK8Puppijet0_pt
FROM (SELECT *, unnest(range(len(d))) AS i FROM a) a JOIN b USING (dataset, chunkindex) JOIN c USING (dataset, chunkindex)
"""

EXPAND_PREVIEW_SQL = _MERGED_VALUES.format(names="'AK4Puppijet1_dPhi08', 'nphoLoose', 'derived'", n=3) + """
, a AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'AK4Puppijet1_dPhi08'),
  b AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'nphoLoose'),
  c AS (SELECT v.* FROM vals v JOIN good USING (dataset, chunkindex) WHERE name = 'derived')
SELECT a.dataset, a.chunkindex, CAST(i AS INTEGER) AS entry, CAST(a.d[i + 1] AS FLOAT) AS AK4Puppijet1_dPhi08,
       CAST(b.d[i + 1] AS INTEGER) AS nphoLoose, CAST(c.d[i + 1] AS FLOAT) AS derived
FROM (SELECT *, unnest(range(len(d))) AS i FROM a) a JOIN b USING (dataset, chunkindex) JOIN c USING (dataset, chunkindex)
ORDER BY 1, 2, 3 LIMIT 10
"""
