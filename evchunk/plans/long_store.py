"""Jobs over the long store: one record per (dataset, chunkindex, column).

The current record of a (dataset, chunkindex, column) is the one written last
(latest ``written_at``, then highest ``record_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import scratch_path
from evchunk.errors import ColumnRequestError
from evchunk.functions.payload import payload_as_double, payload_length
from evchunk.operators import layouts
from evchunk.operators.chunking import CHUNK_KEY
from evchunk.operators.histogram import mass_histogram
from evchunk.operators.schema import expand_struct, flatten_nested
from evchunk.sources.store import append_table, replace_table, save_result, scan_store
from evchunk.sources.tables import read_table

# The long store is partitioned by dataset; within files records are sorted by
# column, so a filter on column names skips row groups by their statistics.
LONG_PARTITIONS = ("dataset",)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_records")


# ---------------------------------------------------------------- projections
ANALYSIS_REQUEST = ("AK8Puppijet0_pt", "nphoLoose")


def select_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records of the named columns, after checking every name is stored somewhere."""
    names = list(names)
    if not names:
        raise ColumnRequestError("the column list is empty")
    kept = layouts.select_columns(records, names)
    found = {r["column"] for r in kept.select("column").distinct().collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise ColumnRequestError(f"columns stored in no record: {missing}")
    return kept


def select_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = select_records(_records(spark, tables_dir), ANALYSIS_REQUEST)
    return kept.select("record_id", *CHUNK_KEY, "column", F.col("data.size").alias("size"))


def expand_struct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_struct(
        _records(spark, tables_dir), ["record_id", *CHUNK_KEY, "column"], "data", ["size", "dtype"]
    )


def flatten_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_nested(_records(spark, tables_dir))


def latest_column_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.latest_column_records(_records(spark, tables_dir))


# ---------------------------------------------------------------- reports
def duplicate_record_report(records: DataFrame) -> DataFrame:
    """Chunk columns written more than once, how many distinct payloads, and when."""
    agg = records.groupBy(*CHUNK_KEY, "column").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("data").alias("n_distinct"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    return agg.where(F.col("n_records") > 1)


def duplicate_record_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_record_report(_records(spark, tables_dir))


# Columns every chunk of the long store is expected to hold.
EXPECTED_COLUMNS = (
    "AK8Puppijet0_pt", "AK8Puppijet0_msd", "AK8Puppijet0_eta", "AK8Puppijet0_N2sdb1",
    "AK8Puppijet0_deepdoubleb", "AK4Puppijet1_dPhi08", "pfmet", "scale1fb", "nphoLoose",
    "nAK4PuppijetsPt30", "passJson", "triggerBits",
)


def chunk_completeness(records: DataFrame, expected: Sequence[str] = EXPECTED_COLUMNS) -> DataFrame:
    """(dataset, chunkindex, missing_column) for each expected column a chunk has no record of.

    Per chunk, the set of names held (bounded by the number of columns) is
    subtracted from the expected list; no pairing of chunks with names.
    """
    present = records.where(F.col("column").isin(list(expected))).groupBy(*CHUNK_KEY).agg(
        F.collect_set("column").alias("present")
    )
    chunks = records.select(*CHUNK_KEY).distinct()
    j = chunks.join(present, list(CHUNK_KEY), "left")
    want = F.array(*[F.lit(c) for c in expected])
    missing = F.array_except(want, F.coalesce(F.col("present"), F.array().cast("array<string>")))
    return j.select(*CHUNK_KEY, F.explode(missing).alias("missing_column"))


def chunk_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunk_completeness(_records(spark, tables_dir))


def store_inventory(records: DataFrame) -> DataFrame:
    """Per dataset: chunks, records, column names, events and the range of write times."""
    base = records.groupBy("dataset").agg(
        F.countDistinct("chunkindex").alias("n_chunks"),
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("column").alias("n_columns"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    cur = layouts.latest_column_records(records)
    events = (
        cur.groupBy(*CHUNK_KEY).agg(F.max("size").alias("n"))
        .groupBy("dataset").agg(F.sum("n").cast("bigint").alias("n_events"))
    )
    return base.join(events, "dataset", "left").select(
        "dataset", "n_chunks", "n_records", "n_columns",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        "first_written", "last_written",
    )


def store_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_inventory(_records(spark, tables_dir))


REQUESTED_COLUMNS = (
    "AK8Puppijet0_pt", "AK8Puppijet0_msd", "nphoLoose", "derived", "AK8Puppijet0_pt_JESUp",
)


def check_requested_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per dataset and requested name: chunks, chunks holding it, and complete/partial/absent."""
    names = list(names)
    if not names:
        raise ColumnRequestError("the column list is empty")
    chunks = records.groupBy("dataset").agg(F.countDistinct("chunkindex").alias("n_chunks"))
    with_name = (
        records.where(F.col("column").isin(names))
        .groupBy("dataset", F.col("column").alias("name"))
        .agg(F.countDistinct("chunkindex").alias("n_with"))
    )
    grid = chunks.select("dataset", "n_chunks", F.explode(F.array(*[F.lit(n) for n in names])).alias("name"))
    j = grid.join(with_name, ["dataset", "name"], "left").withColumn(
        "n_with", F.coalesce(F.col("n_with"), F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("n_with") == F.col("n_chunks"), "complete")
        .when(F.col("n_with") == 0, "absent")
        .otherwise("partial")
    )
    return j.select("dataset", "name", "n_chunks", "n_with", status.alias("status"))


def check_requested_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_requested_columns(_records(spark, tables_dir), REQUESTED_COLUMNS)


def current_records(records: DataFrame) -> DataFrame:
    """The current record of every (dataset, chunkindex, column), whole."""
    return records.groupBy(*CHUNK_KEY, "column").agg(
        F.max_by(F.struct("record_id", "data", "written_at"), layouts.current_order()).alias("r")
    ).select(*CHUNK_KEY, "column", "r.record_id", "r.data", "r.written_at")


def check_chunk_sizes(records: DataFrame, guard: bool = False) -> DataFrame:
    """Per chunk: current records, min and max of declared sizes and array lengths, consistency.

    With ``guard`` the job fails, naming dataset, chunk and column, when a
    chunk is inconsistent.
    """
    cur = current_records(records).select(
        *CHUNK_KEY, "column",
        F.col("data.size").alias("size"),
        payload_length(F.col("data")).alias("length"),
    )
    per = cur.groupBy(*CHUNK_KEY).agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.least(F.min("size"), F.min("length")).alias("min_size"),
        F.greatest(F.max("size"), F.max("length")).alias("max_size"),
        # Where sizes differ, the column with the smallest one disagrees with the longest.
        F.min_by("column", F.least("size", "length")).alias("_short"),
    ).withColumn("consistent", F.col("min_size") == F.col("max_size"))
    if guard:
        msg = F.concat(
            F.lit("column size mismatch in chunk (dataset="), F.col("dataset"),
            F.lit(", chunkindex="), F.col("chunkindex").cast("string"),
            F.lit(") column "), F.col("_short"),
        )
        per = per.where(F.assert_true(F.col("consistent"), msg).isNull())
    return per.select(*CHUNK_KEY, "n_columns", "min_size", "max_size", "consistent")


def check_chunk_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_chunk_sizes(_records(spark, tables_dir))


# ---------------------------------------------------------------- L -> E
PIVOT_DTYPES = {
    "AK8Puppijet0_pt": "float32",
    "AK8Puppijet0_msd": "float32",
    "nphoLoose": "int32",
    "triggerBits": "uint64",
}


def pivot_to_events(
    spark: SparkSession, records: DataFrame, dtypes: dict[str, str], quarantine_path: str
) -> DataFrame:
    """L -> C -> E for the named columns; inconsistent chunks are written to a quarantine table.

    The assembled chunks are materialized once (a written checkpoint) so the
    quarantine write and the expansion read the same chunks without
    recomputing the shuffle.
    """
    names = list(dtypes)
    chunks = layouts.chunk_length_problems(layouts.assemble_long(records, names, every_chunk=True), names)
    chunks = chunks.checkpoint(eager=True)
    replace_table(layouts.quarantine_rows(chunks), quarantine_path)
    good = chunks.where(F.size("_problems") == 0).drop("_problems")
    return layouts.expand_chunks(good, dtypes)


def pivot_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_to_events(
        spark, _records(spark, tables_dir), PIVOT_DTYPES, scratch_path(spark, "pivot-quarantine")
    )


# ---------------------------------------------------------------- analysis on L
LONG_ANALYSIS_DTYPES = {
    "AK8Puppijet0_pt": "float32",
    "AK8Puppijet0_msd": "float32",
    "scale1fb": "float32",
    "passJson": "int8",
}


def _long_analysis_events(chunks: DataFrame) -> DataFrame:
    names = list(LONG_ANALYSIS_DTYPES)
    vals = {n: payload_as_double(F.col(f"`{n}`")) for n in names}
    zipped = chunks.select("dataset", "chunkindex", F.arrays_zip(*[vals[n].alias(n) for n in names]).alias("_z"))
    return zipped.select("dataset", F.explode("_z").alias("_v")).select(
        "dataset", *[F.col("_v").getField(n).alias(n) for n in names]
    )


def long_record_analysis(records: DataFrame, guard: bool = True) -> DataFrame:
    """The analysis histogram from long records: select, assemble, check lengths, fill, merge."""
    names = list(LONG_ANALYSIS_DTYPES)
    chunks = layouts.chunk_length_problems(layouts.assemble_long(records, names), names)
    if guard:
        chunks = layouts.guard_consistent(chunks)
    events = _long_analysis_events(chunks)
    return mass_histogram(events).select("dataset", "bin", "n", "sumw", "sumw2")


def long_record_analysis_job(spark: SparkSession, tables_dir: str, result_path: str | None = None) -> DataFrame:
    hist = long_record_analysis(_records(spark, tables_dir), guard=True)
    return save_result(hist, result_path or scratch_path(spark, "long-analysis-result"))


def quarantine_bad_chunks(records: DataFrame, quarantine_path: str) -> DataFrame:
    """The long-record analysis over good chunks only; bad chunks go to a quarantine table."""
    names = list(LONG_ANALYSIS_DTYPES)
    chunks = layouts.chunk_length_problems(layouts.assemble_long(records, names, every_chunk=True), names)
    chunks = chunks.checkpoint(eager=True)
    replace_table(layouts.quarantine_rows(chunks), quarantine_path)
    good = chunks.where(F.size("_problems") == 0)
    return mass_histogram(_long_analysis_events(good)).select("dataset", "bin", "n", "sumw", "sumw2")


def quarantine_bad_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_bad_chunks(_records(spark, tables_dir), scratch_path(spark, "bad-chunks"))


# ---------------------------------------------------------------- append
def write_long_store(records: DataFrame, path: str) -> str:
    """Write long records as a store partitioned by dataset and sorted by column."""
    return replace_table(records.sortWithinPartitions("dataset", "column", "chunkindex"), path, partition_by=LONG_PARTITIONS)


def scan_long_store(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Scan a long store; naming columns skips the row groups of others."""
    where = F.col("column").isin(list(names)) if names else None
    return scan_store(spark, path, where=where)


def after_stored_records(store: DataFrame) -> tuple[Column, Column]:
    """``record_id`` and ``written_at`` for new records: above every stored id, and after every stored write."""
    last = store.agg(F.max("record_id").alias("id"), F.max("written_at").alias("at")).first()
    written_at = F.localtimestamp()
    if last["at"] is not None:
        written_at = F.greatest(written_at, F.lit(str(last["at"])).cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND"))
    return F.lit(int(last["id"] or 0) + 1) + F.monotonically_increasing_id(), written_at


def append_derived_records(
    spark: SparkSession, store_path: str, report_path: str, a: str = "AK4Puppijet1_dPhi08",
    b: str = "nphoLoose", name: str = "derived",
) -> DataFrame:
    """Append ``name = a + b`` (float64) as new long records; stored records are never touched.

    Chunks whose current ``a`` and ``b`` are missing or differ in length are
    written to ``report_path`` instead.  New records get ids above every stored
    id and a write time after every stored one.  Returns the current ``name``
    values of the derived chunks, read back, one row per event.
    """
    store = scan_long_store(spark, store_path)
    record_id, written_at = after_stored_records(store)
    chunks = layouts.chunk_length_problems(layouts.assemble_long(store, [a, b], every_chunk=True), [a, b]).checkpoint(eager=True)
    replace_table(layouts.quarantine_rows(chunks), report_path)
    good = chunks.where(F.size("_problems") == 0)
    values = F.zip_with(payload_as_double(F.col(a)), payload_as_double(F.col(b)), lambda x, y: x + y)
    new = good.select(
        record_id.alias("record_id"),
        *CHUNK_KEY,
        F.lit(name).alias("column"),
        F.struct(
            F.size(values).cast("int").alias("size"),
            F.lit("float64").alias("dtype"),
            F.lit(None).cast("array<bigint>").alias("longs"),
            values.alias("doubles"),
        ).alias("data"),
        written_at.alias("written_at"),
    )
    append_table(new.select(*store.columns), store_path, partition_by=LONG_PARTITIONS)
    derived_chunks = good.select(*CHUNK_KEY)
    back = scan_long_store(spark, store_path, [name])
    current = layouts.assemble_long(back, [name]).join(derived_chunks, list(CHUNK_KEY), "left_semi")
    out = current.select(*CHUNK_KEY, F.posexplode(F.col(f"{name}.doubles")).alias("entry", name))
    return out.select(*CHUNK_KEY, F.col("entry").cast("int"), name)


def append_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the long store to a writable location, append ``derived`` records, read them back."""
    store_path = scratch_path(spark, "long-store")
    records = _records(spark, tables_dir)
    write_long_store(records, store_path)
    return append_derived_records(spark, store_path, scratch_path(spark, "append-skipped"))


# --- SQL (DuckDB) stating what the jobs above return, over the same tables ---

CURRENT_RECORDS_CTE = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, chunkindex, "column"
                                     ORDER BY written_at DESC, record_id DESC) AS k,
               count(*) OVER (PARTITION BY dataset, chunkindex, "column") AS n_records
        FROM column_records) WHERE k = 1
)
"""

SELECT_COLUMNS_SQL = """
SELECT record_id, dataset, chunkindex, "column", data.size AS size FROM column_records
WHERE "column" IN ('AK8Puppijet0_pt', 'nphoLoose')
"""

EXPAND_STRUCT_SQL = """
SELECT record_id, dataset, chunkindex, "column", data.size AS size, data.dtype AS dtype FROM column_records
"""

LATEST_COLUMN_RECORDS_SQL = CURRENT_RECORDS_CTE + """
SELECT dataset, chunkindex, "column", record_id, written_at, data.size AS size, n_records FROM cur
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT dataset, chunkindex, "column", count(*) AS n_records, count(DISTINCT data) AS n_distinct,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM column_records GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CHUNK_COMPLETENESS_SQL = """
WITH chunks AS (SELECT DISTINCT dataset, chunkindex FROM column_records),
expected AS (SELECT unnest(['AK8Puppijet0_pt', 'AK8Puppijet0_msd', 'AK8Puppijet0_eta', 'AK8Puppijet0_N2sdb1',
    'AK8Puppijet0_deepdoubleb', 'AK4Puppijet1_dPhi08', 'pfmet', 'scale1fb', 'nphoLoose',
    'nAK4PuppijetsPt30', 'passJson', 'triggerBits']) AS missing_column)
SELECT c.dataset, c.chunkindex, e.missing_column FROM chunks c, expected e
WHERE NOT EXISTS (SELECT 1 FROM column_records r WHERE r.dataset = c.dataset AND r.chunkindex = c.chunkindex
                  AND r."column" = e.missing_column)
"""

STORE_INVENTORY_SQL = CURRENT_RECORDS_CTE + """
, ev AS (SELECT dataset, sum(n) AS n_events FROM (
    SELECT dataset, chunkindex, max(data.size) AS n FROM cur GROUP BY 1, 2) GROUP BY 1)
SELECT r.dataset, count(DISTINCT r.chunkindex) AS n_chunks, count(*) AS n_records,
       count(DISTINCT r."column") AS n_columns, CAST(any_value(ev.n_events) AS BIGINT) AS n_events,
       min(r.written_at) AS first_written, max(r.written_at) AS last_written
FROM column_records r JOIN ev USING (dataset) GROUP BY r.dataset
"""

CHECK_REQUESTED_COLUMNS_SQL = """
WITH chunks AS (SELECT dataset, count(DISTINCT chunkindex) AS n_chunks FROM column_records GROUP BY 1),
names AS (SELECT unnest(['AK8Puppijet0_pt', 'AK8Puppijet0_msd', 'nphoLoose', 'derived', 'AK8Puppijet0_pt_JESUp']) AS name),
w AS (SELECT dataset, "column" AS name, count(DISTINCT chunkindex) AS n_with FROM column_records GROUP BY 1, 2)
SELECT c.dataset, n.name, c.n_chunks, coalesce(w.n_with, 0) AS n_with,
       CASE WHEN coalesce(w.n_with, 0) = c.n_chunks THEN 'complete' WHEN coalesce(w.n_with, 0) = 0 THEN 'absent'
            ELSE 'partial' END AS status
FROM chunks c CROSS JOIN names n LEFT JOIN w ON w.dataset = c.dataset AND w.name = n.name
"""

CHECK_CHUNK_SIZES_SQL = CURRENT_RECORDS_CTE + """
SELECT dataset, chunkindex, count(*) AS n_columns,
       least(min(data.size), min(len(coalesce(data.doubles, data.longs)))) AS min_size,
       greatest(max(data.size), max(len(coalesce(data.doubles, data.longs)))) AS max_size,
       least(min(data.size), min(len(coalesce(data.doubles, data.longs))))
         = greatest(max(data.size), max(len(coalesce(data.doubles, data.longs)))) AS consistent
FROM cur GROUP BY 1, 2
"""

_GOOD_CHUNKS = """
, sel AS (SELECT * FROM cur WHERE "column" IN ({names})),
good AS (
    SELECT dataset, chunkindex FROM sel GROUP BY 1, 2
    HAVING count(*) = {n}
       AND min(data.size) = max(data.size)
       AND min(len(coalesce(data.doubles, data.longs))) = max(len(coalesce(data.doubles, data.longs)))
       AND min(data.size) = min(len(coalesce(data.doubles, data.longs)))
)
"""

PIVOT_COLUMNS_SQL = CURRENT_RECORDS_CTE + _GOOD_CHUNKS.format(
    names="'AK8Puppijet0_pt', 'AK8Puppijet0_msd', 'nphoLoose', 'triggerBits'", n=4
) + """
, vals AS (
    SELECT s.dataset, s.chunkindex, s."column", coalesce(s.data.doubles, list_transform(s.data.longs, lambda x: CAST(x AS DOUBLE))) AS d,
           s.data.longs AS l
    FROM sel s JOIN good USING (dataset, chunkindex)
), pt AS (SELECT dataset, chunkindex, d FROM vals WHERE "column" = 'AK8Puppijet0_pt'),
   ms AS (SELECT dataset, chunkindex, d FROM vals WHERE "column" = 'AK8Puppijet0_msd'),
   np AS (SELECT dataset, chunkindex, l FROM vals WHERE "column" = 'nphoLoose'),
   tb AS (SELECT dataset, chunkindex, l FROM vals WHERE "column" = 'triggerBits'),
   idx AS (SELECT dataset, chunkindex, unnest(range(len(d))) AS i FROM pt)
SELECT idx.dataset, idx.chunkindex, CAST(idx.i AS INTEGER) AS entry,
       CAST(pt.d[idx.i + 1] AS FLOAT) AS AK8Puppijet0_pt, CAST(ms.d[idx.i + 1] AS FLOAT) AS AK8Puppijet0_msd,
       CAST(np.l[idx.i + 1] AS INTEGER) AS nphoLoose,
       CAST(CASE WHEN tb.l[idx.i + 1] < 0 THEN CAST(tb.l[idx.i + 1] AS HUGEINT) + 18446744073709551616
                 ELSE tb.l[idx.i + 1] END AS DECIMAL(20, 0)) AS triggerBits
FROM idx JOIN pt USING (dataset, chunkindex) JOIN ms USING (dataset, chunkindex)
     JOIN np USING (dataset, chunkindex) JOIN tb USING (dataset, chunkindex)
"""

_LONG_ANALYSIS = CURRENT_RECORDS_CTE + _GOOD_CHUNKS.format(
    names="'AK8Puppijet0_pt', 'AK8Puppijet0_msd', 'scale1fb', 'passJson'", n=4
) + """
, vals AS (
    SELECT s.dataset, s.chunkindex, s."column",
           coalesce(s.data.doubles, list_transform(s.data.longs, lambda x: CAST(x AS DOUBLE))) AS d
    FROM sel s JOIN good USING (dataset, chunkindex)
), ev AS (
    SELECT p.dataset, p.d[i + 1] AS pt, m.d[i + 1] AS x, w.d[i + 1] AS w, j.d[i + 1] AS pj
    FROM (SELECT dataset, chunkindex, d, unnest(range(len(d))) AS i FROM vals WHERE "column" = 'AK8Puppijet0_pt') p
    JOIN (SELECT dataset, chunkindex, d FROM vals WHERE "column" = 'AK8Puppijet0_msd') m USING (dataset, chunkindex)
    JOIN (SELECT dataset, chunkindex, d FROM vals WHERE "column" = 'scale1fb') w USING (dataset, chunkindex)
    JOIN (SELECT dataset, chunkindex, d FROM vals WHERE "column" = 'passJson') j USING (dataset, chunkindex)
)
SELECT dataset,
       CAST(CASE WHEN x < 0 THEN 0 WHEN x >= 200 THEN 21 ELSE floor(x / 10) + 1 END AS BIGINT) AS bin,
       count(*) AS n, sum(w) AS sumw, sum(w * w) AS sumw2
FROM ev WHERE pj = 1 AND pt >= 450 AND NOT isnan(pt) AND x IS NOT NULL AND NOT isnan(x)
GROUP BY 1, 2
"""

QUARANTINE_BAD_CHUNKS_SQL = _LONG_ANALYSIS
# When every chunk is consistent the guarded job returns the same rows.
LONG_RECORD_ANALYSIS_SQL = _LONG_ANALYSIS

APPEND_COLUMNS_SQL = CURRENT_RECORDS_CTE + _GOOD_CHUNKS.format(
    names="'AK4Puppijet1_dPhi08', 'nphoLoose'", n=2
) + """
, a AS (SELECT dataset, chunkindex, coalesce(data.doubles, list_transform(data.longs, lambda x: CAST(x AS DOUBLE))) AS d
        FROM sel JOIN good USING (dataset, chunkindex) WHERE "column" = 'AK4Puppijet1_dPhi08'),
  b AS (SELECT dataset, chunkindex, coalesce(data.doubles, list_transform(data.longs, lambda x: CAST(x AS DOUBLE))) AS d
        FROM sel JOIN good USING (dataset, chunkindex) WHERE "column" = 'nphoLoose')
SELECT a.dataset, a.chunkindex, CAST(i AS INTEGER) AS entry, a.d[i + 1] + b.d[i + 1] AS derived
FROM (SELECT *, unnest(range(len(d))) AS i FROM a) a JOIN b USING (dataset, chunkindex)
"""

FLATTEN_NESTED_SQL = """
SELECT record_id, dataset, chunkindex, "column", data.size AS data_size, data.dtype AS data_dtype,
       data.longs AS data_longs, data.doubles AS data_doubles, written_at
FROM column_records
"""
