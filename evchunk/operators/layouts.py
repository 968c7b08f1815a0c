"""Converting between the four layouts of event data.

``E``: one row per event (``dataset, chunkindex, entry`` + columns).
``C``: one row per chunk, one array per column, element ``i`` = entry ``i``.
``L``: long records, one per (chunk, column): ``dataset, chunkindex, column, data``.
``N``: nested documents, ``dataset, chunkindex, columns map<name, payload>``; a
chunk's columns may be spread over several documents.

E -> C is the only step that gathers rows (one shuffle keyed by chunk; a chunk
holds at most the chunk size of events, which bounds every group).  C -> L/N and
C -> E are generators that run where the data is.  L -> C and N -> C gather each
chunk's records with one shuffle keyed by chunk and pick the current record of
each column inside that aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evchunk.functions.payload import dtype_of, pack_array, payload_length, payload_values
from evchunk.operators.chunking import CHUNK_KEY

CURRENT_ORDER = ("written_at", "record_id")


# ---------------------------------------------------------------- E -> C
def pack_chunks(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """E -> C: per chunk, ``size`` and one array per column in entry order.

    All columns are collected in one struct led by ``entry`` and sorted once,
    so every array has the same order whatever the input order or partitioning.
    Nulls and NaN inside the arrays are kept.
    """
    rows = F.array_sort(F.collect_list(F.struct("entry", *[F.col(f"`{c}`") for c in columns])))
    packed = events.groupBy(*CHUNK_KEY).agg(rows.alias("_rows"))
    return packed.select(
        *CHUNK_KEY,
        F.size("_rows").cast("int").alias("size"),
        *[F.col("_rows").getField(c).alias(c) for c in columns],
    )


def column_dtypes(events: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """NumPy type names of event columns, from the Spark schema."""
    return {c: dtype_of(events.schema[c].dataType) for c in columns}


# ---------------------------------------------------------------- C -> L / N
def melt_to_long(chunks: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """C -> L: one record per chunk and column: ``dataset, chunkindex, column, data``.

    ``inline`` over an array of (name, payload) structs keeps every payload
    exact (no widening of integer arrays to double, as an unpivot would do).
    """
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("column"), pack_array(F.col(f"`{name}`"), dt).alias("data"))
            for name, dt in dtypes.items()
        ]
    )
    return chunks.select(*CHUNK_KEY, F.inline(entries))


def melt_to_nested(chunks: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """C -> N: one document per chunk with a map from column name to payload."""
    kv = []
    for name, dt in dtypes.items():
        kv += [F.lit(name), pack_array(F.col(f"`{name}`"), dt)]
    return chunks.select(*CHUNK_KEY, F.create_map(*kv).alias("columns"))


def flat_payload(long: DataFrame) -> DataFrame:
    """Long records with the payload fields lifted: size, dtype, longs, doubles."""
    return long.select(
        *CHUNK_KEY, "column",
        F.col("data.size").alias("size"), F.col("data.dtype").alias("dtype"),
        F.col("data.longs").alias("longs"), F.col("data.doubles").alias("doubles"),
    )


# ---------------------------------------------------------------- L
def current_order() -> Column:
    """Records are ordered by write time, then by record id (later written wins)."""
    return F.struct(*[F.col(c) for c in CURRENT_ORDER])


def latest_column_records(records: DataFrame) -> DataFrame:
    """Per (dataset, chunkindex, column): the current record's id, time and size, and the count."""
    cur = F.max_by(F.struct("record_id", "written_at", F.col("data.size").alias("size")), current_order())
    agg = records.groupBy(*CHUNK_KEY, "column").agg(
        cur.alias("cur"), F.count(F.lit(1)).alias("n_records")
    )
    return agg.select(
        *CHUNK_KEY, "column",
        F.col("cur.record_id").alias("record_id"),
        F.col("cur.written_at").alias("written_at"),
        F.col("cur.size").alias("size"),
        "n_records",
    )


def select_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the long records of the named columns (exact names); the filter reaches the scan."""
    return records.where(F.col("column").isin(list(names)))


def assemble_long(records: DataFrame, names: Sequence[str], every_chunk: bool = False) -> DataFrame:
    """L -> C: one row per chunk holding the current payload of each named column.

    One shuffle keyed by chunk.  Each column's payload is the ``max_by`` over
    the chunk's records of that name, ordered by (written_at, record_id); a
    column with no record is null.  Only records of the named columns enter.
    Records without ``written_at`` and ``record_id`` (a freshly melted chunk
    set, one record per name) need no ordering.  With ``every_chunk``, chunks
    that hold none of the named columns are rows too, all null; their keys come
    from a scan that reads nothing else.
    """
    rec = select_columns(records, names)
    if every_chunk:
        rec = rec.unionByName(records.select(*CHUNK_KEY).distinct(), allowMissingColumns=True)
    versioned = all(c in records.columns for c in CURRENT_ORDER)
    order = current_order() if versioned else F.lit(0)
    aggs = []
    for name in names:
        mine = F.col("column") == name
        aggs.append(F.max_by(F.when(mine, F.col("data")), F.when(mine, order)).alias(name))
    return rec.groupBy(*CHUNK_KEY).agg(*aggs)


# ---------------------------------------------------------------- N
def filter_has_column(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep documents whose map has any of the named keys; their other entries stay."""
    cond = F.lit(False)
    for n in names:
        cond = cond | F.map_contains_key("columns", n)
    return docs.where(cond)


def list_columns(docs: DataFrame) -> DataFrame:
    """Distinct (dataset, chunkindex, column) over the documents' map keys."""
    return docs.select(*CHUNK_KEY, F.explode(F.map_keys("columns")).alias("column")).distinct()


def only_columns(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Documents whose maps keep the named entries only; a document with none of them stays, empty."""
    return docs.withColumn("columns", F.map_filter("columns", lambda k, v: k.isin(list(names))))


def merge_documents(docs: DataFrame) -> DataFrame:
    """N -> one merged document per chunk: the union of keys, the latest written entry winning.

    One shuffle keyed by chunk.  The chunk's documents are sorted by write time
    and folded: each newer document's entries replace older entries of the
    same name, so no map ever holds a key twice.  Identical repeated documents
    fold to the same result.  ``written_at`` of each entry's document is kept
    beside the map.
    """
    gathered = docs.groupBy(*CHUNK_KEY).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "written_at",
                    F.transform_values("columns", lambda k, v: F.struct(v.alias("p"), F.col("written_at").alias("w"))).alias("m"),
                )
            ),
            lambda a, b: F.when(a["written_at"] < b["written_at"], -1)
            .when(a["written_at"] > b["written_at"], 1)
            .otherwise(0),
        ).alias("_docs")
    )
    first = F.col("_docs")[0]["m"]
    merged = F.aggregate(
        F.slice("_docs", 2, F.greatest(F.size("_docs"), F.lit(1))),
        first,
        lambda acc, d: F.map_concat(
            F.map_filter(acc, lambda k, v: ~F.map_contains_key(d["m"], k)), d["m"]
        ),
    )
    return gathered.select(*CHUNK_KEY, merged.alias("_merged")).select(
        *CHUNK_KEY,
        F.transform_values("_merged", lambda k, v: v["p"]).alias("columns"),
        F.transform_values("_merged", lambda k, v: v["w"]).alias("written"),
    )


def merged_entries(docs: DataFrame) -> DataFrame:
    """One row per (dataset, chunkindex, column) of the merged documents, with its write time and size.

    Entries are reduced to their sizes before the shuffle.
    """
    sizes = docs.withColumn("columns", F.map_from_arrays(F.map_keys("columns"), F.map_values("columns")["size"]))
    return merge_documents(sizes).select(
        *CHUNK_KEY,
        F.explode("columns").alias("column", "data"),
        "written",
    ).select(
        *CHUNK_KEY, "column",
        F.element_at("written", F.col("column")).alias("written_at"),
        F.col("data").alias("size"),
    )


def nested_to_chunks(merged: DataFrame, names: Sequence[str]) -> DataFrame:
    """Merged documents -> C-shaped payload columns (null where a chunk lacks the name)."""
    return merged.select(*CHUNK_KEY, *[F.element_at("columns", F.lit(n)).alias(n) for n in names])


# ---------------------------------------------------------------- checks
def chunk_length_problems(chunks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per chunk of payload columns: an array of (column, reason) for each problem.

    A column is ``missing`` when the chunk has no payload for it, and
    ``size_mismatch`` when its declared size or array length differs from the
    longest length among the chunk's payloads.  An empty array means the chunk
    is consistent.
    """
    lengths = []
    for n in names:
        p = F.col(f"`{n}`")
        lengths += [p.getField("size"), payload_length(p)]
    ref = F.greatest(*lengths) if len(lengths) > 1 else lengths[0]
    items = []
    for n in names:
        p = F.col(f"`{n}`")
        reason = F.when(p.isNull(), F.lit("missing")).when(
            (F.coalesce(p.getField("size"), F.lit(-1)) != ref)
            | (F.coalesce(payload_length(p), F.lit(-1)) != ref),
            F.lit("size_mismatch"),
        )
        items.append(F.struct(F.lit(n).alias("column"), reason.alias("reason")))
    return chunks.withColumn("_problems", F.filter(F.array(*items), lambda s: s["reason"].isNotNull()))


def guard_consistent(chunks_with_problems: DataFrame) -> DataFrame:
    """Fail the job when any chunk has a problem, naming its dataset, chunk and column.

    The check runs inside the job that consumes the chunks (a filter Spark
    cannot remove), so no extra pass over the data is made.
    """
    first = F.col("_problems")[0]
    msg = F.concat(
        F.lit("column size mismatch in chunk (dataset="), F.col("dataset"),
        F.lit(", chunkindex="), F.col("chunkindex").cast("string"),
        F.lit(") column "), first["column"], F.lit(": "), first["reason"],
    )
    return chunks_with_problems.where(F.assert_true(F.size("_problems") == 0, msg).isNull())


def quarantine_rows(chunks_with_problems: DataFrame) -> DataFrame:
    """Chunks with problems as rows: dataset, chunkindex, column, reason."""
    return chunks_with_problems.where(F.size("_problems") > 0).select(
        *CHUNK_KEY, F.inline("_problems")
    )


# ---------------------------------------------------------------- C -> E
def expand_chunks(chunks: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """C (payload columns) -> E: one row per position, values restored to their types.

    ``posexplode(arrays_zip(...))`` runs where the chunk is; no shuffle.  Only
    consistent chunks should reach it: ``arrays_zip`` pads short arrays with nulls.
    """
    names = list(dtypes)
    arrays = [payload_values(F.col(f"`{n}`"), dtypes[n]).alias(n) for n in names]
    zipped = chunks.select(*CHUNK_KEY, F.arrays_zip(*arrays).alias("_z"))
    return zipped.select(*CHUNK_KEY, F.posexplode("_z").alias("entry", "_v")).select(
        *CHUNK_KEY,
        F.col("entry").cast("int").alias("entry"),
        *[F.col("_v").getField(n).alias(n) for n in names],
    )


def expand_arrays(chunks: DataFrame, names: Sequence[str]) -> DataFrame:
    """C (plain arrays) -> E: one row per position."""
    zipped = chunks.select(*CHUNK_KEY, F.arrays_zip(*[F.col(f"`{n}`") for n in names]).alias("_z"))
    return zipped.select(*CHUNK_KEY, F.posexplode("_z").alias("entry", "_v")).select(
        *CHUNK_KEY,
        F.col("entry").cast("int").alias("entry"),
        *[F.col("_v").getField(n).alias(n) for n in names],
    )
