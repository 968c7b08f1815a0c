"""New columns computed from stored ones by any expressions, appended to the long store.

An expression works on the elements of one position: it gets the stored columns by name and
returns the new element.  Each chunk's arrays are zipped and mapped where they are, so the
events are never exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import checkpointed, scratch_path
from evchunk.errors import ChunkError
from evchunk.functions.payload import DTYPE_TO_SPARK, FLOAT_DTYPES, PAYLOAD_TYPE, pack_array, payload_as_double
from evchunk.operators import layouts
from evchunk.operators.chunking import CHUNK_KEY
from evchunk.plans.long_store import CURRENT_RECORDS_CTE, LONG_PARTITIONS, after_stored_records, scan_long_store, write_long_store
from evchunk.sources.store import append_table, replace_table
from evchunk.sources.tables import read_table


@dataclass(frozen=True)
class NewColumn:
    """A column to derive: its name and NumPy type, the columns it needs, and the expression over them.

    Floats reach the expression as double; integers, masks and flags as bigint.
    """

    name: str
    dtype: str
    inputs: tuple[str, ...]
    expression: Callable[[Mapping[str, Column]], Column]


def _rho(c: Mapping[str, Column]) -> Column:
    msd, pt = c["AK8Puppijet0_msd"], c["AK8Puppijet0_pt"]
    return F.when((msd > 0) & (pt > 0), 2 * F.log(msd / pt)).otherwise(F.lit(float("nan")))


JET_COLUMNS = (
    NewColumn("rho", "float64", ("AK8Puppijet0_msd", "AK8Puppijet0_pt"), _rho),
    NewColumn(
        "pz", "float64", ("AK8Puppijet0_pt", "AK8Puppijet0_eta"),
        lambda c: c["AK8Puppijet0_pt"] * F.sinh(c["AK8Puppijet0_eta"]),
    ),
    NewColumn(
        "n_objects", "int64", ("nphoLoose", "nAK4PuppijetsPt30"), lambda c: c["nphoLoose"] + c["nAK4PuppijetsPt30"]
    ),
    NewColumn("jet_trigger", "bool", ("triggerBits",), lambda c: c["triggerBits"].bitwiseAND(F.lit(1)) == 1),
)


def _float_columns(records: DataFrame, names: Sequence[str]) -> set[str]:
    """Which of the columns hold floats; a column that no chunk has is an error."""
    stored = layouts.select_columns(records, names).select("column", F.col("data.dtype").alias("dtype")).distinct().collect()
    missing = sorted(set(names) - {r["column"] for r in stored})
    if missing:
        raise ChunkError(f"derivation needs columns that are not stored: {', '.join(missing)}")
    return {r["column"] for r in stored if r["dtype"] in FLOAT_DTYPES}


def _derived_payload(new: NewColumn, floats: set[str]) -> Column:
    arrays = [
        (payload_as_double(F.col(f"`{n}`")) if n in floats else F.col(f"`{n}`").getField("longs")).alias(n) for n in new.inputs
    ]
    target = DTYPE_TO_SPARK[new.dtype]
    values = F.transform(
        F.arrays_zip(*arrays), lambda row: new.expression({n: row.getField(n) for n in new.inputs}).cast(target)
    )
    return pack_array(values, new.dtype).cast(PAYLOAD_TYPE)


def derive_columns(spark: SparkSession, store_path: str, columns: Sequence[NewColumn], report_path: str) -> DataFrame:
    """Append a record of each new column for every chunk whose inputs are there and agree in length.

    Stored records are never touched.  Each chunk and new column left out is written to
    ``report_path`` with the missing or unequal input.  Returns the appended records.
    """
    store = scan_long_store(spark, store_path)
    inputs = list(dict.fromkeys(n for c in columns for n in c.inputs))
    floats = _float_columns(store, inputs)
    chunks = layouts.assemble_long(store, inputs, every_chunk=True)
    derived = []
    for i, new in enumerate(columns):
        chunks = layouts.chunk_length_problems(chunks, new.inputs).withColumnRenamed("_problems", f"_problems_{i}")
        problems = F.col(f"_problems_{i}")
        data = F.when(F.size(problems) == 0, _derived_payload(new, floats))
        derived.append(F.struct(F.lit(new.name).alias("name"), problems.alias("problems"), data.alias("data")))
    made = checkpointed(chunks.select(*CHUNK_KEY, F.inline(F.array(*derived))))
    replace_table(
        made.where("data is null").select(*CHUNK_KEY, F.col("name").alias("new_column"), F.inline("problems")), report_path
    )
    record_id, written_at = after_stored_records(store)
    records = checkpointed(
        made.where("data is not null").select(
            record_id.alias("record_id"), *CHUNK_KEY, F.col("name").alias("column"), "data", written_at.alias("written_at")
        )
    )
    append_table(records.select(*store.columns), store_path, partition_by=LONG_PARTITIONS)
    return records


def derive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the long store to a writable place and append four jet and event columns."""
    store_path = scratch_path(spark, "long-store")
    write_long_store(read_table(spark, tables_dir, "column_records"), store_path)
    appended = derive_columns(spark, store_path, JET_COLUMNS, scratch_path(spark, "derive-skipped"))
    return appended.select(*CHUNK_KEY, "column", "data.size", "data.dtype", "data.longs", "data.doubles")


# What derive_columns_job returns, in SQL (DuckDB) over the same tables.
_PAIR = """
    SELECT a.dataset, a.chunkindex, {a} AS x, {b} AS y
    FROM (SELECT * FROM cur WHERE "column" = '{first}') a JOIN (SELECT * FROM cur WHERE "column" = '{second}') b USING (dataset, chunkindex)
    WHERE a.data.size = b.data.size AND a.data.size = len({a}) AND a.data.size = len({b})
"""
DERIVE_COLUMNS_SQL = CURRENT_RECORDS_CTE + f"""
, of_rho AS ({_PAIR.format(a="a.data.doubles", b="b.data.doubles", first="AK8Puppijet0_msd", second="AK8Puppijet0_pt")}),
of_pz AS ({_PAIR.format(a="a.data.doubles", b="b.data.doubles", first="AK8Puppijet0_pt", second="AK8Puppijet0_eta")}),
of_n AS ({_PAIR.format(a="a.data.longs", b="b.data.longs", first="nphoLoose", second="nAK4PuppijetsPt30")}),
made AS (
    SELECT dataset, chunkindex, 'rho' AS "column", 'float64' AS dtype, CAST(NULL AS BIGINT[]) AS longs,
           list_transform(range(1, len(x) + 1), lambda i: CASE WHEN x[i] > 0 AND y[i] > 0 THEN 2 * ln(x[i] / y[i])
                                                               ELSE CAST('nan' AS DOUBLE) END) AS doubles FROM of_rho
    UNION ALL
    SELECT dataset, chunkindex, 'pz', 'float64', NULL,
           list_transform(range(1, len(x) + 1), lambda i: x[i] * (exp(y[i]) - exp(-y[i])) / 2) FROM of_pz
    UNION ALL
    SELECT dataset, chunkindex, 'n_objects', 'int64', list_transform(range(1, len(x) + 1), lambda i: x[i] + y[i]), NULL FROM of_n
    UNION ALL
    SELECT dataset, chunkindex, 'jet_trigger', 'bool', list_transform(data.longs, lambda m: m & 1), NULL
    FROM cur WHERE "column" = 'triggerBits' AND data.size = len(data.longs)
)
SELECT dataset, chunkindex, "column", CAST(len(coalesce(longs, doubles)) AS INTEGER) AS size, dtype, longs, doubles FROM made
"""
