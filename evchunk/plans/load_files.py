"""Loading the event files that a manifest lists, straight from storage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast, scratch_path
from evchunk.errors import SchemaError
from evchunk.operators.chunking import DEFAULT_CHUNK_SIZE, assign_chunks
from evchunk.operators.schema import keep_flat_columns
from evchunk.plans.ingest import write_audited
from evchunk.sources.store import file_uri, replace_table, row_file_uri, save_result

Manifest = Mapping[str, Mapping[str, Sequence[str]]]
LISTED = "dataset string, file_seq long, path string, file_id string"
#: Names that the load gives to a file and to a row's position in it.
FILE_LABELS = ("file_id", "entry")


def listed_paths(spark: SparkSession, manifest: Manifest, sample_set: str) -> list[tuple[str, int, str, str | None]]:
    """Per distinct file of the set: dataset, order, path as listed, and URI, or none if there is no such file."""
    listed = [(ds, i, p) for ds, paths in manifest[sample_set].items() for i, p in enumerate(dict.fromkeys(paths))]
    with ThreadPoolExecutor(16) as pool:
        found = pool.map(lambda x: file_uri(spark, x[2]), listed)
        return [(*file, uri) for file, uri in zip(listed, found)]


def _in_file_order(rows: DataFrame) -> DataFrame:
    """Number the rows of each file, for formats whose reader does not.

    A task reads a block of a file from start to end, so the rows of a block have rising ids without gaps.
    """
    block = F.col("_metadata.file_block_start").alias("_block")
    marked = rows.select("*", row_file_uri().alias("file_id"), block, F.monotonically_increasing_id().alias("_id"))
    marked = save_result(marked, scratch_path(rows.sparkSession, "rows-in-order"))
    blocks = marked.groupBy("file_id", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("file_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_id", "_block", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = marked.join(checked_broadcast(rows.sparkSession, starts), ["file_id", "_block"])
    return placed.withColumn("entry", F.col("_id") + F.col("_shift")).drop("_block", "_id", "_shift")


def read_events(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """The rows of the files, with all columns of any of them, and ``file_id`` (URI) and ``entry`` (position)."""
    rows = spark.read.format(fmt).option("mergeSchema", "true").load(list(paths))
    clash = [c for c in rows.columns if c in FILE_LABELS]
    if clash:
        raise SchemaError(f"event columns {clash} clash with the names the load gives to files and positions")
    if fmt != "parquet":
        return _in_file_order(rows)
    return rows.select("*", row_file_uri().alias("file_id"), F.col("_metadata.row_index").alias("entry"))


def load_files(
    spark: SparkSession,
    manifest: Manifest,
    sample_set: str,
    store_path: str,
    reports_path: str,
    fmt: str = "parquet",
    n: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Load all files of ``sample_set`` (``{sample set: {dataset: paths}}``) into an event store.

    Each file is cut into chunks of at most ``n`` events, numbered across the dataset in the order of
    the listing.  Under ``reports_path``: ``missing_files``, which are skipped; ``dropped_columns``,
    which do not hold one value per event; and ``audit``, the chunk columns that were not stored.
    """
    listed = listed_paths(spark, manifest, sample_set)
    table = spark.createDataFrame(listed, LISTED)
    replace_table(table.where("file_id is null").select("dataset", "path"), f"{reports_path}/missing_files")
    files = table.where("file_id is not null")
    present = list(dict.fromkeys(path for *_, path, uri in listed if uri))
    if not present:
        raise FileNotFoundError(f"none of the {len(listed)} files listed for {sample_set} exists")
    events, dropped = keep_flat_columns(read_events(spark, present, fmt))
    replace_table(spark.createDataFrame([(c,) for c in dropped], "column string"), f"{reports_path}/dropped_columns")
    return write_audited(assign_chunks(spark, files, events, n), store_path, f"{reports_path}/audit")
