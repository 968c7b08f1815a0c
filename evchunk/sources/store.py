"""Writing and scanning stores and result tables.

A store is a Parquet folder, partitioned by ``dataset`` (and by ``column`` for
the long layout) so that scans prune whole datasets and columns.

A table at ``<path>`` that this module writes has a folder for each of its versions, beside it
(``<path>.version-<id>``), and in ``<path>/_versions`` an empty file for each complete one, named by
its number and folder.  Readers take the version with the highest number.  Creating that one file
makes a new version visible, on file systems and object stores alike, and nothing is ever moved: a
reader at any moment gets the whole old or the whole new table, and a load that fails or stops
leaves the old one.  Older versions are their owner's to delete (:func:`older_versions`).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


# Local files are named with one slash or three after the scheme; here, always with one.
LOCAL_START, ONE_SLASH = "^file:/+", "file:/"


def file_uri(spark: SparkSession, path: str) -> str | None:
    """A file's URI, the same as :func:`row_file_uri` gives for its rows; none if it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    return re.sub(LOCAL_START, ONE_SLASH, fs.makeQualified(hpath).toUri().toString()) if fs.exists(hpath) else None


def row_file_uri() -> Column:
    """URI of the file that a row was read from."""
    return F.regexp_replace("_metadata.file_path", LOCAL_START, ONE_SLASH)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a stage that this run wrote."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


VERSIONS = "_versions"


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions of the table at ``path``, oldest first; each is a number and a folder name."""
    fs, hpath, jvm = _fs(spark, f"{path.rstrip('/')}/{VERSIONS}")
    try:
        return sorted(found.getPath().getName() for found in fs.listStatus(hpath))
    except Py4JJavaError as error:
        if "FileNotFoundException" in error.java_exception.getClass().getName():
            return []
        raise


def _version_folder(path: str, version: str) -> str:
    return f"{path.rstrip('/').rpartition('/')[0]}/{version.partition('.')[2]}"


def current_path(spark: SparkSession, path: str) -> str:
    """The folder that holds the table at ``path`` now; ``path`` itself for a table written by other means."""
    versions = _complete_versions(spark, path)
    return _version_folder(path, versions[-1]) if versions else path


def older_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of replaced versions, oldest first.  None is needed once its last reader has ended."""
    return [_version_folder(path, version) for version in _complete_versions(spark, path)[:-1]]


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, current_path(spark, path))


def new_version_path(path: str) -> str:
    """A fresh folder for the next version of the table at ``path``; nobody reads it before :func:`publish`."""
    return f"{path.rstrip('/')}.version-{uuid.uuid4().hex[:12]}"


def stage_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as the next version of the table at ``path`` (not yet visible there); return its folder."""
    stage = new_version_path(path)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(stage)
    return stage


def publish(spark: SparkSession, stage: str, path: str) -> str:
    """Make a complete staged version the table at ``path``."""
    versions = _complete_versions(spark, path)
    number = int(versions[-1].partition(".")[0]) + 1 if versions else 1
    fs, hpath, _ = _fs(spark, f"{path.rstrip('/')}/{VERSIONS}/{number:012d}.{stage.rpartition('/')[2]}")
    fs.create(hpath, False).close()
    return path


def discard_stage(spark: SparkSession, stage: str) -> None:
    """Remove a staging folder written by :func:`stage_table` in this run."""
    _delete_own(spark, stage)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing what is there only after the write succeeds."""
    return publish(df.sparkSession, stage_table(df, path, partition_by, fmt), path)


def append_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> str:
    """Add ``df``'s rows to the table at ``path`` as new files; existing files are untouched."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(current_path(df.sparkSession, path))
    return path


# Partition columns that must read back as strings whatever their values look like.
STRING_PARTITIONS = ("dataset", "column")


def scan_store(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    where=None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Scan a store written in one or more goes, merging the schemas of all writes.

    The schema comes from the data; partition columns named ``dataset`` or
    ``column`` are pinned to strings (a dataset named ``007`` stays ``007``).
    ``where`` and ``columns`` are applied lazily, so the filter reaches the scan
    (partition pruning and Parquet filter pushdown) and only the named columns
    are read.
    """
    path = current_path(spark, path)
    reader = spark.read.format(fmt).option("mergeSchema", "true")
    inferred = reader.load(path).schema
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name in STRING_PARTITIONS else f
        for f in inferred.fields
    ]
    df = reader.schema(T.StructType(fields)).load(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Persist a merged result as a Parquet table, replacing any earlier one, and read it back."""
    replace_table(df, path)
    return read_result(df.sparkSession, path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """A saved result or report, as it is now."""
    return spark.read.parquet(current_path(spark, path))
