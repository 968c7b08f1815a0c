"""The file manifest: sample set -> dataset -> files, and checks made before a load.

A listing row names a file (``file_id``), its dataset, its order within the
dataset (``file_seq``), a storage path, the tree to read and the number of events
the catalogue claims.  The same file may be listed more than once; copies within
a sample set are identical rows, so a file is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPECTED_TREE = "otree"

# Manifest problems, in the order they are checked.
MANIFEST_PROBLEMS = (
    "listed_twice",
    "wrong_tree",
    "bad_path",
    "unknown_size",
    "missing_file",
    "size_mismatch",
)


def listed_files(manifest: DataFrame, sample_set: str) -> DataFrame:
    """One row per distinct file of ``sample_set``: file_id, dataset, file_seq, ..."""
    return (
        manifest.where(F.col("sample_set") == sample_set)
        .select("file_id", "dataset", "file_seq", "file_path", "tree_name", "n_entries", "added_at")
        .dropDuplicates(["file_id"])
    )


def file_event_counts(events: DataFrame) -> DataFrame:
    """Rows present per file, with the range of their in-file positions.

    A partial aggregation: each task sends at most one row per file.
    """
    return events.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_found"),
        F.min("entry").alias("min_entry"),
        F.max("entry").alias("max_entry"),
    )


def ingest_manifest(manifest: DataFrame, events: DataFrame, sample_set: str) -> DataFrame:
    """Events of every file of ``sample_set``, each labelled with its dataset and file order.

    ``entry`` is renamed ``src_entry``: the event's position in its source file.
    The file table (one row per listed file) is broadcast only after its row
    count is checked.
    """
    from evchunk.context import checked_broadcast

    files = listed_files(manifest, sample_set).select("file_id", "dataset", "file_seq")
    files = checked_broadcast(manifest.sparkSession, files)
    return events.withColumnRenamed("entry", "src_entry").join(files, "file_id")


def manifest_validation(manifest: DataFrame, events: DataFrame) -> DataFrame:
    """One row per (sample_set, file_id, problem) that applies to a listed file.

    Problems: ``listed_twice`` (more than one row in the set), ``wrong_tree``
    (tree is not exactly 'otree'), ``bad_path`` (leading or trailing white space, no
    lower-case 'root://' prefix, or '///' inside), ``unknown_size`` (no claimed
    count), ``missing_file`` (no event rows) and ``size_mismatch`` (claimed count
    differs from the rows present).
    """
    per_file = manifest.groupBy("sample_set", "file_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.max(F.when(F.col("tree_name") != EXPECTED_TREE, 1).otherwise(0)).alias("wrong_tree"),
        F.max(
            F.when(
                F.col("file_path").rlike(r"^\s|\s$")
                | ~F.col("file_path").startswith("root://")
                | F.col("file_path").contains("///"),
                1,
            ).otherwise(0)
        ).alias("bad_path"),
        F.max(F.when(F.col("n_entries").isNull(), 1).otherwise(0)).alias("unknown_size"),
        F.max("n_entries").alias("n_entries"),
    )
    found = events.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_found"))
    j = per_file.join(found, "file_id", "left")
    n_found = F.coalesce(F.col("n_found"), F.lit(0))
    checks = F.array(
        F.when(F.col("n_listings") > 1, F.lit("listed_twice")),
        F.when(F.col("wrong_tree") == 1, F.lit("wrong_tree")),
        F.when(F.col("bad_path") == 1, F.lit("bad_path")),
        F.when(F.col("unknown_size") == 1, F.lit("unknown_size")),
        F.when(n_found == 0, F.lit("missing_file")),
        F.when(
            F.col("n_entries").isNotNull() & (n_found > 0) & (n_found != F.col("n_entries")),
            F.lit("size_mismatch"),
        ),
    )
    return (
        j.select("sample_set", "file_id", F.explode(checks).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def sample_set_summary(manifest: DataFrame) -> DataFrame:
    """Per (sample_set, dataset): files, claimed events, unknown sizes and listing times."""
    files = manifest.dropDuplicates()
    per_file = files.groupBy("sample_set", "dataset", "file_id").agg(
        F.max("n_entries").alias("n_entries"),
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
    )
    return per_file.groupBy("sample_set", "dataset").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_entries").cast("bigint").alias("n_listed"),
        F.count(F.when(F.col("n_entries").isNull(), 1)).alias("n_unknown"),
        F.min("first_added").alias("first_added"),
        F.max("last_added").alias("last_added"),
    )


def file_entry_reconciliation(manifest: DataFrame, events: DataFrame) -> DataFrame:
    """Per listed file: the claimed event count, the rows found, and a status."""
    per_file = manifest.groupBy("file_id").agg(
        F.min("dataset").alias("dataset"),
        F.max("n_entries").alias("listed"),
    )
    found = events.groupBy("file_id").agg(F.count(F.lit(1)).alias("found"))
    j = per_file.join(found, "file_id", "left").withColumn(
        "found", F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("found") == 0, "missing")
        .when(F.col("listed").isNull(), "unknown")
        .when(F.col("found") == F.col("listed"), "ok")
        .when(F.col("found") < F.col("listed"), "short")
        .otherwise("long")
    )
    return j.select("file_id", "dataset", "listed", "found", status.alias("status"))
