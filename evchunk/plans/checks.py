"""Checks before a load or an analysis: the manifest, the corrections, flat columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evchunk.context import scratch_path
from evchunk.operators.lookup import validate_corrections
from evchunk.operators.schema import keep_flat_columns
from evchunk.sources import manifest as mf
from evchunk.sources.store import replace_table
from evchunk.sources.tables import read_table


def manifest_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.manifest_validation(
        read_table(spark, tables_dir, "sample_files"), read_table(spark, tables_dir, "collision_events")
    )


def sample_set_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.sample_set_summary(read_table(spark, tables_dir, "sample_files"))


def file_entry_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.file_entry_reconciliation(
        read_table(spark, tables_dir, "sample_files"), read_table(spark, tables_dir, "collision_events")
    )


def validate_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_corrections(read_table(spark, tables_dir, "corrections"))


def keep_flat_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalar columns of the embeddings table; the names of dropped columns are written to a report."""
    flat, dropped = keep_flat_columns(read_table(spark, tables_dir, "embeddings"))
    replace_table(spark.createDataFrame([(d,) for d in dropped], "dropped_column string"),
                  scratch_path(spark, "dropped-columns"))
    return flat


# --- SQL (DuckDB) for the jobs above ---

FILE_ENTRY_RECONCILIATION_SQL = """
WITH per_file AS (SELECT file_id, min(dataset) AS dataset, max(n_entries) AS listed FROM sample_files GROUP BY file_id),
found AS (SELECT file_id, count(*) AS found FROM collision_events GROUP BY file_id)
SELECT p.file_id, p.dataset, p.listed, coalesce(f.found, 0) AS found,
       CASE WHEN coalesce(f.found, 0) = 0 THEN 'missing' WHEN p.listed IS NULL THEN 'unknown'
            WHEN f.found = p.listed THEN 'ok' WHEN f.found < p.listed THEN 'short' ELSE 'long' END AS status
FROM per_file p LEFT JOIN found f USING (file_id)
"""

SAMPLE_SET_SUMMARY_SQL = """
WITH files AS (SELECT DISTINCT * FROM sample_files),
per_file AS (SELECT sample_set, dataset, file_id, max(n_entries) AS n_entries,
                    min(added_at) AS first_added, max(added_at) AS last_added
             FROM files GROUP BY 1, 2, 3)
SELECT sample_set, dataset, count(*) AS n_files, CAST(sum(n_entries) AS BIGINT) AS n_listed,
       count(*) FILTER (WHERE n_entries IS NULL) AS n_unknown,
       min(first_added) AS first_added, max(last_added) AS last_added
FROM per_file GROUP BY 1, 2
"""

MANIFEST_VALIDATION_SQL = """
WITH per AS (
    SELECT sample_set, file_id, count(*) AS n_listings,
           bool_or(tree_name <> 'otree') AS wrong_tree,
           bool_or(file_path <> trim(file_path) OR NOT starts_with(file_path, 'root://') OR contains(file_path, '///')) AS bad_path,
           bool_or(n_entries IS NULL) AS unknown_size, max(n_entries) AS n_entries
    FROM sample_files GROUP BY 1, 2
), found AS (SELECT file_id, count(*) AS n_found FROM collision_events GROUP BY 1),
j AS (SELECT p.*, coalesce(f.n_found, 0) AS n_found FROM per p LEFT JOIN found f USING (file_id))
SELECT sample_set, file_id, 'listed_twice' AS problem FROM j WHERE n_listings > 1
UNION ALL SELECT sample_set, file_id, 'wrong_tree' FROM j WHERE wrong_tree
UNION ALL SELECT sample_set, file_id, 'bad_path' FROM j WHERE bad_path
UNION ALL SELECT sample_set, file_id, 'unknown_size' FROM j WHERE unknown_size
UNION ALL SELECT sample_set, file_id, 'missing_file' FROM j WHERE n_found = 0
UNION ALL SELECT sample_set, file_id, 'size_mismatch' FROM j WHERE n_entries IS NOT NULL AND n_found > 0 AND n_found <> n_entries
"""

KEEP_FLAT_COLUMNS_SQL = "SELECT vec_id, label FROM embeddings"

VALIDATE_CORRECTIONS_SQL = """
WITH r AS (
    SELECT corr_name, variable, lo, hi, coalesce(hi, 'inf'::DOUBLE) AS top,
           row_number() OVER (PARTITION BY corr_name ORDER BY lo, coalesce(hi, 'inf'::DOUBLE)) AS i
    FROM corrections
), ov AS (
    SELECT a.corr_name, count(*) AS n FROM r a JOIN r b ON a.corr_name = b.corr_name AND a.i < b.i AND b.lo < a.top
    GROUP BY 1
), gp AS (
    SELECT a.corr_name, count(*) AS n FROM r a JOIN r b ON a.corr_name = b.corr_name AND b.i = a.i + 1 AND a.top < b.lo
    GROUP BY 1
)
SELECT r.corr_name, CASE WHEN count(DISTINCT r.variable) = 1 THEN min(r.variable) END AS variable,
       count(*) AS n_ranges, coalesce(any_value(o.n), 0) AS n_overlaps, coalesce(any_value(g.n), 0) AS n_gaps,
       bool_or(r.hi IS NULL) AS open_top, min(r.lo) AS min_lo
FROM r LEFT JOIN ov o USING (corr_name) LEFT JOIN gp g USING (corr_name)
GROUP BY r.corr_name
"""
