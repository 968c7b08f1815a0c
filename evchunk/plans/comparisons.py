"""Comparing data with simulation, and the cut that keeps simulated background flat.

Both jobs read only their columns of the labelled events and save a small table beside
what they return.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evchunk.context import scratch_path
from evchunk.functions.binning import MASS_AXIS, axis_bin
from evchunk.functions.predicates import not_nan, num_ge, num_gt, num_range
from evchunk.operators.chunking import EVENT_STORE_CTE, labelled_events
from evchunk.operators.histogram import analysis_selection
from evchunk.operators.reports import dedupe_overlap_events
from evchunk.sources.store import save_result

LUMINOSITY = 40.0


def data_simulation(events: DataFrame, luminosity: float = LUMINOSITY) -> DataFrame:
    """Recorded events and the simulation's prediction per bin of jet mass.

    Every recorded event counts once.  Which copy of it counts is settled before the selection,
    so that a copy that passes cannot stand in for one that does not.  ``luminosity`` is in
    inverse femtobarns.
    """
    columns = ("passJson", "AK8Puppijet0_pt", "AK8Puppijet0_msd")
    recorded = dedupe_overlap_events(events, carried=columns).select(*columns, F.lit(None).cast("double").alias("w"), F.lit(1).alias("data"))
    weight = F.lit(float(luminosity)) * F.col("scale1fb").cast("double")
    simulated = events.where("runNum = 1").select(*columns, weight.alias("w"), F.lit(0).alias("data"))
    binned = recorded.union(simulated).where(analysis_selection()).select(axis_bin(MASS_AXIS).alias("bin"), "w", "data")
    summed = binned.where("bin is not null").groupBy("bin").agg(
        F.sum("data").cast("long").alias("n_data"),
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("expected"),
        F.coalesce(F.sqrt(F.sum(F.col("w") * F.col("w"))), F.lit(0.0)).alias("expected_unc"),
    )
    return summed.withColumn("ratio", F.when(num_gt("expected", 0), F.col("n_data") / F.col("expected")))


def data_simulation_job(spark: SparkSession, tables_dir: str, result_path: str | None = None) -> DataFrame:
    """The comparison over all stored events, saved as a table and read back."""
    compared = data_simulation(labelled_events(spark, tables_dir))
    return save_result(compared, result_path or scratch_path(spark, "data-simulation"))


# ---------------------------------------------------------------- flat cut
BACKGROUND = "qcd_ht700"
PASS_SHARE = Fraction(1, 5)
CELL = ("mass_bin", "hard")
#: The variable is first counted in steps of this width; only one step per cell is looked at closely.
STEP = 1 / 4096
STEPS_UP_TO = 16.0


def _cell_events(events: DataFrame) -> DataFrame:
    selected = events.where(
        analysis_selection() & num_range("AK8Puppijet0_msd", 40.0, 200.0) & not_nan("AK8Puppijet0_N2sdb1")
    )
    mass = F.col("AK8Puppijet0_msd").cast("double")
    return selected.select(
        "dataset",
        F.floor((mass - 40) / 40).cast("int").alias("mass_bin"),
        (F.col("AK8Puppijet0_pt") >= 600).alias("hard"),
        F.col("AK8Puppijet0_N2sdb1").alias("n2"),
    )


def quantile_cuts(values: DataFrame, cell: tuple[str, ...], value: str, share: Fraction) -> DataFrame:
    """Per cell, the smallest ``value`` such that at least ``share`` of the cell's rows are at or below it.

    Exact without sorting the rows: they are counted in steps first, and only the step in which
    the share is reached is counted value by value.
    """

    def reached(counts: DataFrame, by: str, before: Column, total: Column) -> DataFrame:
        """The first row per cell, ordered by ``by``, at which the running count reaches the share."""
        running = F.sum("n").over(Window.partitionBy(*cell).orderBy(by)) + before
        enough = share.denominator * F.col("_upto") >= share.numerator * total
        return counts.withColumn("_upto", running).where(enough).groupBy(*cell).agg(
            F.min(F.struct(F.col(by), (F.col("_upto") - F.col("n")).alias("before"))).alias("at")
        )

    clipped = F.greatest(F.least(F.col(value).cast("double"), F.lit(STEPS_UP_TO)), F.lit(-STEPS_UP_TO))
    stepped = values.withColumn("_step", F.floor(clipped / STEP))
    steps = stepped.groupBy(*cell, "_step").agg(F.count(F.lit(1)).alias("n"))
    steps = steps.withColumn("_total", F.sum("n").over(Window.partitionBy(*cell)))
    totals = steps.groupBy(*cell).agg(F.max("_total").alias("_all"))
    boundary = reached(steps, "_step", F.lit(0), F.col("_total")).select(
        *cell, F.col("at._step").alias("_step"), F.col("at.before").alias("_before")
    ).join(totals, list(cell))
    inside = stepped.join(boundary, [*cell, "_step"]).groupBy(*cell, value, "_before", "_all").agg(F.count(F.lit(1)).alias("n"))
    return reached(inside, value, F.col("_before"), F.col("_all")).select(*cell, F.col(f"at.{value}").alias("cut"))


def flat_cut(
    events: DataFrame, cuts_path: str, background: str = BACKGROUND, share: Fraction = PASS_SHARE
) -> DataFrame:
    """Selected events per dataset and mass bin, and how many lie below their cell's cut.

    A cell is a bin of jet mass, with jets below or above 600 GeV.  The cuts are saved under ``cuts_path``.
    """
    selected = _cell_events(events)
    cuts = save_result(quantile_cuts(selected.where(F.col("dataset") == background), CELL, "n2", share), cuts_path)
    # The selection leaves four mass bins and two ranges of pt, so there are at most eight cuts.
    return selected.join(F.broadcast(cuts), list(CELL), "left").groupBy("dataset", "mass_bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("cut").isNull(), 1)).alias("n_no_cut"),
        F.count(F.when(F.col("n2") < F.col("cut"), 1)).alias("n_pass"),
    )


def flat_cut_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_cut(labelled_events(spark, tables_dir), scratch_path(spark, "flat-cuts"))


# --- SQL (DuckDB) stating what the jobs above return, over the same tables ---

DATA_SIMULATION_SQL = EVENT_STORE_CTE + """
, copies AS (
    SELECT *, row_number() OVER (PARTITION BY runNum, lumi, evt ORDER BY
        CASE dataset WHEN 'jetstream_2026a' THEN 0 WHEN 'jetstream_2026b' THEN 1 WHEN 'mustream_2026a' THEN 2
                     WHEN 'mustream_2026b' THEN 3 ELSE 4 END, file_id, src_entry) AS k
    FROM store WHERE runNum <> 1
), counted AS (
    SELECT 1 AS data, passJson, AK8Puppijet0_pt AS pt, CAST(AK8Puppijet0_msd AS DOUBLE) AS x, NULL AS w FROM copies WHERE k = 1
    UNION ALL
    SELECT 0, passJson, AK8Puppijet0_pt, CAST(AK8Puppijet0_msd AS DOUBLE), 40 * CAST(scale1fb AS DOUBLE) FROM store WHERE runNum = 1
), bins AS (
    SELECT CAST(CASE WHEN x < 0 THEN 0 WHEN x >= 200 THEN 21 ELSE floor(x / 10) + 1 END AS BIGINT) AS bin,
           CAST(sum(data) AS BIGINT) AS n_data, coalesce(sum(w), 0) AS expected, coalesce(sqrt(sum(w * w)), 0) AS expected_unc
    FROM counted WHERE passJson = 1 AND pt >= 450 AND NOT isnan(pt) AND x IS NOT NULL AND NOT isnan(x) GROUP BY 1
)
SELECT *, CASE WHEN expected > 0 THEN n_data / expected END AS ratio FROM bins
"""

FLAT_CUT_SQL = EVENT_STORE_CTE + """
, sel AS (
    SELECT dataset, CAST(floor((CAST(AK8Puppijet0_msd AS DOUBLE) - 40) / 40) AS INTEGER) AS mass_bin,
           AK8Puppijet0_pt >= 600 AS hard, AK8Puppijet0_N2sdb1 AS n2
    FROM store
    WHERE passJson = 1 AND AK8Puppijet0_pt >= 450 AND NOT isnan(AK8Puppijet0_pt)
      AND AK8Puppijet0_msd >= 40 AND AK8Puppijet0_msd < 200 AND NOT isnan(AK8Puppijet0_N2sdb1)
), shares AS (
    SELECT mass_bin, hard, n2, count(*) OVER (PARTITION BY mass_bin, hard ORDER BY n2) AS upto,
           count(*) OVER (PARTITION BY mass_bin, hard) AS total
    FROM sel WHERE dataset = 'qcd_ht700'
), cuts AS (SELECT mass_bin, hard, min(n2) AS cut FROM shares WHERE 5 * upto >= total GROUP BY 1, 2)
SELECT dataset, mass_bin, count(*) AS n, count(*) FILTER (cut IS NULL) AS n_no_cut, count(*) FILTER (n2 < cut) AS n_pass
FROM sel LEFT JOIN cuts USING (mass_bin, hard) GROUP BY 1, 2
"""
