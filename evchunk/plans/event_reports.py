"""Jobs over the event store: reports, physics histograms and per-event derivations.

Each job reads the manifest and the event rows under ``tables_dir``, builds the
store of sample set ``skim_full`` (default chunk size) and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.functions.binning import MASS_AXIS, CategoryAxis, EdgesAxis
from evchunk.functions.predicates import num_ge
from evchunk.operators import reports
from evchunk.operators.chunking import EVENT_STORE_CTE, labelled_events, load_event_store
from evchunk.operators.histogram import analysis_selection, fill_histogram
from evchunk.operators.histogram import profile_histogram as weighted_profile
from evchunk.operators.lookup import with_factor, with_grid_factor
from evchunk.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_event_store(spark, tables_dir)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_events(spark, tables_dir)


def column_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.column_quality_report(_store(spark, tables_dir))


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.column_summary(_store(spark, tables_dir))


def trigger_bit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trigger_bit_counts(_events(spark, tables_dir))


def dedupe_overlap_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dedupe_overlap_events(_events(spark, tables_dir))


def run_lumi_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_lumi_counts(_events(spark, tables_dir))


def sum_of_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sum_of_weights(_events(spark, tables_dir))


def top_jet_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_jet_events(_store(spark, tables_dir))


def cutflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cutflow(_events(spark, tables_dir))


def met_variations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.met_variations(_store(spark, tables_dir))


def pileup_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pileup_weights(_events(spark, tables_dir))


def trigger_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trigger_efficiency(_events(spark, tables_dir))


def profile_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted mean N2 substructure per jet-mass bin, after the analysis cut."""
    store = _events(spark, tables_dir)
    n2 = F.col("AK8Puppijet0_N2sdb1")
    selected = store.where(analysis_selection() & ~F.isnan(n2))
    p = weighted_profile(selected, MASS_AXIS, "AK8Puppijet0_N2sdb1", F.col("scale1fb"))
    return p.select("dataset", "bin", "n", "sumw", F.col("mean_value").alias("mean_n2"))


# Jet-energy variations and the pt column each one cuts on.
JET_VARIATIONS = (
    ("nominal", "AK8Puppijet0_pt"),
    ("JESUp", "AK8Puppijet0_pt_JESUp"),
    ("JESDown", "AK8Puppijet0_pt_JESDown"),
    ("JERUp", "AK8Puppijet0_pt_JERUp"),
    ("JERDown", "AK8Puppijet0_pt_JERDown"),
)


def systematic_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mass histogram of simulation once per jet-energy variation, in one scan.

    Each event is expanded into the variations whose moved pt cut it passes (a
    generator, no shuffle), then all variations are histogrammed together.
    """
    store = _events(spark, tables_dir)
    sim = store.where((F.col("runNum") == 1) & (F.col("passJson") == 1))
    passing = F.filter(
        F.array(*[F.struct(F.lit(v).alias("v"), F.col(c).alias("pt")) for v, c in JET_VARIATIONS]),
        lambda s: num_ge(s["pt"], 450.0),
    )
    expanded = sim.select(
        "dataset", "AK8Puppijet0_msd", "scale1fb", F.explode(passing).alias("_v")
    ).withColumn("variation", F.col("_v.v"))
    h = fill_histogram(expanded, [MASS_AXIS], F.col("scale1fb"), by=("dataset", "variation"))
    return h.select("dataset", "variation", "bin", "n", "sumw", "sumw2")


def corrected_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mass histogram with simulation weighted by trigger and pile-up factors."""
    store = _events(spark, tables_dir)
    corrections = read_table(spark, tables_dir, "corrections")
    selected = store.where(analysis_selection())
    selected = with_factor(selected, corrections, "trigger_sf", "AK8Puppijet0_pt", "_trigger")
    selected = with_factor(selected, corrections, "pileup", "npu", "_pileup")
    f_trig, f_pu = F.coalesce("_trigger", F.lit(1.0)), F.coalesce("_pileup", F.lit(1.0))
    w = F.when(
        F.col("runNum") == 1, F.col("scale1fb").cast("double") * f_trig * f_pu
    ).otherwise(F.col("scale1fb").cast("double"))
    h = fill_histogram(selected, [MASS_AXIS], w)
    return h.select("dataset", "bin", "n", "sumw", "sumw2")


PROCESSES = ("qcd", "ttbar", "wqq", "zqq", "hbb", "hcc")
PT_AXIS = EdgesAxis("AK8Puppijet0_pt", (450.0, 475.0, 500.0, 550.0, 600.0, 675.0, 800.0, 1000.0), "pt_bin")


def grid_corrected_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted events by physics process and leading-jet pt, weighted by the trigger's factor for jet pt and mass.

    The pt bins widen towards hard jets, where events are rare.  Events outside the grid keep their weight.
    """
    simulated = _events(spark, tables_dir).where((F.col("runNum") == 1) & analysis_selection())
    named = simulated.withColumn("process", F.substring_index("dataset", "_", 1))
    corrected = with_grid_factor(named, read_table(spark, tables_dir, "grid_corrections"), "jet_trigger", "_factor")
    weight = F.col("scale1fb").cast("double") * F.coalesce("_factor", F.lit(1.0))
    return fill_histogram(corrected, [CategoryAxis("process", PROCESSES, "process_bin"), PT_AXIS], weight, by=())


def broadcast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each simulated event's trigger factor by jet pt; corrected weights summed per dataset."""
    store = _store(spark, tables_dir)
    corrections = read_table(spark, tables_dir, "corrections")
    sim = store.where(F.col("runNum") == 1).select(
        "dataset", F.col("scale1fb").cast("double").alias("w"), "AK8Puppijet0_pt"
    )
    sim = with_factor(sim, corrections, "trigger_sf", "AK8Puppijet0_pt", "f")
    return sim.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("f").isNull(), 1)).alias("n_no_factor"),
        F.coalesce(F.sum(F.col("w") * F.col("f")), F.lit(0.0)).alias("sumw"),
    )


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    from evchunk.operators.derive import derive_sum

    store = _store(spark, tables_dir)
    return derive_sum(store, "AK4Puppijet1_dPhi08", "nphoLoose").select(
        "dataset", "chunkindex", "entry", "derived"
    )


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    from evchunk.operators.derive import derive_sum
    from evchunk.operators.schema import DERIVED_ROW_SCHEMA, conform_schema as conform

    store = _store(spark, tables_dir)
    return conform(derive_sum(store, "AK4Puppijet1_dPhi08", "nphoLoose"), DERIVED_ROW_SCHEMA)


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` store rows in (dataset, chunkindex, entry) order: a top-k, not a sort."""
    store = _store(spark, tables_dir)
    return (
        store.select("dataset", "chunkindex", "entry", "file_id", "evt", "AK8Puppijet0_pt")
        .orderBy("dataset", "chunkindex", "entry")
        .limit(n)
    )


# --- SQL (DuckDB) stating what the jobs above return, over the same tables ---

SUM_OF_WEIGHTS_SQL = EVENT_STORE_CTE + """
SELECT dataset, count(*) AS n_events, sum(CAST(scale1fb AS DOUBLE)) AS sumw,
       sum(CAST(scale1fb AS DOUBLE) * CAST(scale1fb AS DOUBLE)) AS sumw2,
       count(*) FILTER (WHERE scale1fb < 0) AS n_negative
FROM store GROUP BY dataset
"""

RUN_LUMI_COUNTS_SQL = EVENT_STORE_CTE + """
SELECT runNum, lumi, count(*) AS n_events, count(*) FILTER (WHERE passJson = 1) AS n_certified,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM store WHERE runNum <> 1 GROUP BY runNum, lumi
"""

DEDUPE_OVERLAP_EVENTS_SQL = EVENT_STORE_CTE + """
, ranked AS (
    SELECT runNum, lumi, evt, dataset, file_id, src_entry,
           row_number() OVER (PARTITION BY runNum, lumi, evt ORDER BY
               CASE dataset WHEN 'jetstream_2026a' THEN 0 WHEN 'jetstream_2026b' THEN 1
                            WHEN 'mustream_2026a' THEN 2 WHEN 'mustream_2026b' THEN 3 ELSE 4 END,
               file_id, src_entry) AS k,
           count(*) OVER (PARTITION BY runNum, lumi, evt) AS n_copies
    FROM store WHERE runNum <> 1
)
SELECT runNum, lumi, evt, dataset, file_id, src_entry, n_copies FROM ranked WHERE k = 1
"""

TOP_JET_EVENTS_SQL = EVENT_STORE_CTE + """
SELECT dataset, CAST(rank AS INTEGER) AS rank, file_id, src_entry, evt, AK8Puppijet0_pt FROM (
    SELECT dataset, file_id, src_entry, evt, AK8Puppijet0_pt,
           row_number() OVER (PARTITION BY dataset ORDER BY AK8Puppijet0_pt DESC, file_id, src_entry) AS rank
    FROM store WHERE AK8Puppijet0_pt IS NOT NULL AND NOT isnan(AK8Puppijet0_pt)
) WHERE rank <= 5
"""

CUTFLOW_SQL = EVENT_STORE_CTE + """
, flags AS (
    SELECT dataset, CAST(scale1fb AS DOUBLE) AS w,
           coalesce(passJson = 1, false) AS c1,
           ((CAST(triggerBits AS UBIGINT) & 1) <> 0 OR (CAST(triggerBits AS UBIGINT) & 1048576) <> 0) AS c2,
           coalesce(AK8Puppijet0_pt >= 450 AND NOT isnan(AK8Puppijet0_pt), false) AS c3,
           coalesce(AK8Puppijet0_msd >= 40 AND AK8Puppijet0_msd < 201 AND NOT isnan(AK8Puppijet0_msd), false) AS c4,
           coalesce(AK8Puppijet0_N2sdb1 < 0.25 AND NOT isnan(AK8Puppijet0_N2sdb1), false) AS c5
    FROM store
), steps AS (
    SELECT * FROM (VALUES (0, 'all'), (1, 'certified'), (2, 'trigger'), (3, 'jet_pt'),
                          (4, 'jet_mass'), (5, 'substructure')) AS t(step, cut)
)
SELECT f.dataset, CAST(s.step AS INTEGER) AS step, s.cut,
       count(*) FILTER (WHERE s.step = 0 OR (c1 AND (s.step = 1 OR (c2 AND (s.step = 2 OR (c3 AND (s.step = 3 OR (c4 AND (s.step = 4 OR c5))))))))) AS n,
       coalesce(sum(w) FILTER (WHERE s.step = 0 OR (c1 AND (s.step = 1 OR (c2 AND (s.step = 2 OR (c3 AND (s.step = 3 OR (c4 AND (s.step = 4 OR c5))))))))), 0) AS sumw
FROM flags f, steps s GROUP BY 1, 2, 3
"""

MET_VARIATIONS_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex, entry,
       sqrt(CAST(MetXCorrjesUp AS DOUBLE) * CAST(MetXCorrjesUp AS DOUBLE) + CAST(MetYCorrjesUp AS DOUBLE) * CAST(MetYCorrjesUp AS DOUBLE)) AS met_jesUp,
       sqrt(CAST(MetXCorrjesDown AS DOUBLE) * CAST(MetXCorrjesDown AS DOUBLE) + CAST(MetYCorrjesDown AS DOUBLE) * CAST(MetYCorrjesDown AS DOUBLE)) AS met_jesDown,
       sqrt(CAST(MetXCorrjerUp AS DOUBLE) * CAST(MetXCorrjerUp AS DOUBLE) + CAST(MetYCorrjerUp AS DOUBLE) * CAST(MetYCorrjerUp AS DOUBLE)) AS met_jerUp,
       sqrt(CAST(MetXCorrjerDown AS DOUBLE) * CAST(MetXCorrjerDown AS DOUBLE) + CAST(MetYCorrjerDown AS DOUBLE) * CAST(MetYCorrjerDown AS DOUBLE)) AS met_jerDown
FROM store
"""

TRIGGER_EFFICIENCY_SQL = EVENT_STORE_CTE + """
SELECT bin_lo, count(*) AS n_ref, count(*) FILTER (WHERE p) AS n_pass,
       count(*) FILTER (WHERE p) / count(*) AS efficiency
FROM (
    SELECT CASE WHEN pt >= 1000 THEN 1000.0
                WHEN pt >= 200 AND pt < 1000 THEN 200 + 50 * floor((pt - 200) / 50) END AS bin_lo,
           (CAST(triggerBits AS UBIGINT) & 1) <> 0 AS p
    FROM (SELECT *, CAST(AK8Puppijet0_pt AS DOUBLE) AS pt FROM store)
    WHERE dataset IN ('mustream_2026a', 'mustream_2026b') AND passJson = 1
      AND (CAST(triggerBits AS UBIGINT) & 1048576) <> 0 AND NOT isnan(pt)
) WHERE bin_lo IS NOT NULL GROUP BY bin_lo
"""

PILEUP_WEIGHTS_SQL = EVENT_STORE_CTE + """
, b AS (
    SELECT CAST(CASE WHEN npu >= 100 THEN 100 ELSE floor(npu) END AS INTEGER) AS npu_bin,
           CASE WHEN runNum <> 1 AND passJson = 1 THEN 1.0 ELSE 0.0 END AS d,
           CASE WHEN runNum = 1 THEN CAST(scale1fb AS DOUBLE) ELSE 0.0 END AS m
    FROM store
    WHERE npu IS NOT NULL AND NOT isnan(npu) AND npu >= 0
      AND ((runNum <> 1 AND passJson = 1) OR runNum = 1)
), per AS (SELECT npu_bin, sum(d) AS d, sum(m) AS m FROM b GROUP BY npu_bin)
SELECT npu_bin, d / sum(d) OVER () AS data_frac, m / sum(m) OVER () AS mc_frac,
       CASE WHEN m / sum(m) OVER () > 0 THEN (d / sum(d) OVER ()) / (m / sum(m) OVER ()) END AS weight
FROM per
"""

TWO_AXIS_HISTOGRAM_SQL = EVENT_STORE_CTE + """
SELECT dataset,
       CAST(CASE WHEN x < 0 THEN 0 WHEN x >= 200 THEN 21 ELSE floor(x / 10) + 1 END AS BIGINT) AS bin,
       CAST(nAK4PuppijetsPt30 AS INTEGER) AS njet,
       count(*) AS n, sum(w) AS sumw, sum(w * w) AS sumw2
FROM (SELECT *, CAST(AK8Puppijet0_msd AS DOUBLE) AS x, CAST(scale1fb AS DOUBLE) AS w FROM store
      WHERE passJson = 1 AND AK8Puppijet0_pt >= 450 AND NOT isnan(AK8Puppijet0_pt))
WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY 1, 2, 3
"""

PROFILE_HISTOGRAM_SQL = EVENT_STORE_CTE + """
SELECT dataset,
       CAST(CASE WHEN x < 0 THEN 0 WHEN x >= 200 THEN 21 ELSE floor(x / 10) + 1 END AS BIGINT) AS bin,
       count(*) AS n, sum(w) AS sumw,
       CASE WHEN sum(w) = 0 THEN NULL ELSE sum(w * CAST(AK8Puppijet0_N2sdb1 AS DOUBLE)) / sum(w) END AS mean_n2
FROM (SELECT *, CAST(AK8Puppijet0_msd AS DOUBLE) AS x, CAST(scale1fb AS DOUBLE) AS w FROM store
      WHERE passJson = 1 AND AK8Puppijet0_pt >= 450 AND NOT isnan(AK8Puppijet0_pt)
        AND NOT isnan(AK8Puppijet0_N2sdb1))
WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY 1, 2
"""

SYSTEMATIC_HISTOGRAMS_SQL = EVENT_STORE_CTE + """
, v AS (
    SELECT dataset, 'nominal' AS variation, AK8Puppijet0_pt AS pt, AK8Puppijet0_msd AS msd, scale1fb FROM store WHERE runNum = 1 AND passJson = 1
    UNION ALL SELECT dataset, 'JESUp', AK8Puppijet0_pt_JESUp, AK8Puppijet0_msd, scale1fb FROM store WHERE runNum = 1 AND passJson = 1
    UNION ALL SELECT dataset, 'JESDown', AK8Puppijet0_pt_JESDown, AK8Puppijet0_msd, scale1fb FROM store WHERE runNum = 1 AND passJson = 1
    UNION ALL SELECT dataset, 'JERUp', AK8Puppijet0_pt_JERUp, AK8Puppijet0_msd, scale1fb FROM store WHERE runNum = 1 AND passJson = 1
    UNION ALL SELECT dataset, 'JERDown', AK8Puppijet0_pt_JERDown, AK8Puppijet0_msd, scale1fb FROM store WHERE runNum = 1 AND passJson = 1
)
SELECT dataset, variation,
       CAST(CASE WHEN x < 0 THEN 0 WHEN x >= 200 THEN 21 ELSE floor(x / 10) + 1 END AS BIGINT) AS bin,
       count(*) AS n, sum(w) AS sumw, sum(w * w) AS sumw2
FROM (SELECT dataset, variation, CAST(msd AS DOUBLE) AS x, CAST(scale1fb AS DOUBLE) AS w FROM v
      WHERE pt >= 450 AND NOT isnan(pt))
WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY 1, 2, 3
"""

_FACTOR_SQL = """(SELECT c.factor FROM corrections c WHERE c.corr_name = '{name}'
      AND CAST({x} AS DOUBLE) >= c.lo AND (c.hi IS NULL OR CAST({x} AS DOUBLE) < c.hi) AND NOT isnan({x})
      ORDER BY c.lo, c.hi LIMIT 1)"""

BROADCAST_LOOKUP_SQL = EVENT_STORE_CTE + """
SELECT dataset, count(*) AS n, count(*) FILTER (WHERE f IS NULL) AS n_no_factor,
       coalesce(sum(CAST(scale1fb AS DOUBLE) * f), 0) AS sumw
FROM (SELECT dataset, scale1fb, """ + _FACTOR_SQL.format(name="trigger_sf", x="AK8Puppijet0_pt") + """ AS f
      FROM store WHERE runNum = 1)
GROUP BY dataset
"""

CORRECTED_HISTOGRAM_SQL = EVENT_STORE_CTE + """
SELECT dataset,
       CAST(CASE WHEN x < 0 THEN 0 WHEN x >= 200 THEN 21 ELSE floor(x / 10) + 1 END AS BIGINT) AS bin,
       count(*) AS n, sum(w) AS sumw, sum(w * w) AS sumw2
FROM (SELECT dataset, CAST(AK8Puppijet0_msd AS DOUBLE) AS x,
             CASE WHEN runNum = 1 THEN CAST(scale1fb AS DOUBLE)
                       * coalesce(""" + _FACTOR_SQL.format(name="trigger_sf", x="AK8Puppijet0_pt") + """, 1.0)
                       * coalesce(""" + _FACTOR_SQL.format(name="pileup", x="npu") + """, 1.0)
                  ELSE CAST(scale1fb AS DOUBLE) END AS w
      FROM store WHERE passJson = 1 AND AK8Puppijet0_pt >= 450 AND NOT isnan(AK8Puppijet0_pt))
WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY 1, 2
"""

GRID_CORRECTED_HISTOGRAM_SQL = EVENT_STORE_CTE + """
SELECT CAST(coalesce(list_position(['qcd', 'ttbar', 'wqq', 'zqq', 'hbb', 'hcc'], split_part(s.dataset, '_', 1)), 0) AS BIGINT) AS process_bin,
       CAST(len(list_filter([450, 475, 500, 550, 600, 675, 800, 1000], lambda edge: edge <= s.AK8Puppijet0_pt)) AS BIGINT) AS pt_bin,
       count(*) AS n, sum(s.scale1fb * coalesce(g.factor, 1.0)) AS sumw, sum((s.scale1fb * coalesce(g.factor, 1.0)) ** 2) AS sumw2
FROM store s LEFT JOIN grid_corrections g
  ON g.corr_name = 'jet_trigger' AND s.AK8Puppijet0_pt >= g.x_lo AND s.AK8Puppijet0_pt < coalesce(g.x_hi, 'inf')
     AND s.AK8Puppijet0_msd >= g.y_lo AND s.AK8Puppijet0_msd < coalesce(g.y_hi, 'inf')
WHERE s.runNum = 1 AND s.passJson = 1 AND s.AK8Puppijet0_pt >= 450 AND NOT isnan(s.AK8Puppijet0_pt)
GROUP BY ALL
"""

DERIVE_COLUMN_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex, entry,
       CAST(AK4Puppijet1_dPhi08 AS DOUBLE) + CAST(nphoLoose AS DOUBLE) AS derived
FROM store
"""

CONFORM_SCHEMA_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex, entry, AK4Puppijet1_dPhi08, nphoLoose,
       CAST(CAST(AK4Puppijet1_dPhi08 AS DOUBLE) + CAST(nphoLoose AS DOUBLE) AS FLOAT) AS derived
FROM store
"""

PREVIEW_SQL = EVENT_STORE_CTE + """
SELECT dataset, chunkindex, entry, file_id, evt, AK8Puppijet0_pt FROM store
ORDER BY dataset, chunkindex, entry LIMIT 10
"""

_LABELS = "dataset, chunkindex, entry, file_id, src_entry, evt, event_time, triggerBits"
_INT_MEASURES = (
    "runNum, lumi, AK8Puppijet0_isHadronicV, AK8Puppijet0_isTightVJet, nAK4PuppijetsPt30, neleLoose, "
    "nmuLoose, ntau, nphoLoose, passJson"
)

COLUMN_QUALITY_REPORT_SQL = EVENT_STORE_CTE + f"""
, wide AS (SELECT dataset, COLUMNS(* EXCLUDE ({_LABELS}))::DOUBLE FROM store),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(* EXCLUDE (dataset)))))
SELECT dataset, "column", count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan, count(*) FILTER (WHERE v = -999) AS n_sentinel
FROM long GROUP BY 1, 2
"""

COLUMN_SUMMARY_SQL = EVENT_STORE_CTE + f"""
, wide AS (SELECT dataset, COLUMNS(* EXCLUDE ({_LABELS}, {_INT_MEASURES}))::DOUBLE FROM store),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(* EXCLUDE (dataset))))),
valid AS (SELECT dataset, "column", CASE WHEN NOT isnan(v) AND v <> -999 THEN v END AS v FROM long)
SELECT dataset, "column", count(v) AS n_valid, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, stddev_samp(v) AS stddev_value
FROM valid GROUP BY 1, 2
"""

TRIGGER_BIT_COUNTS_SQL = EVENT_STORE_CTE + """
SELECT dataset, CAST(b AS INTEGER) AS bit, count(*) AS n_set
FROM store, range(64) AS t(b)
WHERE ((CAST(triggerBits AS UBIGINT) >> CAST(b AS UBIGINT)) & 1) = 1
GROUP BY 1, 2
"""
