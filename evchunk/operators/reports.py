"""Per-dataset reports over the event store.

Reports that cover many columns aggregate all of them in one pass (one wide
partial aggregation per task, one small shuffle) and only then turn the single
wide row per dataset into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evchunk.functions.bits import bit_is_set, unsigned_to_signed
from evchunk.functions.predicates import num_ge, num_lt, num_range

SENTINEL = -999.0
# Columns that label events rather than measure them.
NON_MEASURE = ("dataset", "chunkindex", "entry", "file_id", "src_entry", "evt", "event_time", "triggerBits")
NUMERIC_TYPES = (T.FloatType, T.DoubleType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def measure_columns(store: DataFrame) -> list[tuple[str, bool]]:
    """(name, is_float) for every numeric event column that measures something."""
    out = []
    for f in store.schema.fields:
        if f.name in NON_MEASURE or not isinstance(f.dataType, NUMERIC_TYPES):
            continue
        out.append((f.name, isinstance(f.dataType, (T.FloatType, T.DoubleType))))
    return out


def _stacked(store: DataFrame, cols: Sequence[tuple[str, bool]]) -> DataFrame:
    """One row per (event, column): dataset, column, value in double, is_float.

    A generator over the selected columns; each task's partial aggregation then
    collapses these rows to one per (dataset, column) before any shuffle.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"`{name}`").cast("double").alias("v"),
                F.lit(is_float).alias("is_float"),
            )
            for name, is_float in cols
        ]
    )
    return store.select("dataset", F.inline(entries))


def column_quality_report(store: DataFrame) -> DataFrame:
    """Per dataset and numeric event column: rows, nulls, NaN and -999 sentinels."""
    v = F.col("v")
    return (
        _stacked(store, measure_columns(store))
        .groupBy("dataset", "column")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(v.isNull(), 1)).alias("n_null"),
            F.count(F.when(F.col("is_float") & F.isnan(v), 1)).alias("n_nan"),
            F.count(F.when(v == SENTINEL, 1)).alias("n_sentinel"),
        )
    )


def column_summary(store: DataFrame) -> DataFrame:
    """Per dataset and float event column: count, min, max, mean and sample stddev of valid values.

    Valid means not null, not NaN and not the -999 sentinel.
    """
    cols = [(n, True) for n, is_float in measure_columns(store) if is_float]
    v = F.col("v")
    valid = F.when(v.isNotNull() & ~F.isnan(v) & (v != SENTINEL), v)
    return (
        _stacked(store, cols)
        .groupBy("dataset", "column")
        .agg(
            F.count(valid).alias("n_valid"),
            F.min(valid).alias("min_value"),
            F.max(valid).alias("max_value"),
            F.avg(valid).alias("mean_value"),
            F.stddev_samp(valid).alias("stddev_value"),
        )
    )


def trigger_bit_counts(store: DataFrame, mask: str = "triggerBits") -> DataFrame:
    """Per dataset and bit 0..63 of the unsigned mask: events with the bit set (only non-zero).

    Each event emits only the bits it has set; the counts are a partial
    aggregation keyed by (dataset, bit).
    """
    signed = unsigned_to_signed(mask)
    bits = F.expr("filter(sequence(0, 63), b -> (shiftrightunsigned(_m, b) & 1) = 1)")
    return (
        store.select("dataset", signed.alias("_m"))
        .where(F.col("_m").isNotNull())
        .select("dataset", F.explode(bits).alias("bit"))
        .groupBy("dataset", "bit")
        .agg(F.count(F.lit(1)).alias("n_set"))
    )


# Data streams in the order a repeated event is kept from.
STREAM_PRIORITY = ("jetstream_2026a", "jetstream_2026b", "mustream_2026a", "mustream_2026b")


def dedupe_overlap_events(
    store: DataFrame, priority: Sequence[str] = STREAM_PRIORITY, carried: Sequence[str] = ()
) -> DataFrame:
    """One row per recorded event (runNum, lumi, evt) of the data streams, with the ``carried`` columns of the copy kept.

    The copy kept is from the first stream present in ``priority``, then the
    smallest (file_id, src_entry).  One aggregation keyed by the event: each
    task sends one candidate per event, so a repeated key costs no more than
    its number of tasks.
    """
    rank = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        rank = F.when(F.col("dataset") == name, F.lit(i)).otherwise(rank)
    data = store.where(F.col("runNum") != 1)
    best = F.min(F.struct(rank.alias("r"), "file_id", "src_entry", "dataset", *carried))
    agg = data.groupBy("runNum", "lumi", "evt").agg(
        best.alias("k"), F.count(F.lit(1)).alias("n_copies")
    )
    return agg.select(
        "runNum", "lumi", "evt",
        F.col("k.dataset").alias("dataset"),
        F.col("k.file_id").alias("file_id"),
        F.col("k.src_entry").alias("src_entry"),
        "n_copies",
        *[F.col(f"k.{c}").alias(c) for c in carried],
    )


def run_lumi_counts(store: DataFrame) -> DataFrame:
    """Per data (runNum, lumi): events, certified events and the time range."""
    return (
        store.where(F.col("runNum") != 1)
        .groupBy("runNum", "lumi")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("passJson") == 1, 1)).alias("n_certified"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def sum_of_weights(store: DataFrame, weight: str = "scale1fb") -> DataFrame:
    w = F.col(weight).cast("double")
    return store.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(w).alias("sumw"),
        F.sum(w * w).alias("sumw2"),
        F.count(F.when(w < 0, 1)).alias("n_negative"),
    )


def top_jet_events(store: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` events with the hardest leading wide jet per dataset.

    ``row_number() <= k`` lets Spark keep only the best ``k`` rows per dataset in
    each task before the shuffle, so a large dataset never gathers in one task.
    """
    pt = F.col("AK8Puppijet0_pt")
    w = Window.partitionBy("dataset").orderBy(pt.desc(), F.col("file_id"), F.col("src_entry"))
    return (
        store.where(pt.isNotNull() & ~F.isnan(pt))
        .select("dataset", "file_id", "src_entry", "evt", "AK8Puppijet0_pt")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("dataset", F.col("rank").cast("int"), "file_id", "src_entry", "evt", "AK8Puppijet0_pt")
    )


CUTFLOW_STEPS = ("all", "certified", "trigger", "jet_pt", "jet_mass", "substructure")


def cutflow(store: DataFrame) -> DataFrame:
    """Events and summed weights per dataset after each successive selection step."""
    steps = [
        F.lit(True),
        F.col("passJson") == 1,
        bit_is_set("triggerBits", 0) | bit_is_set("triggerBits", 20),
        num_ge("AK8Puppijet0_pt", 450.0),
        num_range("AK8Puppijet0_msd", 40.0, 201.0),
        num_lt("AK8Puppijet0_N2sdb1", 0.25),
    ]
    w = F.col("scale1fb").cast("double")
    passed: Column = F.lit(True)
    aggs = []
    for i, cond in enumerate(steps):
        passed = passed & F.coalesce(cond, F.lit(False))
        aggs += [
            F.count(F.when(passed, 1)).alias(f"n__{i}"),
            F.coalesce(F.sum(F.when(passed, w)), F.lit(0.0)).alias(f"sumw__{i}"),
        ]
    wide = store.groupBy("dataset").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("step"), F.lit(name).alias("cut"),
                F.col(f"n__{i}").alias("n"), F.col(f"sumw__{i}").alias("sumw"),
            )
            for i, name in enumerate(CUTFLOW_STEPS)
        ]
    )
    return wide.select("dataset", F.inline(entries))


MET_VARIATIONS = ("jesUp", "jesDown", "jerUp", "jerDown")


def met_variations(store: DataFrame) -> DataFrame:
    """Missing-momentum magnitude per energy-scale variation, for every event (no shuffle)."""
    outs = []
    for v in MET_VARIATIONS:
        x = F.col(f"MetXCorr{v}").cast("double")
        y = F.col(f"MetYCorr{v}").cast("double")
        outs.append(F.sqrt(x * x + y * y).alias(f"met_{v}"))
    return store.select("dataset", "chunkindex", "entry", *outs)


def pileup_weights(store: DataFrame, max_bin: int = 100) -> DataFrame:
    """Ratio of normalised pile-up distributions of data (certified) and simulation (weighted)."""
    npu = F.col("npu").cast("double")
    k = F.when(npu >= max_bin, F.lit(max_bin)).otherwise(F.floor(npu)).cast("int")
    is_data = (F.col("runNum") != 1) & (F.col("passJson") == 1)
    is_mc = F.col("runNum") == 1
    binned = store.where(npu.isNotNull() & ~F.isnan(npu) & (npu >= 0) & (is_data | is_mc)).select(
        k.alias("npu_bin"),
        F.when(is_data, 1.0).otherwise(0.0).alias("_d"),
        F.when(is_mc, F.col("scale1fb").cast("double")).otherwise(0.0).alias("_m"),
        is_data.alias("_is_data"),
        is_mc.alias("_is_mc"),
    )
    per_bin = binned.groupBy("npu_bin").agg(
        F.sum("_d").alias("d"), F.sum("_m").alias("m"),
        F.max(F.col("_is_data").cast("int")).alias("has_d"),
        F.max(F.col("_is_mc").cast("int")).alias("has_m"),
    )
    # At most max_bin + 1 rows remain: the totals are a window over that tiny table.
    everything = Window.partitionBy()
    with_tot = per_bin.withColumn("td", F.sum("d").over(everything)).withColumn(
        "tm", F.sum("m").over(everything)
    )
    data_frac = F.try_divide(F.col("d"), F.col("td"))
    mc_frac = F.try_divide(F.col("m"), F.col("tm"))
    return with_tot.select(
        "npu_bin",
        data_frac.alias("data_frac"),
        mc_frac.alias("mc_frac"),
    ).select(
        "npu_bin", "data_frac", "mc_frac",
        F.when(F.col("mc_frac") > 0, F.col("data_frac") / F.col("mc_frac")).alias("weight"),
    )


def trigger_efficiency(
    store: DataFrame,
    reference_datasets: Sequence[str] = ("mustream_2026a", "mustream_2026b"),
    reference_bit: int = 20,
    probe_bit: int = 0,
) -> DataFrame:
    """Efficiency of the jet trigger bit against a muon reference bit, in bins of jet pt."""
    pt = F.col("AK8Puppijet0_pt").cast("double")
    bin_lo = (
        F.when(num_ge(pt, 1000.0), F.lit(1000.0))
        .when(num_range(pt, 200.0, 1000.0), F.lit(200.0) + 50.0 * F.floor((pt - 200.0) / 50.0))
    )
    ref = store.where(
        F.col("dataset").isin(list(reference_datasets))
        & (F.col("passJson") == 1)
        & bit_is_set("triggerBits", reference_bit)
    ).select(bin_lo.cast("double").alias("bin_lo"), bit_is_set("triggerBits", probe_bit).alias("_p"))
    agg = ref.where(F.col("bin_lo").isNotNull()).groupBy("bin_lo").agg(
        F.count(F.lit(1)).alias("n_ref"), F.count(F.when(F.col("_p"), 1)).alias("n_pass")
    )
    return agg.select("bin_lo", "n_ref", "n_pass", (F.col("n_pass") / F.col("n_ref")).alias("efficiency"))
