"""The project's boosted-jet processor: jet-mass templates in tagger pass and fail regions.

The processor is offered the 64 event columns the analysis may read and the
correction lookup.  It selects events with one hard, well-measured wide jet and
no leptons, splits them by the double-b tagger into pass and fail regions, and
fills the (scale-corrected) jet mass per dataset and region.  Simulation is
weighted by ``scale1fb`` times the trigger, pile-up and (in the pass region)
tagger scale factors.  Everything is Spark expressions: the corrections are
looked up in small tables (their size is checked first), so the job is one scan, one
partial aggregation and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.functions.binning import Axis
from evchunk.functions.bits import bit_is_set
from evchunk.functions.predicates import num_ge, num_lt
from evchunk.operators.chunking import labelled_events
from evchunk.operators.histogram import fill_histogram
from evchunk.operators.lookup import with_factor
from evchunk.plans.analysis import check_columns
from evchunk.sources.tables import read_table

# The 64 event columns offered to the processor.
OFFERED_COLUMNS = (
    "runNum", "passJson", "triggerBits", "scale1fb", "npu",
    "AK8Puppijet0_pt", "AK8Puppijet0_eta", "AK8Puppijet0_phi", "AK8Puppijet0_msd",
    "AK8Puppijet0_N2sdb1", "AK8Puppijet0_deepdoubleb", "AK8Puppijet0_deepdoublec",
    "AK8Puppijet0_deepdoublecvb", "AK8Puppijet0_isHadronicV", "AK8Puppijet0_isTightVJet",
    "AK8Puppijet0_pt_JESUp", "AK8Puppijet0_pt_JESDown", "AK8Puppijet0_pt_JERUp", "AK8Puppijet0_pt_JERDown",
    "AK8Puppijet1_phi", "AK8Puppijet1_msd", "AK8Puppijet1_tau32", "AK8Puppijet1_e3_v1_sdb1",
    "AK8Puppijet1_e4_v2_sdb1",
    "AK4Puppijet0_pt", "AK4Puppijet0_dR08", "AK4Puppijet0_dPhi08", "AK4Puppijet0_deepcsvb", "AK4Puppijet0_deepcsvbb",
    "AK4Puppijet1_pt", "AK4Puppijet1_dR08", "AK4Puppijet1_dPhi08", "AK4Puppijet1_deepcsvb", "AK4Puppijet1_deepcsvbb",
    "AK4Puppijet2_pt", "AK4Puppijet2_dR08", "AK4Puppijet2_dPhi08", "AK4Puppijet2_deepcsvb", "AK4Puppijet2_deepcsvbb",
    "AK4Puppijet3_pt", "AK4Puppijet3_dR08", "AK4Puppijet3_dPhi08", "AK4Puppijet3_deepcsvb", "AK4Puppijet3_deepcsvbb",
    "MetXCorrjesUp", "MetXCorrjesDown", "MetXCorrjerUp", "MetXCorrjerDown",
    "MetYCorrjesUp", "MetYCorrjesDown", "MetYCorrjerUp", "MetYCorrjerDown",
    "pfmet", "pfmetphi", "genVPt", "genVPhi", "genVMass",
    "vmuoLoose0_pt", "vmuoLoose0_eta", "vmuoLoose0_phi",
    "neleLoose", "nmuLoose", "ntau", "nAK4PuppijetsPt30",
)

DDB_WORKING_POINT = 0.89
MASS_TEMPLATE = Axis("msd_corr", 23, 40.0, 201.0)


class BoostedProcessor:
    """Expression processor: declares its columns and maps the store to histograms."""

    columns = OFFERED_COLUMNS

    def __init__(self, corrections: DataFrame):
        self.corrections = corrections

    def process(self, events: DataFrame) -> DataFrame:
        corr = self.corrections
        is_sim = F.col("runNum") == 1
        pt, eta = F.col("AK8Puppijet0_pt"), F.col("AK8Puppijet0_eta").cast("double")
        selection = (
            (F.col("passJson") == 1)
            & (is_sim | bit_is_set("triggerBits", 0) | bit_is_set("triggerBits", 20))
            & num_ge(pt, 450.0)
            & (F.abs(eta) < 2.5)
            & (F.col("AK8Puppijet0_isTightVJet") == 1)
            & num_lt("AK8Puppijet0_N2sdb1", 0.25)
            & (F.col("neleLoose") == 0) & (F.col("nmuLoose") == 0) & (F.col("ntau") == 0)
            & num_lt("pfmet", 140.0)
        )
        msd = F.col("AK8Puppijet0_msd").cast("double")
        selected = events.where(selection)
        for correction, variable in (
            ("msd_scale", "AK8Puppijet0_msd"), ("trigger_sf", "AK8Puppijet0_pt"), ("pileup", "npu"),
            ("ddb_sf", "AK8Puppijet0_deepdoubleb"),
        ):
            selected = with_factor(selected, corr, correction, variable, f"_{correction}")
        msd_scale = F.coalesce("_msd_scale", F.lit(1.0))
        msd_corr = F.when(is_sim, msd * msd_scale).otherwise(msd)
        passed = num_ge("AK8Puppijet0_deepdoubleb", DDB_WORKING_POINT)
        region = F.when(passed, F.lit("pass")).otherwise(F.lit("fail"))
        f_trig = F.coalesce("_trigger_sf", F.lit(1.0))
        f_pu = F.coalesce("_pileup", F.lit(1.0))
        f_ddb = F.when(passed, F.coalesce("_ddb_sf", F.lit(1.0))).otherwise(F.lit(1.0))
        w = F.col("scale1fb").cast("double") * F.when(is_sim, f_trig * f_pu * f_ddb).otherwise(F.lit(1.0))
        staged = selected.select(
            "dataset", region.alias("region"), msd_corr.alias("msd_corr"), w.alias("w")
        )
        return fill_histogram(staged, [MASS_TEMPLATE], F.col("w"), by=("dataset", "region"))


def boosted_processor_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = labelled_events(spark, tables_dir)
    processor = BoostedProcessor(read_table(spark, tables_dir, "corrections"))
    scan = store.select("dataset", *check_columns(store, processor.columns))
    return processor.process(scan).select("dataset", "region", "bin", "n", "sumw", "sumw2")
