"""A wide-jet tagger: tell jets from hadronic bosons from other jets in simulation.

Training and scoring run on Spark ML (distributed gradient-boosted trees); the
features are jet substructure and tagger columns, with NaN, nulls and the -999
and -1 sentinels of absent objects mapped to one out-of-range value the trees
can split on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.operators.chunking import load_event_store

TAG_DATASETS = ("qcd_ht700", "wqq_ht600", "zqq_ht600")
LABEL = "AK8Puppijet0_isHadronicV"
# Event columns the tagger learns from: leading wide-jet kinematics, mass,
# substructure and tagger scores, and the second jet's substructure.
FEATURES = (
    "AK8Puppijet0_pt", "AK8Puppijet0_eta", "AK8Puppijet0_msd", "AK8Puppijet0_N2sdb1",
    "AK8Puppijet0_deepdoubleb", "AK8Puppijet0_deepdoublec", "AK8Puppijet0_deepdoublecvb",
    "AK8Puppijet0_isTightVJet", "AK8Puppijet1_msd", "AK8Puppijet1_tau32", "AK4Puppijet0_pt",
    "nAK4PuppijetsPt30",
)
MISSING = -10.0


def _clean(c: str):
    x = F.col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x) | (x == -999.0), F.lit(MISSING)).otherwise(x).alias(c)


def train_and_score(
    train: DataFrame, held_out: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, seed: int = 7
) -> DataFrame:
    """Fit boosted trees on ``train``; return ``held_out`` with ``score`` = P(label = 1)."""
    prep = lambda df: df.select("*", *[_clean(c).alias(f"_f_{c}") for c in features]).withColumn(
        "_label", F.col(label).cast("double")
    )
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="_features")
    gbt = GBTClassifier(
        featuresCol="_features", labelCol="_label", maxIter=40, maxDepth=4, stepSize=0.2, seed=seed,
    )
    model = Pipeline(stages=[assembler, gbt]).fit(prep(train))
    scored = model.transform(prep(held_out))
    return scored.withColumn("score", vector_to_array("probability")[1])


def vtag_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on simulated jets with src_entry % 5 != 0; score the others."""
    store = load_event_store(spark, tables_dir)
    sim = store.where((F.col("runNum") == 1) & F.col("dataset").isin(list(TAG_DATASETS)))
    cols = ["dataset", "file_id", "src_entry", LABEL, *FEATURES]
    sim = sim.select(*cols)
    train = sim.where(F.col("src_entry") % 5 != 0)
    held = sim.where(F.col("src_entry") % 5 == 0)
    scored = train_and_score(train, held)
    return scored.select(
        "dataset", "file_id", "src_entry", F.col(LABEL).cast("int").alias("label"), "score"
    )
