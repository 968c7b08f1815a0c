"""A learned quality score for documents.

Each document is described by a few statistics of its whole text.  Random Fourier features
approximate a Gaussian kernel over them, so that a ridge regression on the features can
follow curved borders.  Spark tasks add up the normal equations of their labelled rows, and
only those sums, whose size does not depend on the data, reach the driver.  An isotonic
curve, fitted on labelled rows that the regression has not seen, turns its output into a
probability.

Labels are learned only from rows outside the held-out quarter.  Language, source and id are
never inputs; the id only decides which quarter a row is in.

Defined results for odd input: a null text counts as empty and gets a score like any other; a
null id is never held out; labels that are null are not learned from; without labels of both
kinds every score is the share of good labels, or one half if there are none; repeated rows are
scored alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import ship_package
from evchunk.llm.quality_rules import with_statistics
from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

FOLDS = 4
HELD_OUT, CALIBRATION = 2, 3
KEEP_SCORE = 0.7

FOURIER_FEATURES = 128
#: Width of the Gaussian kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Statistics further from the mean than this many standard deviations count as this far.
FARTHEST = 6.0
#: Most tasks that add up normal equations, and so most matrices sent to the driver.
FIT_TASKS = 16
CALIBRATION_BINS = 1000
RAW_RANGE = (-0.5, 1.5)


def fold(key: str) -> Column:
    return F.crc32(F.col(key).cast("string")) % FOLDS


def text_features() -> Column:
    """What describes a text, from its counted statistics."""
    words, chars, lines, letters = (
        F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines", "n_letters")
    )
    features = [
        F.log1p("n_words"),
        F.log1p(words / lines),
        F.log1p(F.col("word_chars") / words),
        F.col("n_letters") / chars,
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_symbol_runs") / words),
        F.sqrt(F.col("n_upper") / letters),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / lines),
    ]
    return F.array(*[f.cast("double") for f in features])


def described(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``features`` of every document, written once so that texts are read once."""
    return stored(with_statistics(docs.select(key, text), text).select(key, text_features().alias("features")), "text-features")


class QualityModel:
    """Ridge regression on random Fourier features, and the curve that calibrates it."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        random = np.random.default_rng(0)
        self._mean, self._deviation = mean, np.where(deviation > 0, deviation, 1.0)
        self._directions = random.normal(0, 1 / KERNEL_WIDTH, (len(mean), FOURIER_FEATURES))
        self._phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self._weights = np.zeros(self.size)
        self._curve = (np.array([0.0]), np.array([0.5]))

    @property
    def size(self) -> int:
        return 1 + len(self._mean) + FOURIER_FEATURES

    def expand(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self._mean) / self._deviation, -FARTHEST, FARTHEST)
        waves = np.sqrt(2 / FOURIER_FEATURES) * np.cos(x @ self._directions + self._phases)
        return np.hstack([np.ones((len(x), 1)), x, waves])

    def solve(self, products: np.ndarray, answers: np.ndarray, rows: int) -> None:
        penalty = np.eye(self.size) * RIDGE * rows
        penalty[0, 0] = 1e-9
        self._weights = np.linalg.solve(products + penalty, answers)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.expand(features) @ self._weights, *RAW_RANGE)

    def calibrate(self, raw: np.ndarray, good: np.ndarray, rows: np.ndarray) -> None:
        """Fit the rising curve that is closest to the share of good rows at each ascending raw score."""
        blocks: list[list[float]] = []
        for at, positives, n in zip(raw, good, rows):
            blocks.append([at * n, positives, n])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        self._curve = (np.array([a / n for a, _, n in blocks]), np.array([p / n for _, p, n in blocks]))

    def constant(self, score: float) -> None:
        self._curve = (np.array([0.0]), np.array([score]))

    def score(self, features: np.ndarray) -> np.ndarray:
        if len(self._curve[0]) == 1:
            return np.full(len(features), self._curve[1][0])
        return np.interp(self.raw(features), *self._curve)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``features, good, calibrates``: all that do not calibrate, then calibrate on the others."""
    width = len(labelled.select("features").first()[0]) if not labelled.isEmpty() else 1
    moments = labelled.where("not calibrates").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("good").alias("good"),
        *[F.avg(F.get("features", F.lit(i))).alias(f"mean_{i}") for i in range(width)],
        *[F.stddev_pop(F.get("features", F.lit(i))).alias(f"deviation_{i}") for i in range(width)],
    ).first()
    model = QualityModel(
        np.array([moments[f"mean_{i}"] or 0.0 for i in range(width)]),
        np.array([moments[f"deviation_{i}"] or 0.0 for i in range(width)]),
    )
    if not moments["rows"] or moments["good"] in (0, moments["rows"]):
        model.constant(moments["good"] / moments["rows"] if moments["rows"] else 0.5)
        return model

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, answers = np.zeros((model.size, model.size)), np.zeros(model.size)
        for batch in batches:
            if batch.num_rows:
                z = model.expand(_matrix(batch.column("features")))
                products += z.T @ z
                answers += z.T @ batch.column("good").to_numpy(zero_copy_only=False)
        sums = [pa.array([v.tobytes()], pa.binary()) for v in (products, answers)]
        yield pa.RecordBatch.from_arrays(sums, names=["products", "answers"])

    training = labelled.where("not calibrates").select("features", "good").coalesce(FIT_TASKS)
    sums = training.mapInArrow(add_up, "products binary, answers binary").collect()
    model.solve(
        sum(np.frombuffer(r["products"]) for r in sums).reshape(model.size, -1),
        sum(np.frombuffer(r["answers"]) for r in sums),
        moments["rows"],
    )

    low, high = RAW_RANGE
    step = (high - low) / CALIBRATION_BINS

    def in_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = ((model.raw(_matrix(batch.column("features"))) - low) / step).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("good")], names=["bin", "good"])

    unseen = labelled.where("calibrates").select("features", "good").mapInArrow(in_bins, "bin long, good int")
    counted = unseen.groupBy("bin").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("rows")).orderBy("bin").collect()
    if counted:
        raw, good, rows = (np.array([r[c] for r in counted], dtype=float) for c in ("bin", "good", "rows"))
        model.calibrate(low + (raw + 0.5) * step, good, rows)
    else:
        model.calibrate(np.array([0.0, 1.0]), np.array([0.0, 1.0]), np.ones(2))
    return model


def with_scores(features: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` from rows of ``key, features``."""
    ship_package(features.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column("features"))) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(scores, pa.float64())], names=[key, "score"])

    schema = features.select(key, F.lit(0.0).alias("score")).schema
    return features.select(key, "features").mapInArrow(run, schema)


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, held_out, score, predicted`` of every document; ``labels`` has ``key, quality``."""
    ship_package(docs.sparkSession)
    features = described(docs, key, text)
    learned = labels.where(F.col("quality").isNotNull() & (fold(key) != HELD_OUT)).select(
        F.col(key), F.col("quality").cast("int").alias("good"), (fold(key) == CALIBRATION).alias("calibrates")
    )
    model = fit_quality(stored(features.join(learned, key).select("features", "good", "calibrates"), "labelled-features"))
    return with_scores(features, model, key).select(
        key,
        F.coalesce(fold(key) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def quality_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
