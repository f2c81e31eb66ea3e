"""Gaussian-kernel ridge regression using random Fourier features, with isotonic calibration.

The features follow Rahimi and Recht 2007, "Random Features for Large-Scale Kernel Machines". The
feature count is fixed, so the normal equations do not grow with the corpus and all labels are used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.calibration import Calibration, fit_isotonic, score_histogram
from tierfill.llm.corpus import doc_id, text_bytes
from tierfill.llm.labels import binary_labels
from tierfill.llm.quality.statistics import STATISTICS, as_matrix, text_statistics
from tierfill.llm.steps import materialize_to_scratch

_NUM_FOLDS = 4
_SCORE_BINS = 1000
# Floor the standard deviation so noise in a near-constant statistic cannot dominate after scaling.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class KernelConfig:
    """Model hyperparameters. ``bandwidth`` is in standard deviations of the statistics."""

    frequencies: int = 128
    bandwidth: float = 4.0
    ridge: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    directions: np.ndarray

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.directions.shape[1]

    def __call__(self, points: np.ndarray) -> np.ndarray:
        projections = (points - self.centre) @ self.directions
        return np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
            projections.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its raw score tends to 0 for out-of-distribution texts."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, statistics: Column) -> Column:
        """Return the calibrated probability of label 1, given a text's statistics."""

        @F.arrow_udf("double")
        def predict_probabilities(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(self.features(as_matrix(batch)) @ self.weights)
            )

        return predict_probabilities(statistics)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    kernel: KernelConfig = KernelConfig(),
) -> DataFrame:
    """Train on ``column`` of ``labels`` and return ``doc_id`` and ``score`` for every input row.

    The score is between 0 and 1 and depends only on the full text, so identical texts score the
    same. Null text is treated as empty. Rows with null ids are scored but are not training
    examples; duplicate rows count once per occurrence. With no usable labels, all scores are 0.
    Long texts are processed in chunks with the same result, retaining only the hashes of each
    chunk's distinct words, bigrams and lines. Other columns are ignored. Empty input returns no
    rows.
    """
    doc_stats = materialize_to_scratch(
        docs.select(doc_id(), text_statistics(text_bytes()).alias("statistics"))
    )
    model = fit_quality_model(doc_stats, binary_labels(labels, column), kernel)
    return doc_stats.select("doc_id", model.score(F.col("statistics")).alias("score"))


def fit_quality_model(
    doc_stats: DataFrame, labels: DataFrame, kernel: KernelConfig = KernelConfig()
) -> QualityModel:
    """Fit a model on all rows of ``doc_stats`` (``doc_id``, ``statistics``) that have a ``label``.

    The normal equations are aggregated per fold, and their sum is solved for the final weights.
    Calibration uses out-of-fold scores to avoid label leakage.
    """
    features = _fit_fourier_features(doc_stats, kernel)
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_NUM_FOLDS)).alias("fold")
    examples = materialize_to_scratch(
        doc_stats.join(labels, "doc_id").select("statistics", "label", fold)
    )
    equations = _compute_normal_equations(examples, features)
    total = equations.sum(axis=0)
    penalty = kernel.ridge * np.eye(features.size)
    weights, *out_of_fold_weights = (
        np.linalg.solve(system[:, :-1] + penalty, system[:, -1])
        for system in (total, *(total - equations))
    )

    @F.arrow_udf("double")
    def score_out_of_fold(batch: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(
                features(as_matrix(batch)),
                np.array(out_of_fold_weights)[folds.to_numpy()],
            )
        )

    scored = examples.withColumn("score", score_out_of_fold("statistics", "fold"))
    histogram = score_histogram(scored, _SCORE_BINS).collect()
    return QualityModel(features, weights, fit_isotonic(histogram, _SCORE_BINS))


def _fit_fourier_features(
    doc_stats: DataFrame, kernel: KernelConfig
) -> FourierFeatures:
    """Sample random projections of the statistics, standardised over the whole corpus."""
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    means, stddevs = doc_stats.agg(
        F.array(*(F.zeroifnull(F.avg(column)) for column in columns)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in columns
            )
        ),
    ).first()
    directions = np.random.default_rng(kernel.seed).normal(
        size=(len(columns), kernel.frequencies)
    )
    return FourierFeatures(
        np.array(means), directions / kernel.bandwidth / np.array(stddevs)[:, None]
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented Gram matrix ``[X.T @ X | X.T @ y]`` for each fold."""
    partition_sums = examples.mapInArrow(
        partial(_compute_partition_sums, features), "line long, sums array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    equations = np.zeros((_NUM_FOLDS * features.size, features.size + 1))
    for row_index, sums in partition_sums.groupBy("line").agg(total).collect():
        equations[row_index] = sums
    return equations.reshape(_NUM_FOLDS, features.size, -1)


def _compute_partition_sums(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((_NUM_FOLDS, features.size, features.size + 1))
    for batch in batches:
        rows = np.column_stack(
            [features(as_matrix(batch["statistics"])), batch["label"]]
        )
        for fold in range(_NUM_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[fold] += fold_rows[:, :-1].T @ fold_rows
    if sums.any():
        matrix_rows = list(sums.reshape(-1, features.size + 1))
        yield pa.record_batch(
            {"line": np.arange(len(matrix_rows)), "sums": pa.array(matrix_rows)}
        )
