"""Text quality classification with regularized quadratic discriminant analysis (QDA).

Each class is modeled as a Gaussian over text statistics. Tasks aggregate their examples into moment
matrices, which Spark then sums. Each class covariance is shrunk towards the pooled covariance and a
diagonal matrix, following Friedman, "Regularized Discriminant Analysis" (1989). It is factorized
once, so scoring a text costs one small matrix product per class and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.examples import sample_training_examples
from tillstream.llm.tasks import map_texts, iter_text_chunks
from tillstream.llm.text_statistics import (
    STATISTICS,
    character_classes,
    compute_statistics,
)

# Prevents a feature that is constant in the training data from dominating the score.
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class Gaussian:
    """Class distribution. ``whitener`` is the inverse Cholesky factor; ``log_scale`` combines prior and determinant."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A Gaussian for each label seen in training, and the character classes used for feature extraction."""

    by_label: Mapping[int, Gaussian]
    character_classes: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is high quality.

        The score is 1 if training had no low-quality examples, and 0 if it had only low-quality examples.
        """
        if len(self.by_label) < 2:
            return np.full(len(texts), float(0 not in self.by_label))
        features = compute_statistics(texts, self.character_classes)
        log_odds = self.by_label[1].log_density(features) - self.by_label[
            0
        ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
    max_examples: int = 30_000,
) -> QualityModel:
    """Train on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``label``); 1 is high quality and 0 is low.

    ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage`` is the
    weight of the diagonal and must be positive. See ``sample_training_examples`` for how null,
    unmatched and duplicate rows are handled.
    """
    char_classes = character_classes()
    moments = _class_moments(
        sample_training_examples(docs, labels, max_examples), char_classes
    )
    return QualityModel(_fit_discriminant(moments, pooling, shrinkage), char_classes)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and a quality ``score`` from 0 to 1 that depends only on its text.

    Null, empty and very long texts get no special treatment. Duplicate rows and rows with null IDs
    are scored like any other, and empty input produces empty output.
    """
    return map_texts(docs, lambda texts: [model.scores(texts)], "score double", keep)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.7
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns."""
    rows = docs.select(F.struct("*").withField("text", F.lit("")).alias("row"), "text")
    high_quality = score_quality(rows, model, keep=rows.columns).where(
        F.col("score") >= min_score
    )
    return high_quality.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _class_moments(examples: DataFrame, char_classes: np.ndarray) -> np.ndarray:
    """Sum ``v v^T`` per label, where ``v = (1, features)``, giving the count, sums and cross-products in one matrix."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for (labels,), texts in iter_text_chunks(batches):
            features = np.column_stack(
                [np.ones(len(texts)), compute_statistics(texts, char_classes)]
            )
            for label in (0, 1):
                class_features = features[labels.to_numpy() == label]
                totals[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    moments = np.zeros(shape)
    for cell, total in (
        examples.mapInArrow(accumulate_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    ):
        moments.flat[cell] = total
    return moments


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> dict[int, Gaussian]:
    moments_by_label = {
        label: class_moments
        for label, class_moments in enumerate(moments)
        if class_moments[0, 0]
    }
    if not moments_by_label:
        return {}
    total_moments = moments.sum(axis=0)
    priors = {
        label: class_moments[0, 0] / total_moments[0, 0]
        for label, class_moments in moments_by_label.items()
    }
    pooled_cov = sum(
        priors[label] * _covariance(class_moments)
        for label, class_moments in moments_by_label.items()
    )
    diagonal_cov = np.diag(
        np.maximum(np.diag(_covariance(total_moments)), _MIN_VARIANCE)
    )

    def shrink_covariance(class_moments: np.ndarray) -> np.ndarray:
        return (1 - shrinkage) * (
            (1 - pooling) * _covariance(class_moments) + pooling * pooled_cov
        ) + shrinkage * diagonal_cov

    return {
        label: Gaussian.of(
            _mean(class_moments), shrink_covariance(class_moments), priors[label]
        )
        for label, class_moments in moments_by_label.items()
    }


def _mean(moments: np.ndarray) -> np.ndarray:
    return moments[0, 1:] / moments[0, 0]


def _covariance(moments: np.ndarray) -> np.ndarray:
    return moments[1:, 1:] / moments[0, 0] - np.outer(_mean(moments), _mean(moments))
