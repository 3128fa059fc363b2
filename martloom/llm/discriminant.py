"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

The good and bad classes are each modelled as a Gaussian over transformed text statistics. Spark aggregates
the moments of all labelled rows, so fitting collects only two small matrices to the driver. The score is
the posterior probability of the good class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asin,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
)

from martloom.llm.documents import text_or_empty
from martloom.llm.memory import limit_arrow_batch_size
from martloom.llm.text_statistics import text_statistics
from martloom.operators.joins import lookup_join
from martloom.session import materialize

# Maps the numerator of each ratio feature to its denominator.
RATIO_FEATURES = {
    "n_symbols": "word_chars",
    "n_capitals": "word_chars",
    "n_digits": "word_chars",
    "n_stops": "word_chars",
    "n_short_words": "n_words",
    "n_distinct_words": "n_words",
    "n_repeat_words": "n_words",
    "n_dup_lines": "n_lines",
}
FEATURE_COUNT = len(RATIO_FEATURES) + 2
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class's mean and the precomputed lower Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -0.5 * (squared Mahalanobis distance + log determinant)."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class QuadraticDiscriminant:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, features: Column) -> Column:
        """Return the posterior probability, from 0 to 1, that a document with these features is good."""

        def compute_posterior(batch: pa.Array) -> pa.Array:
            matrix = batch.flatten().to_numpy().reshape(len(batch), FEATURE_COUNT)
            log_odds = (
                self.prior_log_odds
                + self.good.log_density(matrix)
                - self.bad.log_density(matrix)
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return arrow_udf(compute_posterior, "double")(features)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.01,
) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, training on all rows with a ``quality`` of 0 or 1 in ``labels``.

    Scores depend only on the text, and empty text has all-zero features. See ``fit_discriminant``.
    """
    features = materialize(extract_document_features(documents))
    model = fit_discriminant(features, labels, pooling, shrinkage)
    return features.select("doc_id", model.score(col("features")).alias("score"))


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, features)``. Sizes get a log transform and ratios an arcsine square root
    transform, which makes each feature approximately Gaussian."""
    counts = col("counts")
    sizes = [
        log1p(counts.n_words),
        log1p(counts.word_chars / greatest(counts.n_words, lit(1))),
    ]
    ratios = [
        asin(sqrt(counts[numer] / (counts[denom] + 1)))
        for numer, denom in RATIO_FEATURES.items()
    ]
    stats_df = limit_arrow_batch_size(documents).select(
        "doc_id", text_statistics(text_or_empty()).alias("counts")
    )
    return stats_df.select("doc_id", array(*sizes, *ratios).alias("features"))


def fit_discriminant(
    features: DataFrame, labels: DataFrame, pooling: float, shrinkage: float
) -> QuadraticDiscriminant:
    """Fit the classifier. Each class covariance is shrunk towards the pooled covariance by ``pooling``, then
    towards the diagonal matrix of overall feature variances by ``shrinkage``, which keeps it invertible.

    Labels other than 0 and 1, including null, are ignored. Duplicate labels count once, and an id with both
    labels is in both classes. If a class is empty, every score is the fraction of good rows with add-one smoothing.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    moments = _compute_class_moments(
        lookup_join(features, valid_labels, ["doc_id"], "inner")
    )
    class_counts = moments[:, 0, 0]
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not class_counts.all():
        standard_normal = Gaussian(np.zeros(FEATURE_COUNT), np.eye(FEATURE_COUNT))
        return QuadraticDiscriminant(standard_normal, standard_normal, prior_log_odds)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]).clip(MIN_VARIANCE)
    )
    shrunk = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled)
        + shrinkage * variances
        for cov in covariances
    ]
    return QuadraticDiscriminant(
        *map(Gaussian, means, np.linalg.cholesky(shrunk)), prior_log_odds
    )


def _compute_class_moments(labelled_df: DataFrame) -> np.ndarray:
    """Compute each class's Gram matrix of ``[1, *features]``: the count, feature sums and uncentred scatter."""
    terms = [lit(1.0), *[col("features")[index] for index in range(FEATURE_COUNT)]]
    sums = [
        F.sum(left * right) for left, right in combinations_with_replacement(terms, 2)
    ]
    moments = np.zeros((2, len(terms), len(terms)))
    upper_indices = np.triu_indices(len(terms))
    for quality, *values in (
        labelled_df.groupBy(col("quality").cast("int")).agg(*sums).collect()
    ):
        moments[quality][upper_indices] = moments[quality].T[upper_indices] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
