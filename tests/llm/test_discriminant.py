"""Test the discriminant model against a NumPy reference that uses explicit matrix inverses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from martloom.llm.discriminant import FEATURE_COUNT, fit_discriminant, score_quality
from martloom.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    quality = (np.arange(300) % 3 > 0).astype(int)
    features = (
        rng.normal(size=(300, FEATURE_COUNT)) * (1.5 - 0.5 * quality[:, None])
        + 0.2 * quality[:, None]
    )
    features_df = create_small_dataframe(
        spark, enumerate(features.tolist()), "doc_id bigint, features array<double>"
    )
    label_rows = [
        *enumerate(quality.tolist()[:200]),
        (0, 0),
        (250, None),
        (251, 2),
        (None, 1),
        (999, 1),
    ]
    model = fit_discriminant(
        features_df, labels(spark, label_rows), pooling=0.3, shrinkage=0.2
    )

    class_samples = [features[:200][quality[:200] == label] for label in (0, 1)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 200
    )
    weights = []
    for samples in class_samples:
        cov = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        ) + 0.2 * np.diag(features[:200].var(axis=0))
        deviations = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(cov), deviations
        )
        weights.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(cov))
        )
    actual = collect_sorted_rows(
        features_df.select("doc_id", model.score(col("features")))
    )
    assert [score for _, score in actual] == pytest.approx(weights[1] / sum(weights))


def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs_df = documents(
        spark, [(1, generate_text(1)), (2, generate_text(2)), (3, None)]
    )
    assert_rows_equal(
        score_quality(docs_df, labels(spark, [(1, 1), (2, 1)])),
        [(1, 0.75), (2, 0.75), (3, 0.75)],
    )


def test_handles_one_row_per_class_with_identical_features(spark):
    docs_df = documents(spark, [(1, "same"), (2, "same"), (3, "")])
    assert_rows_equal(
        score_quality(docs_df, labels(spark, [(1, 1), (2, 0)])),
        [(1, 0.5), (2, 0.5), (3, 0.5)],
    )
