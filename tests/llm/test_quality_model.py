"""Tests for kernel ridge regression on text statistics and its score calibration."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termsieve.llm import queries
from termsieve.llm.calibration import Isotonic
from termsieve.llm.quality_model import (
    N_STATISTICS,
    FourierFeatures,
    QualityModel,
    text_statistics,
)
from termsieve.llm.tables import read_table
from termsieve.sources.tables import create_small_dataframe
from tests.llm import corpora


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(scales, 20_000, bandwidth=2.0, seed=0)(
        pa.array(list(points))
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / (2 * scales)) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.03


def test_distributed_fit_matches_closed_form_ridge_and_learns_noisy_circular_boundary(
    spark,
):
    rng = np.random.default_rng(1)
    points = np.pad(rng.normal(size=(6000, 2)), [(0, 0), (0, N_STATISTICS - 2)])
    true_probabilities = np.where(np.linalg.norm(points, axis=1) < 1.2, 0.9, 0.2)
    labels = (rng.random(6000) < true_probabilities).astype(int)
    df = create_small_dataframe(
        spark,
        zip(range(6000), points, labels),
        "n int, statistics array<double>, label int",
    )
    model = QualityModel.fit(
        df.filter("n < 5000").repartition(5), n_features=100, bandwidth=1.0
    )

    design_matrix = model.features(pa.array(list(points[:5000])))
    gram = design_matrix.T @ design_matrix
    moments = labels[:5000] @ design_matrix
    ridge_solutions = (
        np.linalg.solve(gram + 10.0**exponent * np.eye(101), moments)
        for exponent in range(-3, 2)
    )
    assert any(
        np.allclose(model.weights, weights, atol=1e-5) for weights in ridge_solutions
    )
    scores = [
        row.score
        for row in model.score(df.filter("n >= 5000"), F.col("statistics"))
        .orderBy("n")
        .collect()
    ]
    assert np.median(np.abs(scores - true_probabilities[5000:])) < 0.04


def test_isotonic_calibration_pools_adjacent_violators():
    calibrator = Isotonic.fit(
        [(3, 10, 2), (1, 10, 1), (2, 30, 12), (4, 5, 5), (4, 5, 3)]
    )
    assert calibrator(np.array([0, 1, 2, 2.5, 3, 4, 9])) == pytest.approx(
        [0.1, 0.1, 0.35, 0.35, 0.35, 0.8, 0.8]
    )
    assert [
        calibrator.threshold(probability) for probability in (0.05, 0.35, 0.575, 0.9)
    ] == pytest.approx([-np.inf, 2, 3.5, np.inf])


def test_query_is_accurate_on_held_out_labels(spark, typical_dir):
    held_out_df = queries.quality_scores(spark, typical_dir).filter("held_out")
    joined_df = held_out_df.join(read_table(spark, typical_dir, "labels"), "doc_id")
    assert dict(
        joined_df.groupBy("quality").avg("predicted").collect()
    ) == pytest.approx({0: 0, 1: 1}, abs=0.1)


@pytest.mark.parametrize(
    "label, scores", [("1", {1.0}), ("NULL", {0.5}), ("length(text) > 50", None)]
)
def test_scores_edge_case_rows_with_single_class_null_or_binary_labels(
    spark, label, scores
):
    docs = corpora.make_edge_case_documents(spark)
    model = QualityModel.fit(
        docs.withColumns({"statistics": text_statistics(), "label": F.expr(label)})
    )
    text_scores = {
        (row.text or "", row.score)
        for df in (docs, docs.coalesce(1))
        for row in model.score(df).collect()
    }
    assert len(text_scores) == len(dict(text_scores)) and all(
        0 <= score <= 1 for _, score in text_scores
    )
    assert scores is None or {score for _, score in text_scores} == scores
    assert model.score(corpora.make_empty_documents(spark)).isEmpty()
