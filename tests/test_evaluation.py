import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from termsieve.operators.evaluation import (
    class_scores,
    confusion_counts,
    overall_scores,
)
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows


def test_class_scores_include_classes_missing_from_predictions_or_labels(spark):
    predictions = create_small_dataframe(
        spark,
        ["aa", "aa", "ab", "bb", "bd", "cb"],
        "category string, prediction string",
    )
    expected = [
        ("a", 3, 2, 2, 1.0, 2 / 3, 0.8),
        ("b", 2, 3, 1, 1 / 3, 0.5, 0.4),
        ("c", 1, 0, 0, 0.0, 0.0, 0.0),
        ("d", 0, 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(class_scores(confusion_counts(predictions)), expected)


def test_overall_scores_match_mllib(spark):
    rng = random.Random(0)
    rows = [(float(rng.randrange(5)), float(rng.randrange(1, 7))) for _ in range(500)]
    predictions = create_small_dataframe(
        spark, rows, "category double, prediction double"
    )
    evaluators = (
        MulticlassClassificationEvaluator(labelCol="category", metricName=m)
        for m in ("accuracy", "f1")
    )
    expected = (500, *(evaluator.evaluate(predictions) for evaluator in evaluators))
    assert tuple(
        overall_scores(confusion_counts(predictions)).first()
    ) == pytest.approx(expected)
