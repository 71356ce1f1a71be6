"""A trained linear text classifier that predicts a category from raw text."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.models.features import CountedReviews, FeatureModel
from termsieve.models.kernels import predict_group_batch
from termsieve.sources.files import FileSystemClient
from termsieve.sources.tables import create_small_dataframe

# Parentheses are token delimiters, so this name cannot collide with a real term.
INTERCEPT = "(intercept)"

# Caps the broadcast size, since all classifiers scored in one pass are broadcast together.
MAX_MODEL_GROUP_WEIGHTS = 40_000_000

_PREDICTIONS_SCHEMA = "array<struct<prediction string, margin double, probability double, n_terms bigint>>"


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """Predicts the category with the largest margin; ties go to the earlier category.

    ``weights`` has one row per category, with the intercept in the last column. A classifier
    trained on an empty dataset has no categories and predicts null.
    """

    features: FeatureModel
    categories: tuple[str, ...]
    weights: np.ndarray

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Classify a batch or stream of texts without a shuffle.

        Adds ``prediction``, its ``margin``, its softmax ``probability`` (only meaningful for
        logistic regression) and ``n_terms``, the number of non-zero features in the review.
        """
        predictions_df = predict_with_model_groups(
            CountedReviews.of(reviews, [self.features]), [[self]]
        )
        return predictions_df.select(*reviews.columns, F.inline("answers"))

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(category, term, weight)`` rows, including each category's intercept as a term."""
        categories_df = create_small_dataframe(
            spark,
            zip(self.categories, self.weights),
            "category string, weights array<double>",
        )
        terms_df = create_small_dataframe(
            spark,
            enumerate((*self.features.terms, INTERCEPT)),
            "place int, term string",
        )
        weights_df = categories_df.select(
            "category", F.posexplode("weights").alias("place", "weight")
        )
        return weights_df.join(F.broadcast(terms_df), "place").select(
            "category", "term", "weight"
        )

    @staticmethod
    def from_dict(data: dict) -> "LinearClassifier":
        features = FeatureModel.from_dict(data)
        return LinearClassifier(
            features, tuple(data["categories"]), np.array(data["weights"])
        )

    def to_dict(self) -> dict:
        return {
            **self.features.to_dict(),
            "categories": self.categories,
            "weights": self.weights.tolist(),
        }

    def save(self, spark: SparkSession, model_dir: str, **notes: Any) -> None:
        """Save the model with ``notes`` as metadata, atomically replacing any existing model in the directory."""
        FileSystemClient(spark).write_text(
            f"{model_dir}/classifier.json",
            json.dumps({**self.to_dict(), "notes": notes}),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearClassifier":
        return cls.load_with_notes(spark, model_dir)[0]

    @classmethod
    def load_with_notes(
        cls, spark: SparkSession, model_dir: str
    ) -> tuple["LinearClassifier", dict[str, Any]]:
        data = json.loads(
            FileSystemClient(spark).read_text(f"{model_dir}/classifier.json")
        )
        return cls.from_dict(data), data.get("notes", {})


def predict_with_model_groups(
    counted_reviews: CountedReviews,
    model_groups: Sequence[Sequence[LinearClassifier]],
    group_index: Column | None = None,
) -> DataFrame:
    """Add ``answers``, an array with one prediction per classifier in the row's model group.

    All groups must be the same size. ``group_index`` selects each row's group (e.g. by fold) and
    defaults to the first. Groups too large to broadcast together are scored in separate passes.
    """
    classifiers = {classifier for group in model_groups for classifier in group}
    if (
        sum(classifier.weights.size for classifier in classifiers)
        > MAX_MODEL_GROUP_WEIGHTS
    ):
        if len(model_groups) == 1:
            raise ValueError(
                f"one pass can apply {MAX_MODEL_GROUP_WEIGHTS:,} weights at most; ask fewer classifiers at once"
            )
        subsets = (
            CountedReviews(
                counted_reviews.rows.filter(group_index == i), counted_reviews.terms
            )
            for i in range(len(model_groups))
        )
        return reduce(
            DataFrame.union,
            (
                predict_with_model_groups(subset, [group])
                for subset, group in zip(subsets, model_groups)
            ),
        )

    weightings = {
        features: counted_reviews.weighting(features)
        for features in {model.features for model in classifiers}
    }
    models = [
        [
            (weightings[model.features], model.categories, model.weights)
            for model in group
        ]
        for group in model_groups
    ]
    broadcast_models = counted_reviews.rows.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf(_PREDICTIONS_SCHEMA)
    def classify(counts: pa.Array, group_indices: pa.Array) -> pa.Array:
        return predict_group_batch(broadcast_models.value, counts, group_indices)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in filters inferred on its result.
    predictions = classify.asNondeterministic()(
        "counts", F.lit(0) if group_index is None else group_index
    )
    return counted_reviews.rows.withColumn("answers", predictions).drop("counts")


def predict_all(
    reviews: DataFrame, classifiers: Sequence[LinearClassifier]
) -> DataFrame:
    """Add ``answers`` with predictions from classifiers that share a tokenizer, tokenizing each text once."""
    return predict_with_model_groups(
        CountedReviews.of(reviews, [model.features for model in classifiers]),
        [classifiers],
    )


def explode_predictions(predictions_df: DataFrame) -> DataFrame:
    """Explode ``answers`` into one row per classifier; ``model_no`` is its index in the model group."""
    exploded_df = predictions_df.select(
        "*", F.posexplode("answers").alias("model_no", "answer")
    )
    return exploded_df.select("*", "answer.*").drop("answers", "answer")
