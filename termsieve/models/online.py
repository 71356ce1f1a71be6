"""Incrementally train an SVM on new reviews without reprocessing earlier ones."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from termsieve.functions.text import Tokenizer
from termsieve.models.blocks import cached_blocks
from termsieve.models.classifier import LinearClassifier
from termsieve.models.features import CountedReviews
from termsieve.models.scaling import FeatureScaler
from termsieve.models.svm import SvmSetting, fit_svm
from termsieve.models.training_sets import TrainingSet, select_training_set

# Width of the interval over which the smoothed hinge slope rises, centered on the hinge point.
_SMOOTHING_WIDTH = 1.0
_BASELINE_SLOPES = np.array([0.5, 0.5])


@dataclass(frozen=True, eq=False)
class OnlineSvm:
    """A classifier with the running count and feature moments of its training reviews.

    Each batch applies one gradient step on the SVM objective, scaled by the batch's fraction
    of all reviews seen so far. The vocabulary and IDF weights stay fixed after the initial fit.
    """

    classifier: LinearClassifier
    n_docs: int
    moments: np.ndarray
    reg_param: float = 0.01
    learning_rate: float = 4.0

    @classmethod
    def fit(
        cls, reviews: DataFrame, tokenizer: Tokenizer, params: SvmSetting = SvmSetting()
    ) -> "OnlineSvm":
        """Fit the initial features and SVM on a labelled corpus."""
        training_set = select_training_set(reviews, tokenizer)
        svm = fit_svm(reviews, training_set, params)
        return cls(svm, training_set.n_docs, svm.moments, params.reg_param)

    def learn(self, batch: CountedReviews, training_set: TrainingSet) -> "OnlineSvm":
        """Return the model updated on the batch described by ``training_set``, adding any new categories."""
        previous = self.classifier
        n_features = len(previous.features.terms)
        categories = tuple(dict.fromkeys(previous.categories + training_set.categories))
        initial_weights = np.append(np.zeros(n_features), -1)
        weights = np.vstack(
            [
                previous.weights,
                *[initial_weights] * (len(categories) - len(previous.categories)),
            ]
        )

        # Labels index into the batch's categories; an absent category gets -1, which matches no row.
        labels = {
            category: label for label, category in enumerate(training_set.categories)
        }
        trials = [
            (labels.get(name, -1), _SMOOTHING_WIDTH, _BASELINE_SLOPES, row)
            for name, row in zip(categories, weights)
        ]
        with cached_blocks(batch, [training_set]) as blocks:
            moments = self.moments + blocks.moments()[0]
            sums = blocks.hinge_sums([trials])[0]

        n_docs = self.n_docs + training_set.n_docs
        scaler = FeatureScaler(n_docs, moments)
        step_size = self.learning_rate / n_docs
        weights[:, :-1] /= 1 + step_size * training_set.n_docs * self.reg_param
        for row, (negative_sums, positive_sums) in zip(
            weights, map(scaler.pulls, sums)
        ):
            row += scaler.raw_weights(step_size * (positive_sums - negative_sums))
        classifier = LinearClassifier(previous.features, categories, weights)
        return replace(self, classifier=classifier, n_docs=n_docs, moments=moments)

    @classmethod
    def from_dict(cls, data: dict) -> "OnlineSvm":
        classifier = LinearClassifier.from_dict(data["classifier"])
        return cls(
            **{**data, "classifier": classifier, "moments": np.array(data["moments"])}
        )

    def to_dict(self) -> dict:
        return {
            **vars(self),
            "classifier": self.classifier.to_dict(),
            "moments": self.moments.tolist(),
        }
