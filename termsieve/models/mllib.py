"""Train classifiers on the selected features with MLlib's built-in estimators."""

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame

from termsieve.models.blocks import choose_num_shards
from termsieve.models.classifier import LinearClassifier
from termsieve.models.svm import SvmSetting
from termsieve.models.training_sets import TrainingSet
from termsieve.plans.scratch import materialize

# The JVM processes this many non-zero entries in about the time it takes to launch a task.
_MIN_ENTRIES = 250_000


def build_labelled_vectors(train: DataFrame, training_set: TrainingSet) -> DataFrame:
    """Materialize the ``(label, features)`` rows that MLlib classifiers expect."""
    label_indexer = StringIndexerModel.from_labels(
        list(training_set.categories), "category", "label"
    )
    vectors_df = label_indexer.transform(training_set.features.vectorize(train)).select(
        "label", "features"
    )
    return materialize(
        vectors_df.repartition(
            choose_num_shards(train.sparkSession, [training_set], _MIN_ENTRIES)
        )
    )


def _build_classifier(
    training_set: TrainingSet, coefficients: np.ndarray, intercepts: np.ndarray
) -> LinearClassifier:
    weights = np.column_stack(
        [coefficients[:, : len(training_set.features.terms)], intercepts]
    )
    return LinearClassifier(training_set.features, training_set.categories, weights)


def _build_constant_classifier(training_set: TrainingSet) -> LinearClassifier:
    """Build an intercept-only model for fewer than two categories, where MLlib's weights would be non-finite."""
    n_categories = len(training_set.categories)
    return _build_classifier(
        training_set,
        np.zeros((n_categories, len(training_set.features.terms))),
        np.ones(n_categories),
    )


def fit_logistic(
    train: DataFrame,
    training_set: TrainingSet,
    reg_param: float = 0.01,
    max_iter: int = 100,
) -> LinearClassifier:
    """Fit multinomial logistic regression with an L2 penalty on standardized features."""
    training_set.check_trainable()
    if len(training_set.categories) < 2:
        return _build_constant_classifier(training_set)
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, maxIter=max_iter
    )
    model = estimator.fit(build_labelled_vectors(train, training_set))
    return _build_classifier(
        training_set, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )


def fit_stock_svm(
    train: DataFrame,
    training_set: TrainingSet,
    setting: SvmSetting = SvmSetting(),
    parallelism: int = 4,
) -> LinearClassifier:
    """Fit the same model as :func:`~termsieve.models.svm.fit_svm` with a separate ``LinearSVC`` per category."""
    training_set.check_trainable()
    if len(training_set.categories) < 2:
        return _build_constant_classifier(training_set)
    estimator = LinearSVC(
        regParam=setting.reg_param,
        standardization=setting.standardization,
        maxIter=setting.max_iter,
    )
    models = (
        OneVsRest(classifier=estimator, parallelism=parallelism)
        .fit(build_labelled_vectors(train, training_set))
        .models
    )
    coefficients = np.array([model.coefficients.toArray() for model in models])
    return _build_classifier(
        training_set, coefficients, np.array([model.intercept for model in models])
    )
