"""Weights, predictions and comparisons for linear classifiers with fixed hyperparameters.

Unless otherwise noted, features and weights are fitted on the training split only.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.splits import TEST, VALIDATION
from termsieve.functions.text import Tokenizer
from termsieve.jobs.scoring import score_lines, train_and_save
from termsieve.models.comparison import compare_budgets, compare_classifiers
from termsieve.models.evidence import top_contributing_terms
from termsieve.models.mllib import fit_logistic
from termsieve.models.svm import SvmSetting, fit_svm, fit_text_svm
from termsieve.models.training_sets import (
    TrainingSet,
    dictionary_training_set,
    select_training_set,
)
from termsieve.operators.confidence import apply_margin_thresholds, margin_thresholds
from termsieve.operators.evaluation import (
    confusion_counts,
    fill_missing_cells,
    with_support,
)
from termsieve.plans.concurrency import run_concurrently
from termsieve.plans.scratch import new_scratch_path, materialize_to_parquet
from termsieve.queries import inputs
from termsieve.sources.tables import (
    read_table,
    create_small_dataframe,
    repartition_if_needed,
)

_REVIEW = ("doc_id", "split", "category")


def _prepare_training_data(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame, TrainingSet]:
    """Return the training reviews, the held-out reviews and a 2,000-feature training set."""
    train, held_out = inputs.train_and_held_out(spark, sf_dir)
    return (
        train,
        held_out,
        select_training_set(train, inputs.tuned_tokenizer(spark, sf_dir)),
    )


def svm_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-category weights and intercept of the one-vs-rest linear SVM."""
    train, _, training_set = _prepare_training_data(spark, sf_dir)
    return fit_svm(train, training_set).weight_table(spark)


def svm_convergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's running minimum objective for iterations 0 to 100, forward-filled once training stops."""
    train, _, training_set = _prepare_training_data(spark, sf_dir)
    params = SvmSetting()
    svm = fit_svm(train, training_set, params)
    rows = (
        (
            category,
            iteration,
            training_set.category_sizes[category],
            history[min(iteration, len(history) - 1)],
        )
        for category, history in zip(svm.categories, svm.history)
        for iteration in range(params.max_iter + 1)
    )
    return create_small_dataframe(
        spark,
        rows,
        "category string, iteration int, n_positive bigint, objective double",
    )


def binary_svm_margins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the held-out margins of a binary SVM with the largest category as its positive class."""
    train, held_out, training_set = _prepare_training_data(spark, sf_dir)
    binary_svm = fit_svm(train, replace(training_set, n_targets=1))
    return binary_svm.predict(held_out).select(
        "doc_id",
        "split",
        F.col("category").isin(*binary_svm.categories).cast("int").alias("label"),
        "margin",
        (F.col("margin") > 0).cast("int").alias("prediction"),
    )


def svm_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SVM's predicted category and margin for each held-out review."""
    train, held_out, training_set = _prepare_training_data(spark, sf_dir)
    return (
        fit_svm(train, training_set)
        .predict(held_out)
        .select(*_REVIEW, "prediction", "margin")
    )


def confident_labelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply margin thresholds calibrated for 90% validation precision to the SVM's held-out predictions."""
    predictions = materialize_to_parquet(svm_predictions(spark, sf_dir))
    return apply_margin_thresholds(
        predictions, margin_thresholds(predictions.filter(F.col("split") == VALIDATION))
    )


def svm_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the SVM's confusion matrix on the test split, including zero-count cells."""
    train, held_out, training_set = _prepare_training_data(spark, sf_dir)
    svm = fit_svm(train, training_set)
    cells = confusion_counts(svm.predict(held_out.filter(F.col("split") == TEST)))
    matrix = with_support(fill_missing_cells(cells, svm.categories))
    return matrix.select(
        "category", "prediction", F.col("n_pairs").alias("n_docs"), "support"
    )


def svm_decisive_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 75 terms that contribute most to each category's SVM margin on its held-out reviews."""
    train, held_out, training_set = _prepare_training_data(spark, sf_dir)
    return top_contributing_terms(fit_svm(train, training_set), held_out)


def logistic_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-category weights and intercept of a multinomial logistic regression."""
    train, _, training_set = _prepare_training_data(spark, sf_dir)
    return fit_logistic(train, training_set).weight_table(spark)


def logistic_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most probable category and its probability for each held-out review."""
    train, held_out, training_set = _prepare_training_data(spark, sf_dir)
    return (
        fit_logistic(train, training_set)
        .predict(held_out)
        .select(*_REVIEW, "prediction", "probability")
    )


def dictionary_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the held-out predictions of an SVM that uses the term-ranking dictionary as its features."""
    train, held_out = inputs.train_and_held_out(spark, sf_dir)
    svm = fit_svm(
        train, dictionary_training_set(train, inputs.rank_tokenizer(spark, sf_dir))
    )
    n_features = F.lit(len(svm.features.terms)).alias("n_features")
    return svm.predict(held_out).select(*_REVIEW, "prediction", n_features)


def language_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the SVM to classify the long documents by language and return its held-out predictions."""
    train, held_out = inputs.BY_DOC_ID.divide(
        inputs.documents_by_language(spark, sf_dir).dropna()
    )
    svm = fit_text_svm(train, inputs.tuned_tokenizer(spark, sf_dir))
    return (
        svm.predict(held_out)
        .select(*_REVIEW, "prediction")
        .withColumnRenamed("category", "lang")
    )


def saved_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model on all stored reviews, then score the raw export with the saved model."""
    scratch_dir = new_scratch_path(spark, "scoring")
    train_and_save(
        inputs.reviews(spark, sf_dir),
        inputs.tuned_tokenizer(spark, sf_dir),
        f"{scratch_dir}/model",
    )
    return score_lines(
        repartition_if_needed(read_table(spark, sf_dir, "review_lines")),
        f"{scratch_dir}/model",
        f"{scratch_dir}/output",
    )


def feature_budget_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare per-category performance on the test split with 2,000 and 500 features."""
    train, held_out = inputs.train_and_held_out(spark, sf_dir)
    return compare_budgets(
        train,
        held_out.filter(F.col("split") == TEST),
        inputs.tuned_tokenizer(spark, sf_dir),
    )


def classifier_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare held-out metrics for the SVM (with each tokenizer) and logistic regression against a baseline."""
    train, held_out, training_set = _prepare_training_data(spark, sf_dir)
    fit_tasks = {
        "svm": partial(fit_svm, train, training_set),
        "svm_fast": partial(fit_text_svm, train, Tokenizer.fast()),
        "logistic": partial(fit_logistic, train, training_set),
    }
    classifiers = dict(zip(fit_tasks, run_concurrently(spark, fit_tasks.values())))
    return compare_classifiers(
        held_out, classifiers, baseline=next(iter(training_set.categories), None)
    )
