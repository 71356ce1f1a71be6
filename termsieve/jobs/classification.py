"""Feature selection, SVM training and reporting jobs for a JSON Lines export."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.splits import TEST, TRAIN, VALIDATION, SplitRule
from termsieve.functions.text import Tokenizer
from termsieve.jobs.exports import read_labelled_reviews
from termsieve.models.classifier import LinearClassifier
from termsieve.models.svm import SvmSetting, fit_svm
from termsieve.models.training_sets import TrainingSet, select_training_set
from termsieve.models.tuning import GRID, SETTING_SCHEMA, Score, held_out_scores, tune
from termsieve.operators.selection import BUDGET, BUDGETS, fit_features, select_features
from termsieve.operators.vocabulary import VocabularyLimits
from termsieve.plans.concurrency import run_concurrently
from termsieve.plans.scratch import materialize, materialize_to_parquet
from termsieve.sources.files import FileSystemClient
from termsieve.sources.stopwords import read_stopwords
from termsieve.sources.tables import create_small_dataframe

# Exports have no primary key. Splitting by text also keeps duplicate reviews in the same split.
TEXT_SPLIT_RULE = SplitRule(key="review_text")

# Templates for the two text reports.
_FAST_REPORT = """\
FAST SVM TEXT CLASSIFICATION REPORT

Validation F1: {validation_f1:.4f}
Test F1: {test_f1:.4f}

Best Parameters:
regParam = {reg_param}
maxIter = {max_iter}
"""
_TUNED_REPORT = """\
SVM TEXT CLASSIFICATION RESULTS

=== {budget} FEATURES ===
Validation F1: {validation_f1:.4f}
Test F1: {test_f1:.4f}

{other_budgets}=== BEST MODEL PARAMETERS ({budget} features) ===
regParam: {reg_param}
maxIter: {max_iter}
standardization: {standardization}
Cross-val F1: {cv_f1:.4f}
"""
_BUDGET_REPORT_SECTION = """\
=== {budget} FEATURES ===
Test F1: {test_f1:.4f}

"""

_SUMMARY_SCHEMA = (
    "budget int, n_train bigint, n_validation bigint, n_test bigint, n_features int, "
    f"{SETTING_SCHEMA}, cv_f1 double, validation_f1 double, test_f1 double"
)


def write_selected_terms(
    spark: SparkSession,
    input_path: str,
    stopwords_path: str,
    output_path: str,
    budget: int = BUDGET,
    limits: VocabularyLimits = VocabularyLimits(),
    rule: SplitRule = TEXT_SPLIT_RULE,
) -> DataFrame:
    """Write the terms selected on the training split, one per line in vocabulary order."""
    tokenizer = Tokenizer.tuned(read_stopwords(spark, stopwords_path))
    train = read_labelled_reviews(spark, input_path).filter(rule.split() == TRAIN)
    selected = select_features(fit_features(train, tokenizer, limits).table, [budget])
    terms = materialize(
        selected.select(
            (F.col("selected_index") + 1).alias("line_no"), "feature_index", "term"
        )
    )
    FileSystemClient(spark).write_lines(
        output_path, terms.withColumnRenamed("term", "line")
    )
    return terms


def write_fast_svm_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    params: SvmSetting = SvmSetting(),
    budget: int = BUDGET,
    limits: VocabularyLimits = VocabularyLimits(),
    rule: SplitRule = TEXT_SPLIT_RULE,
    fit: Callable[[DataFrame, TrainingSet, SvmSetting], LinearClassifier] = fit_svm,
) -> DataFrame:
    """Train one SVM on the fast tokenizer's terms, and report its validation and test F1."""
    train, held_out = _materialize_splits(spark, input_path, rule)
    training_set = select_training_set(train, Tokenizer.fast(), budget, limits)
    (scores,) = held_out_scores(held_out, [fit(train, training_set, params)])
    summary = _summarize(scores, training_set, budget, params)
    FileSystemClient(spark).write_text(output_path, _FAST_REPORT.format(**summary))
    return create_small_dataframe(spark, [summary.values()], _SUMMARY_SCHEMA).drop(
        "budget", "standardization", "cv_f1"
    )


def write_tuned_svm_report(
    spark: SparkSession,
    input_path: str,
    stopwords_path: str,
    terms_path: str,
    report_path: str,
    param_grid: Sequence[SvmSetting] = GRID,
    budgets: Sequence[int] = BUDGETS,
    limits: VocabularyLimits = VocabularyLimits(),
    rule: SplitRule = TEXT_SPLIT_RULE,
    scores_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Cross-validate the parameter grid for each feature budget, then refit and evaluate the best models.

    The first budget is the primary one: its terms are written, and only its validation score is
    reported. With ``scores_path``, an interrupted job resumes its grid search. With ``model_path``,
    each best model is saved with its metrics in a subdirectory named after its budget.
    """
    load_tasks = partial(read_stopwords, spark, stopwords_path), partial(
        _materialize_splits, spark, input_path, rule
    )
    stopwords, (train, held_out) = run_concurrently(spark, load_tasks)
    best_models = tune(
        train,
        Tokenizer.tuned(stopwords),
        rule.n_folds,
        param_grid,
        budgets,
        limits,
        scores_path,
    )
    model_scores = held_out_scores(
        held_out, [model.classifier for model in best_models.values()]
    )

    summaries = []
    for (budget, model), scores in zip(best_models.items(), model_scores):
        summaries.append(
            _summarize(scores, model.training_set, budget, model.setting, model.cv_f1)
        )
        if model_path is not None:
            model.classifier.save(spark, f"{model_path}/{budget}", **summaries[-1])
    primary_summary, *other_summaries = summaries
    for summary in other_summaries:
        summary["validation_f1"] = None

    fs = FileSystemClient(spark)
    fs.write_text(
        terms_path,
        "".join(
            f"{term}\n" for term in best_models[budgets[0]].classifier.features.terms
        ),
    )
    other_sections = "".join(
        _BUDGET_REPORT_SECTION.format(**summary) for summary in other_summaries
    )
    fs.write_text(
        report_path,
        _TUNED_REPORT.format(other_budgets=other_sections, **primary_summary),
    )
    return create_small_dataframe(
        spark, [summary.values() for summary in summaries], _SUMMARY_SCHEMA
    )


def _materialize_splits(
    spark: SparkSession, input_path: str, rule: SplitRule
) -> tuple[DataFrame, DataFrame]:
    """Materialize the training and held-out reviews in one scan, partitioned by split to enable partition pruning."""
    reviews = read_labelled_reviews(spark, input_path).withColumns(
        {"fold": rule.fold(), "split": rule.split()}
    )
    reviews = materialize_to_parquet(reviews, partition_by=["split"])
    return reviews.filter(F.col("split") == TRAIN), reviews.filter(
        F.col("split") != TRAIN
    )


def _summarize(
    scores: Mapping[str, Score],
    training_set: TrainingSet,
    budget: int,
    params: SvmSetting,
    cv_f1: float | None = None,
) -> dict:
    """Return a classifier's metrics and parameters in the column order of the summary schema."""
    return {
        "budget": budget,
        "n_train": training_set.n_docs,
        "n_validation": scores[VALIDATION].n_docs,
        "n_test": scores[TEST].n_docs,
        "n_features": len(training_set.features.terms),
        **asdict(params),
        "cv_f1": cv_f1,
        "validation_f1": scores[VALIDATION].f1,
        "test_f1": scores[TEST].f1,
    }
