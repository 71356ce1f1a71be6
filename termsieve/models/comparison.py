"""Compare classifiers on the same held-out reviews in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.models.classifier import (
    LinearClassifier,
    predict_all,
    explode_predictions,
)
from termsieve.models.svm import SvmSetting, fit_svms
from termsieve.models.training_sets import select_training_sets
from termsieve.operators.evaluation import (
    class_scores,
    confusion_counts,
    overall_scores,
)
from termsieve.operators.selection import BUDGETS, NO_FOLD
from termsieve.plans.scratch import materialize


def compare_budgets(
    train: DataFrame,
    test: DataFrame,
    tokenizer: Tokenizer,
    budgets: Sequence[int] = BUDGETS,
    params: SvmSetting = SvmSetting(),
) -> DataFrame:
    """Return prediction counts, F1 and the number of zero vectors per feature budget and test category."""
    training_sets = select_training_sets(train, tokenizer, budgets)
    svms = fit_svms(
        train, [training_sets[budget, NO_FOLD] for budget in budgets], [params]
    )[params]
    predictions_df = explode_predictions(predict_all(test, svms)).withColumns(
        {
            "budget": F.lit(list(budgets))[F.col("model_no")],
            "is_zero": F.col("n_terms") == 0,
        }
    )
    confusion_df = materialize(confusion_counts(predictions_df, ["budget", "is_zero"]))
    keys = ["budget", "category"]
    zero_vectors_df = confusion_df.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_zero"), F.col("n_pairs")).otherwise(0)).alias(
            "n_zero_vectors"
        )
    )
    scores_df = class_scores(confusion_df, ["budget"]).join(zero_vectors_df, keys)
    return scores_df.select(
        *keys, "support", "n_zero_vectors", "n_predicted", "n_correct", "f1"
    )


def compare_classifiers(
    held_out: DataFrame,
    classifiers: Mapping[str, LinearClassifier],
    baseline: str | None,
) -> DataFrame:
    """Return accuracy and weighted F1 per model and ``split``, alongside those of always predicting ``baseline``."""
    names_by_tokenizer = {}
    for name, classifier in classifiers.items():
        names_by_tokenizer.setdefault(classifier.features.tokenizer, []).append(name)

    # Represent the baseline as a model with a null name.
    stack_args = [F.lit(None).cast("string"), F.lit(baseline)]
    for group_index, names in enumerate(names_by_tokenizer.values()):
        held_out = predict_all(held_out, [classifiers[name] for name in names])
        held_out = held_out.withColumnRenamed("answers", f"answers_{group_index}")
        for model_index, name in enumerate(names):
            stack_args += [
                F.lit(name),
                F.col(f"answers_{group_index}")[model_index]["prediction"],
            ]
    stacked = F.stack(F.lit(len(classifiers) + 1), *stack_args).alias(
        "model", "prediction"
    )

    keys = ["model", "split"]
    scores_df = overall_scores(
        confusion_counts(held_out.select("split", "category", stacked), keys), keys
    )
    baseline_metrics = {
        name: F.max(F.when(F.col("model").isNull(), F.col(metric))).over(
            Window.partitionBy("split")
        )
        for name, metric in {
            "baseline_accuracy": "accuracy",
            "baseline_f1": "weighted_f1",
        }.items()
    }
    return (
        scores_df.withColumns(baseline_metrics)
        .dropna(subset="model")
        .withColumnRenamed("n_pairs", "n_docs")
    )
