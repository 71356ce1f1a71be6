"""Chi-square selection of TF-IDF features, matching the results of MLlib's selector.

Unlike the presence test used for term ranking, this test compares all categories at once
and treats each distinct feature value, including zero, as a separate level.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.functions.statistics import chi2_p_value, deterministic_sum
from termsieve.functions.text import ANY_TERM, Tokenizer
from termsieve.operators.vocabulary import (
    VocabularyLimits,
    build_vocabulary,
    level_counts,
)
from termsieve.plans.concurrency import run_concurrently
from termsieve.plans.joins import broadcast_if_small
from termsieve.plans.scratch import materialize, materialize_to_parquet

BUDGET = 2000
BUDGETS = (BUDGET, 500)

# Sentinel ``left_out`` value for a fit on all folds.
NO_FOLD = -1


class FeatureFits(NamedTuple):
    """Vocabularies with chi-square test results, and category sizes, keyed by held-out fold (``left_out``).

    ``table`` has the vocabulary columns plus ``left_out``, ``statistic``, ``dof``,
    ``p_value`` and ``selection_rank``. A feature budget of k selects ranks 1 to k.
    ``category_sizes`` has ``left_out``, ``category`` and ``n_docs``.
    """

    table: DataFrame
    category_sizes: DataFrame


def fit_features(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    limits: VocabularyLimits = VocabularyLimits(),
    holdout_folds: Sequence[int] = (NO_FOLD,),
    exclude_later_folds: bool = False,
) -> FeatureFits:
    """Build a vocabulary and run chi-square tests for each fit. Holding out folds requires a ``fold`` column.

    With ``exclude_later_folds``, each fit uses only the folds before its held-out fold. Counts are
    additive, so all fits share one pass over the texts without leaking held-out data.
    """
    if list(holdout_folds) == [NO_FOLD]:
        reviews = reviews.withColumn("fold", F.lit(0))
    levels = materialize_to_parquet(
        level_counts(reviews, tokenizer, ["fold", "category"])
    )
    levels = levels.withColumn("left_out", F.explode(F.lit(list(holdout_folds))))
    levels = levels.filter(
        "fold < left_out" if exclude_later_folds else "fold <> left_out"
    )
    size_rows = levels.filter(F.col("term") == ANY_TERM)
    sizes = size_rows.groupBy("left_out", "category").agg(
        F.sum("n_docs").alias("n_docs")
    )

    if len(holdout_folds) > 1:
        vocabulary = build_vocabulary(levels, limits, ["left_out"])
    else:
        vocabulary = build_vocabulary(levels, limits).withColumn(
            "left_out", F.lit(holdout_folds[0])
        )
    jobs = partial(materialize, vocabulary), partial(_count_categories_per_fit, sizes)
    vocabulary, (sizes, n_categories) = run_concurrently(reviews.sparkSession, jobs)
    vocabulary = F.broadcast(vocabulary)
    n_categories_map = F.map_from_arrays(
        F.lit(list(holdout_folds)),
        F.lit([n_categories.get(fold, 0) for fold in holdout_folds]),
    )
    categories = sizes.withColumn("n_categories", n_categories_map[F.col("left_out")])
    categories = broadcast_if_small(
        categories.withColumnRenamed("n_docs", "category_docs"),
        sum(n_categories.values()),
    )
    cells = levels.join(vocabulary, ["left_out", "term"]).join(
        categories, ["left_out", "category"]
    )
    chi2_results = _compute_chi2_tests(cells).join(
        vocabulary, ["left_out", "feature_index"]
    )
    # MLlib computes p-values as 1 - cdf, which has a resolution of 2^-53. Break the resulting ties by index.
    window = Window.partitionBy("left_out").orderBy(
        F.rint(F.col("p_value") * 2.0**53), "feature_index"
    )
    return FeatureFits(
        chi2_results.withColumn("selection_rank", F.row_number().over(window)), sizes
    )


def _count_categories_per_fit(sizes: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Materialize the category sizes and return them with the number of categories in each fit."""
    sizes = materialize(sizes)
    return sizes, dict(sizes.groupBy("left_out").count().collect())


def _compute_chi2_tests(cells: DataFrame) -> DataFrame:
    """Run a chi-square test per feature without generating the empty contingency table cells.

    A level with r reviews adds sum(observed^2 / expected) - r to the statistic. The zero-level count is
    the category size minus the other levels' counts, or the full size for categories without the term.
    """
    feature_cols = [
        "left_out",
        "feature_index",
        "doc_freq",
        "corpus_docs",
        "n_categories",
    ]
    absent_docs = F.expr("if(level = 0, corpus_docs - sum(category_docs), 0)").cast(
        "double"
    )
    level_docs = F.sum("observed") + absent_docs
    weighted_squares = deterministic_sum(
        F.expr("pow(observed, 2) / category_docs * corpus_docs")
    ) + absent_docs * F.col("corpus_docs")
    # A term that occurs in every review has an IDF of 0, and therefore a single level.
    has_nonzero_idf = F.expr("doc_freq < corpus_docs")
    return (
        cells.repartition("left_out", "feature_index")
        .withColumn("level", F.expr("explode(array(tf, 0))"))
        .groupBy(*feature_cols, "level", "category", "category_docs")
        .agg(
            F.expr(
                "if(level = 0, category_docs - sum(n_docs), sum(n_docs)) AS observed"
            )
        )
        .groupBy(*feature_cols, "level")
        .agg(
            F.when(has_nonzero_idf, weighted_squares / level_docs - level_docs).alias(
                "deviation"
            )
        )
        .groupBy(*feature_cols)
        .agg(
            F.greatest(deterministic_sum(F.col("deviation")), F.lit(0.0)).alias(
                "statistic"
            ),
            F.when(has_nonzero_idf, F.expr("int((count(*) - 1) * (n_categories - 1))"))
            .otherwise(0)
            .alias("dof"),
        )
        .withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof")))
        .drop("doc_freq", "corpus_docs", "n_categories")
    )


def select_features(
    feature_table: DataFrame, budgets: Sequence[int] = BUDGETS
) -> DataFrame:
    """Return the features selected for each budget: ``(budget, selected_index, feature_index, term)``."""
    row_number = F.row_number().over(
        Window.partitionBy("budget").orderBy("feature_index")
    )
    return (
        feature_table.withColumn("budget", F.explode(F.lit(list(budgets))))
        .filter(F.col("selection_rank") <= F.col("budget"))
        .select(
            "budget", (row_number - 1).alias("selected_index"), "feature_index", "term"
        )
    )


def compute_selection_stability(
    train: DataFrame,
    tokenizer: Tokenizer,
    n_folds: int,
    budgets: Sequence[int] = BUDGETS,
    limits: VocabularyLimits = VocabularyLimits(),
) -> DataFrame:
    """Count how often each term is in the vocabulary, and how often it is selected, across cross-validation fits."""
    fits = fit_features(train, tokenizer, limits, range(n_folds)).table
    selection_counts = [
        F.count_if(F.col("selection_rank") <= budget)
        .cast("int")
        .alias(f"n_selected_{budget}")
        for budget in budgets
    ]
    return fits.groupBy("term").agg(
        F.count("*").cast("int").alias("n_in_vocabulary"), *selection_counts
    )


def compare_term_sets(top_terms: DataFrame, selected_features: DataFrame) -> DataFrame:
    """Label each term by whether it appears in the per-category ranking, the selected features, or both."""
    dictionary = top_terms.groupBy("term").agg(F.count("*").alias("n_lists"))
    found_in = (
        F.when(F.col("n_lists").isNull(), "selection")
        .when(F.col("feature_index").isNull(), "dictionary")
        .otherwise("both")
    )
    return dictionary.join(selected_features, "term", "full").select(
        "term",
        found_in.alias("found_in"),
        F.zeroifnull("n_lists").alias("n_lists"),
        "feature_index",
    )
