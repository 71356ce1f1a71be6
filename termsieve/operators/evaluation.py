"""Classification metrics, optionally computed per group.

All metrics are derived from confusion matrix counts, which are additive across batches. The true
label is in ``category`` and the predicted label in ``prediction``. Categories unseen during
training always count as misclassified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.functions.statistics import deterministic_sum, safe_divide


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-zero confusion matrix cells as ``(*group_cols, category, prediction, n_pairs)``."""
    return predictions.groupBy(*group_cols, "category", "prediction").agg(
        F.count("*").alias("n_pairs")
    )


def suggestion_counts(
    suggestions: DataFrame, reviews: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts of ``suggested`` categories against the reviews' true categories.

    Suggestions are aggregated before the join, so a review with many suggestions does not become a hot key.
    """
    aggregated = (
        suggestions.filter(F.col("suggested").isNotNull())
        .groupBy(*group_cols, "doc_id", F.col("suggested").alias("prediction"))
        .count()
    )
    true_labels = reviews.filter(F.col("category").isNotNull()).select(
        "doc_id", "category"
    )
    cells = aggregated.join(true_labels, "doc_id").groupBy(
        *group_cols, "category", "prediction"
    )
    return cells.agg(F.sum("count").alias("n_pairs"))


def with_support(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``support`` (the total count for a cell's true category) and ``row_share`` (``n_pairs / support``)."""
    with_totals = cells.withColumn(
        "support", F.sum("n_pairs").over(Window.partitionBy(*group_cols, "category"))
    )
    return with_totals.withColumn(
        "row_share", safe_divide(F.col("n_pairs"), F.col("support"))
    )


def fill_missing_cells(cells: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Zero-fill the confusion matrix so each true category has a cell for every possible prediction in ``labels``."""
    counts_map = F.map_from_entries(F.collect_list(F.struct("prediction", "n_pairs")))
    rows = (
        cells.filter(F.col("prediction").isin(list(labels)))
        .groupBy("category")
        .agg(counts_map.alias("row"))
    )
    return rows.withColumn(
        "prediction", F.explode(F.lit(list(labels)).cast("array<string>"))
    ).select(
        "category",
        "prediction",
        F.zeroifnull(F.col("row")[F.col("prediction")]).alias("n_pairs"),
    )


def class_scores(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class that appears as a true or predicted label."""
    n_pairs = F.col("n_pairs")
    zero = F.lit(0).cast("bigint")
    true_positives = F.when(
        F.col("category") == F.col("prediction"), n_pairs
    ).otherwise(zero)
    actual_row = ("category", n_pairs, zero, true_positives)
    predicted_row = ("prediction", zero, n_pairs, zero)
    count_cols = ("support", "n_predicted", "n_correct")
    class_counts = (
        cells.select(
            *group_cols,
            F.stack(F.lit(2), *actual_row, *predicted_row).alias(
                "category", *count_cols
            )
        )
        .groupBy(*group_cols, "category")
        .agg(*(F.sum(col_name).alias(col_name) for col_name in count_cols))
    )
    support, n_predicted, n_correct = map(F.col, count_cols)
    return class_counts.withColumns(
        {
            "precision_score": safe_divide(n_correct, n_predicted),
            "recall_score": safe_divide(n_correct, support),
            "f1": safe_divide(2 * n_correct, support + n_predicted),
        }
    )


def overall_scores(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(*group_cols, n_pairs, accuracy, weighted_f1)``, with F1 weighted by class support."""
    n_pairs = F.sum("support")
    return (
        class_scores(cells, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_pairs.alias("n_pairs"),
            safe_divide(F.sum("n_correct"), n_pairs).alias("accuracy"),
            safe_divide(
                deterministic_sum(F.col("support") * F.col("f1")), n_pairs
            ).alias("weighted_f1"),
        )
    )
