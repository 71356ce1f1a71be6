"""Queries that evaluate each channel's suggested categories against the stored review labels."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.evaluation import (
    class_scores,
    overall_scores,
    suggestion_counts,
    with_support,
)
from termsieve.queries import sql
from termsieve.sources.tables import read_table

_BY = ["channel"]


def _load_confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    suggestions = read_table(spark, sf_dir, "category_suggestions")
    return suggestion_counts(suggestions, read_table(spark, sf_dir, "reviews"), _BY)


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each channel's confusion matrix of true vs. suggested categories, with row-normalized counts."""
    return (
        with_support(_load_confusion_counts(spark, sf_dir), _BY)
        .drop("support")
        .withColumnRenamed("prediction", "suggested")
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT channel, category, suggested, count(*) AS n_pairs,
        count(*) / sum(count(*)) OVER (PARTITION BY channel, category) AS row_share
    FROM ({sql.SUGGESTION_PAIRS}) GROUP BY channel, category, suggested
"""


def class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each channel."""
    return class_scores(_load_confusion_counts(spark, sf_dir), _BY)


CLASS_METRICS_SQL = f"""
    SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS precision_score,
        if(support = 0, 0, n_correct / support) AS recall_score, 2 * n_correct / (support + n_predicted) AS f1
    FROM ({sql.class_counts(sql.SUGGESTION_PAIRS, "channel")})
"""


def weighted_f1_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted F1 for each channel."""
    return overall_scores(_load_confusion_counts(spark, sf_dir), _BY)


WEIGHTED_F1_ACCURACY_SQL = sql.overall_scores(sql.SUGGESTION_PAIRS, "channel")
