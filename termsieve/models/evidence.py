"""Explain a classifier's predictions through per-term contributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.statistics import deterministic_sum
from termsieve.models.classifier import LinearClassifier
from termsieve.operators.ranking import TOP_TERMS
from termsieve.plans.joins import broadcast_if_small
from termsieve.plans.ordering import top_k_per_group


def top_contributing_terms(
    classifier: LinearClassifier, reviews: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Return each category's top ``k`` terms by margin contribution, summed over that category's reviews.

    Ranking by weight alone is misleading: the largest weights belong to rare terms, which affect few reviews.
    """
    term_stats_df = (
        classifier.features.unit_values(reviews)
        .groupBy("category", "term")
        .agg(
            F.count("*").alias("n_docs"),
            deterministic_sum(F.col("feature_value")).alias("total"),
        )
    )
    weights_df = broadcast_if_small(
        classifier.weight_table(reviews.sparkSession), classifier.weights.size
    )
    terms_df = term_stats_df.join(weights_df.filter("weight > 0"), ["category", "term"])
    terms_df = terms_df.withColumn("contribution", F.col("weight") * F.col("total"))
    top_terms_df = top_k_per_group(
        terms_df, ["category"], [F.desc("contribution"), "term"], k, "term_rank"
    )
    return top_terms_df.select(
        "category", "term_rank", "term", "weight", "n_docs", "contribution"
    )
