"""Measure how well a vocabulary fitted on the training split covers held-out text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.splits import TRAIN
from termsieve.functions.text import ANY_TERM, Tokenizer
from termsieve.models.features import FeatureModel
from termsieve.operators.vocabulary import (
    VocabularyLimits,
    build_vocabulary,
    level_counts,
)
from termsieve.plans.scratch import materialize_to_parquet


def vocabulary_coverage(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    limits: VocabularyLimits = VocabularyLimits(),
) -> DataFrame:
    """Count in-vocabulary tokens, tokens unseen in training and reviews with a zero
    feature vector, per ``split`` and category.
    """
    keys = ["split", "category"]
    level_counts_df = materialize_to_parquet(level_counts(reviews, tokenizer, keys))
    train_counts_df = level_counts_df.filter(F.col("split") == TRAIN)
    features = FeatureModel.from_rows(
        tokenizer, build_vocabulary(train_counts_df, limits).collect()
    )
    unseen_counts_df = (
        level_counts_df.filter((F.col("split") != TRAIN) & (F.col("term") != ANY_TERM))
        .join(train_counts_df.select("term").distinct(), "term", "left_anti")
        .groupBy(*keys)
        .agg(F.sum(F.col("tf") * F.col("n_docs")).alias("n_unseen_tokens"))
    )
    coverage_df = (
        features.count_known_tokens(reviews)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known_tokens").alias("n_known_tokens"),
            F.count_if(F.col("n_known_tokens") == 0).alias("n_empty_vectors"),
        )
    )
    count_cols = [
        "n_docs",
        "n_tokens",
        "n_known_tokens",
        "n_unseen_tokens",
        "n_empty_vectors",
    ]
    return (
        coverage_df.join(unseen_counts_df, keys, "left")
        .fillna(0)
        .select(*keys, *count_cols)
    )
