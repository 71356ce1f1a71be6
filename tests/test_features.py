"""Tests for the DataFrame-based vocabulary, IDF and feature selection that mirror MLlib's estimators."""

import pytest
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.models.features import FeatureModel
from termsieve.models.training_sets import (
    dictionary_training_set,
    select_training_set,
    select_training_sets,
)
from termsieve.operators import corpus as corpus_operators
from termsieve.operators.ranking import TermRanking
from termsieve.operators.selection import NO_FOLD, fit_features, select_features
from termsieve.operators.vocabulary import VocabularyLimits
from termsieve.queries.features import fast_feature_model
from termsieve.plans import joins
from tests import brute_force
from tests.helpers import assert_same_rows, corpus
from tests.warehouse import generate_reviews

TOKENIZER = Tokenizer.tuned({"the", "is"})
ALL_TERMS_LIMITS = VocabularyLimits(min_docs=1)
TINY_REVIEWS = [
    ("0", "x x y z"),
    ("0", "x z"),
    ("0", "x z"),
    ("1", "y z"),
    ("1", "y y z"),
    ("1", "x z z"),
]


def test_term_in_every_review_has_zero_degrees_of_freedom(spark):
    table = fit_features(corpus(spark, TINY_REVIEWS), TOKENIZER, ALL_TERMS_LIMITS).table
    actual = table.select(
        "feature_index",
        "term",
        "statistic",
        "dof",
        F.round("p_value", 6),
        "selection_rank",
    )
    expected = [
        (0, "z", 0.0, 0, 1.0, 3),
        (1, "x", 10 / 3, 2, 0.188876, 1),
        (2, "y", 4 / 3, 2, 0.513417, 2),
    ]
    assert_same_rows(actual, expected)


def test_chi_square_is_accurate_for_term_missing_from_one_in_a_million_reviews(spark):
    reviews = spark.range(1_000_003).selectExpr(
        "string(id % 7) AS category", "if(id = 0, '', 'x') AS review_text"
    )
    chi2_result = fit_features(reviews, TOKENIZER).table.first()
    # Every review in the other six categories contains the term, so pooling them leaves the statistic unchanged.
    expected = brute_force.chi2(142_857, 1_000_003 - 142_858, 1, 0)
    assert (chi2_result.statistic, chi2_result.dof) == (
        pytest.approx(float(expected), rel=1e-9),
        6,
    )


def test_vectors_are_l2_normalized_or_empty(spark):
    features = FeatureModel.fit(
        corpus(spark, TINY_REVIEWS), TOKENIZER, ALL_TERMS_LIMITS
    )
    values = features.unit_values(
        corpus(spark, [TINY_REVIEWS[0], TINY_REVIEWS[4], ("1", "z unknown"), ("1", "")])
    )
    expected = [(0, "x", 0.768879), (0, "y", 0.639394), (1, "y", 1.0)]
    assert_same_rows(
        values.select("doc_id", "term", F.round("feature_value", 6)), expected
    )


def test_batched_fits_match_separate_fits(spark):
    reviews = corpus(spark, [*generate_reviews(200), ("Rare", "plot")]).withColumn(
        "fold", F.col("doc_id") % 3
    )
    limits = VocabularyLimits(size=40, min_docs=2)
    batched_sets = select_training_sets(
        reviews, TOKENIZER, [30, 10], [0, 2, NO_FOLD], limits
    )
    for budget, fold in [(30, 0), (10, 2), (30, NO_FOLD)]:
        expected = select_training_set(
            reviews.filter(F.col("fold") != fold), TOKENIZER, budget, limits
        )
        assert batched_sets[budget, fold].features == expected.features
        assert batched_sets[budget, fold].category_sizes == expected.category_sizes


def test_dictionary_features_compute_idf_from_all_training_reviews(spark):
    reviews = corpus(spark, [*generate_reviews(60), ("", "plot orphan"), ("Books", "")])
    tokenizer = Tokenizer.rank()
    features = dictionary_training_set(reviews, tokenizer, k=6).features
    assert set(features.terms) == {
        row.term for row in TermRanking.of(reviews, tokenizer).top_terms(6).collect()
    }
    all_features = FeatureModel.fit(reviews, tokenizer, ALL_TERMS_LIMITS)
    assert set(zip(features.terms, features.idf)) <= set(
        zip(all_features.terms, all_features.idf)
    )


def test_feature_model_save_load_round_trip(spark, tmp_path):
    features = FeatureModel.fit(corpus(spark, generate_reviews(50)), TOKENIZER)
    features.save(spark, str(tmp_path))
    assert FeatureModel.load(spark, str(tmp_path)) == features


def test_category_limit_is_enforced_only_for_training(spark, monkeypatch):
    monkeypatch.setattr(corpus_operators, "MAX_CATEGORIES", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert FeatureModel.select(
        corpus(spark, TINY_REVIEWS), TOKENIZER, limits=ALL_TERMS_LIMITS
    ).terms
    with pytest.raises(ValueError, match="too many categories"):
        select_training_set(corpus(spark, TINY_REVIEWS), TOKENIZER)
