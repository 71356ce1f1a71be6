from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.models import blocks, classifier
from termsieve.models.features import CountedReviews
from termsieve.models.mllib import fit_logistic
from termsieve.models.svm import SvmSetting, fit_svm
from termsieve.models.training_sets import select_training_set, select_training_sets
from tests import brute_force
from tests.helpers import corpus, read_table_rows
from tests.warehouse import EDGE_CASE_REVIEWS, generate_reviews

TOKENIZER = Tokenizer.tuned({"the", "is"})
FAST_SVM_SETTING = SvmSetting(max_iter=4)

# Every review contains "always", which makes it a constant feature.
REVIEWS = [
    (category, f"{text} always")
    for category, text in [
        *generate_reviews(300),
        *EDGE_CASE_REVIEWS,
        *[("Books", "the same plot")] * 150,
    ]
    if None not in (category, text)
]
CATEGORIES = np.array([category for category, _ in REVIEWS])


@pytest.fixture(scope="module")
def train(spark):
    return corpus(spark, REVIEWS)


@pytest.fixture(scope="module")
def training_set(train):
    return select_training_set(train, TOKENIZER)


@pytest.fixture(scope="module")
def vectors(train, training_set):
    rows = training_set.features.vectorize(train).orderBy("doc_id").collect()
    return np.array([row.features.toArray() for row in rows])


def test_sharded_pass_limits_weights_sent_and_collects_one_sum_per_training_set(
    train, training_set, monkeypatch
):
    counted_reviews = CountedReviews.of(train.coalesce(1), [training_set.features])
    n_weights = len(training_set.features.terms) + 1
    trials = [
        [
            (label, 1.0, np.array([0.5, 0.5]), np.full(n_weights, 0.25))
            for label in range(3)
        ]
    ] * 2
    with blocks.cached_blocks(counted_reviews, [training_set]) as baseline_blocks:
        expected = baseline_blocks.hinge_sums(trials[:1])[0]

    monkeypatch.setattr(blocks, "MAX_ENTRIES", training_set.n_entries / 64)
    monkeypatch.setattr(blocks, "MAX_WEIGHTS", 4 * n_weights)
    with blocks.cached_blocks(counted_reviews, [training_set] * 2) as sharded_blocks:
        assert (
            sharded_blocks.rows.select(F.spark_partition_id()).distinct().count() == 64
        )
        collected_tables = []
        to_arrow = type(train).toArrow
        monkeypatch.setattr(
            type(train),
            "toArrow",
            lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
        )
        sums = sharded_blocks.hinge_sums(trials)
    assert [sorted(table["set_no"].to_pylist()) for table in collected_tables] == [
        [0, 1],
        [1],
    ]
    assert np.array_equal(sums[0], expected) and np.array_equal(sums[1], expected)


@pytest.mark.parametrize(
    "millions, n_shards",
    [([5, 10, 15, 20, 25], 12), ([19] * 5, 12), ([141], 24), ([0.01], 1)],
)
def test_shard_count_is_multiple_of_core_count_for_large_corpus(millions, n_shards):
    spark_stub = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert (
        blocks.choose_num_shards(
            spark_stub, [SimpleNamespace(n_entries=size * 10**6) for size in millions]
        )
        == n_shards
    )


def test_duplicate_trials_are_evaluated_once(train, training_set, monkeypatch):
    weights = np.full(len(training_set.features.terms) + 1, 0.25)
    trials = [
        (label, width, np.array([0.5, 0.5]), weights)
        for label, width in [(0, 1.0), (1, 1.0), (0, 9.0)]
    ]
    trial_indices = [0, 1, 0, 2, 1]
    original_one_pass = blocks.TrainingBlocks._one_pass
    evaluated_trials = []
    with blocks.cached_blocks(
        CountedReviews.of(train, [training_set.features]), [training_set]
    ) as training_blocks:
        expected = training_blocks.hinge_sums([trials])[0][trial_indices]
        monkeypatch.setattr(
            blocks.TrainingBlocks,
            "_one_pass",
            lambda *args: evaluated_trials.extend(args[2][0])
            or original_one_pass(*args),
        )
        assert np.array_equal(
            training_blocks.hinge_sums([[trials[index] for index in trial_indices]])[0],
            expected,
        )
    assert len(evaluated_trials) == len(trials)


def test_multiple_training_sets_store_reviews_once(train):
    train = train.withColumn("fold", F.col("doc_id") % 5)
    all_training_sets = list(
        select_training_sets(train, TOKENIZER, [2000, 10], range(5)).values()
    )
    counted_reviews = CountedReviews.of(
        train, [train_set.features for train_set in all_training_sets]
    )

    def count_stored_bytes(training_sets):
        with blocks.cached_blocks(counted_reviews, training_sets) as training_blocks:
            return (
                training_blocks.rows.select("block")
                .distinct()
                .agg(F.sum(F.length("block")))
                .first()[0]
            )

    assert count_stored_bytes(all_training_sets) <= count_stored_bytes(
        all_training_sets[:1]
    )


def test_svm_converges_when_a_third_of_reviews_duplicate_one_long_text(
    spark, typical_dir
):
    rows = [
        (row["category"], row["review_text"])
        for row in read_table_rows(typical_dir, "reviews")
    ]
    labelled_reviews = [row for row in rows if None not in row]
    longest_review = max(labelled_reviews, key=lambda row: len(row[1]))
    train = corpus(
        spark, labelled_reviews + [longest_review] * (len(labelled_reviews) // 2)
    ).repartition(8)
    training_set = select_training_set(train, TOKENIZER)
    model = fit_svm(train, training_set)
    assert max(map(len, model.history)) < 50
    assert np.array_equal(
        fit_svm(train.repartition(7), training_set).weights, model.weights
    )


def test_term_with_near_zero_idf_retains_numerical_precision(train, training_set):
    # 1e-6 is the IDF of a term that is missing from only one in a million reviews.
    idf = [
        1e-6 if term == "poor" else idf
        for term, idf in zip(training_set.features.terms, training_set.features.idf)
    ]
    features = replace(training_set.features, idf=tuple(idf))
    model = fit_svm(train, replace(training_set, features=features), FAST_SVM_SETTING)
    vectors = np.array(
        [
            row.features.toArray()
            for row in features.vectorize(train).orderBy("doc_id").collect()
        ]
    )
    objective = brute_force.svm_objective(
        vectors, CATEGORIES == model.categories[0], model.weights[0]
    )
    assert model.history[0][-1] == pytest.approx(objective, abs=1e-6)
    assert model.weights[0, features.terms.index("poor")] != 0


def test_logistic_regression_reaches_a_stationary_point(train, training_set, vectors):
    model = fit_logistic(train, training_set)
    one_hot_labels = CATEGORIES[:, None] == np.array(model.categories)
    assert (
        np.abs(
            brute_force.logistic_gradient(vectors, one_hot_labels, model.weights)
        ).max()
        < 1e-4
    )
    rows = model.predict(train).orderBy("doc_id").collect()
    assert [row.probability for row in rows] == pytest.approx(
        brute_force.softmax(vectors, model.weights).max(axis=1)
    )


@pytest.mark.parametrize("fit", [fit_svm, fit_logistic])
@pytest.mark.parametrize(
    "reviews",
    [
        [("a", "alone")],
        [("a", "xx yy")] * 6 + [("a", "zz")] * 5,
        [("b", "no"), ("a", "common"), ("a", "term")],
    ],
    ids=["one review", "one category", "no features"],
)
def test_training_on_degenerate_corpus_predicts_majority_class(spark, fit, reviews):
    train = corpus(spark, reviews)
    model = fit(train, select_training_set(train, TOKENIZER))
    assert np.isfinite(model.weights).all()
    assert [row.prediction for row in model.predict(train).collect()] == ["a"] * len(
        reviews
    )


@pytest.mark.parametrize("fit", [fit_svm, fit_logistic])
def test_training_on_empty_corpus_warns_and_predicts_null(spark, fit, caplog):
    model = fit(corpus(spark, []), select_training_set(corpus(spark, []), TOKENIZER))
    assert "no labelled reviews" in caplog.text
    assert model.weight_table(spark).count() == 0
    assert [
        row.prediction
        for row in model.predict(corpus(spark, [("a", "text")])).collect()
    ] == [None]
