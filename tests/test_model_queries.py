"""Tests for model training queries: row completeness, metric consistency and held-out performance."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from termsieve.models.classifier import INTERCEPT
from termsieve.queries import classifiers, features
from tests import brute_force
from tests.helpers import collect_multiset, read_table_rows

MIN_F1 = 0.45


def f1(rows, prediction_col="prediction"):
    return brute_force.weighted_f1(
        (row.category, row[prediction_col]) for row in rows if row.category is not None
    )


def expected_splits(reviews):
    labelled = (
        row for row in reviews if None not in (row["category"], row["review_text"])
    )
    return sorted(
        (row["doc_id"], brute_force.split(row["doc_id"]), row["category"])
        for row in labelled
    )


def assert_covers_held_out(rows, reviews):
    assert sorted(row[:3] for row in rows) == [
        review for review in reviews if review[1] != "train"
    ]


@pytest.fixture(scope="module")
def reviews(typical_dir):
    return expected_splits(read_table_rows(typical_dir, "reviews"))


@pytest.fixture(scope="module")
def train(reviews):
    return {doc_id: category for doc_id, split, category in reviews if split == "train"}


@pytest.fixture(scope="module")
def vectors(spark, typical_dir, train):
    features_pdf = features.normalized_features(spark, typical_dir).toPandas()
    return (
        features_pdf.pivot(index="doc_id", columns="term", values="feature_value")
        .reindex(list(train))
        .fillna(0)
    )


def weight_matrix(weights_df, terms):
    """Pivot the weights to one row per category, with the term weights followed by the intercept."""
    matrix = weights_df.toPandas().pivot(
        index="category", columns="term", values="weight"
    )
    assert set(matrix) == {*terms, INTERCEPT}
    return matrix[[*terms, INTERCEPT]]


def load_tokenized_reviews(data_dir, profile, split):
    """Load the labelled reviews in a split and add a ``tokens`` field to each."""
    stopwords = {
        row["line"].strip().lower()
        for row in read_table_rows(data_dir, "stopword_lines")
    }
    rows = (
        row
        for row in read_table_rows(data_dir, "reviews")
        if None not in (row["category"], row["review_text"])
    )
    split_rows = (row for row in rows if brute_force.split(row["doc_id"]) == split)
    return [
        row | {"tokens": brute_force.tokens(profile, row["review_text"], stopwords)}
        for row in split_rows
    ]


def write_transformed_copy(source_dir, target_dir, transform):
    """Write the reviews in reverse order with ``transform`` applied to each, and copy the stopword table."""
    shutil.copy(f"{source_dir}/stopword_lines.parquet", target_dir)
    rows = [transform(row) for row in reversed(read_table_rows(source_dir, "reviews"))]
    pq.write_table(pa.Table.from_pylist(rows), target_dir / "reviews.parquet")
    return str(target_dir)


def test_held_out_reviews_do_not_affect_weights(spark, odd_dir, tmp_path):
    def perturb_held_out(row):
        overrides = {"category": "Other", "review_text": "plot sound hose novelty"}
        return row if brute_force.split(row["doc_id"]) == "train" else row | overrides

    perturbed_dir = write_transformed_copy(odd_dir, tmp_path, perturb_held_out)
    assert collect_multiset(
        classifiers.svm_weights(spark, perturbed_dir)
    ) == collect_multiset(classifiers.svm_weights(spark, odd_dir))
