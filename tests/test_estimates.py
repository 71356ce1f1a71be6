"""Tests that estimates stay within their error bounds, measured against exact counts."""

from collections import Counter, defaultdict
from itertools import islice, product
from string import ascii_lowercase

import pytest

from termsieve.functions.text import Tokenizer
from termsieve.operators.estimates import estimate_frequent_terms
from termsieve.queries import estimates
from tests import brute_force
from tests.helpers import corpus, read_table_rows


@pytest.fixture(params=["odd_dir", "typical_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def docs_by_category(data_dir, profile):
    stopwords = {
        row["line"].strip().lower()
        for row in read_table_rows(data_dir, "stopword_lines")
    }
    docs = defaultdict(list)
    for row in read_table_rows(data_dir, "reviews"):
        category = row["category"]
        text = row["review_text"]
        if (
            (category and text != "")
            if profile == "rank"
            else None not in (category, text)
        ):
            docs[category].append(brute_force.tokens(profile, text, stopwords))
    return docs


def assert_frequent_terms(rows, exact_counts, one_in):
    threshold = exact_counts.total() / one_in
    assert (
        {row.term for row in rows}
        >= {term for term, count in exact_counts.items() if count > threshold}
        != set()
    )
    for term, estimate, total in rows:
        assert total == exact_counts.total()
        assert (
            exact_counts[term] >= threshold / 2
            and abs(estimate - exact_counts[term]) <= threshold / 2
        )


@pytest.mark.parametrize("frequent_first", [True, False])
def test_frequent_terms_stay_within_error_bounds_when_sketch_overflows(
    spark, frequent_first
):
    terms = map("".join, islice(product(ascii_lowercase, repeat=4), 60_000))
    exact_counts = Counter(
        {term: 1 + 9000 // rank for rank, term in enumerate(terms, start=1)}
    )
    tokens = sorted(exact_counts.elements(), reverse=not frequent_first)
    reviews = corpus(spark, [("any", " ".join(tokens[start::8])) for start in range(8)])
    assert_frequent_terms(
        estimate_frequent_terms(reviews, Tokenizer.tuned(), one_in=290).collect(),
        exact_counts,
        290,
    )


def test_corpus_without_tokens_has_no_frequent_terms(spark):
    assert (
        estimate_frequent_terms(
            corpus(spark, [("any", "123")]), Tokenizer.tuned()
        ).collect()
        == []
    )
