"""Check vectorized token counting against regex-based token counting."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from termsieve.functions import token_arrays
from termsieve.functions.text import Tokenizer
from termsieve.models.features import CountedReviews, FeatureModel
from termsieve.operators.vocabulary import level_counts
from termsieve.plans.scratch import materialize_to_parquet
from tests.helpers import collect_multiset, corpus, physical_plan
from tests.warehouse import EDGE_CASE_REVIEWS


@pytest.fixture(scope="module")
def reviews(spark):
    characters = [*map(chr, range(0x250)), *"€₭Σ\u2003\u212a😀"]
    texts = [
        None,
        "",
        " the ",
        "€§",
        "x " * 300,
        *(f"x{char}y {char}{char}x" for char in characters),
    ]
    valid_df = corpus(
        spark, [*EDGE_CASE_REVIEWS, *zip([None, "a", ""] * len(texts), texts)]
    )
    # Add a synthetic row containing invalid UTF-8.
    invalid_df = valid_df.limit(1).withColumn(
        "review_text", F.unhex(F.lit("78E28220C279A7FF")).cast("string")
    )
    return materialize_to_parquet(
        valid_df.union(invalid_df).withColumn("fold", F.col("doc_id") % 2)
    )


@pytest.fixture(params=["tuned", "fast"])
def tokenizer(spark, request, monkeypatch):
    monkeypatch.setattr(token_arrays, "_SLICE_BYTES", 200)
    return (
        Tokenizer.tuned({"the", "y", ""})
        if request.param == "tuned"
        else Tokenizer.fast()
    )


def force_regex_tokenizer(tokenizer):
    return replace(tokenizer, pattern=f"(?:{tokenizer.pattern})")


@pytest.mark.parametrize("by", [[], ["fold", "category"]])
def test_vectorized_level_counts_match_regex_tokenizer(reviews, tokenizer, by):
    levels_df = level_counts(reviews, tokenizer, by)
    assert "regexp_extract_all" not in physical_plan(levels_df)
    assert collect_multiset(levels_df) == collect_multiset(
        level_counts(reviews, force_regex_tokenizer(tokenizer), by)
    )


def test_level_counts_for_null_and_empty_texts(spark, tokenizer):
    assert collect_multiset(
        level_counts(corpus(spark, [("a", None), ("a", "")]), tokenizer)
    ) == {("", 1, 2): 1}


@pytest.mark.parametrize(
    "terms", [(), ("x", "xay", "x<y", "xéy", "x₭y", "xky", "😀😀x", "x_y", "plot")]
)
def test_vectorized_term_counts_match_regex_tokenizer(reviews, tokenizer, terms):
    def count_terms(tokenizer):
        counted_reviews = CountedReviews.of(
            reviews, [FeatureModel(tokenizer, terms, (1.0,) * len(terms))]
        )
        return counted_reviews.rows.selectExpr(
            "doc_id", "string(counts.indices)", "string(counts.values)"
        )

    assert "regexp_extract_all" not in physical_plan(count_terms(tokenizer))
    assert collect_multiset(count_terms(tokenizer)) == collect_multiset(
        count_terms(force_regex_tokenizer(tokenizer))
    )
