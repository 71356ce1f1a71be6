import random

import pytest
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.operators import ranking
from termsieve.operators.corpus import is_rankable
from termsieve.operators.dictionary import (
    measure_coverage,
    build_report_lines,
    summarize_corpus,
)
from termsieve.operators.ranking import TermRanking, presence_counts
from termsieve.plans import joins
from termsieve.plans.scratch import setting
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_multiset,
    corpus,
    capture_input_row_counts,
)
from tests.warehouse import EDGE_CASE_REVIEWS, generate_reviews

TOKENIZER = Tokenizer.rank({"the", "is"})
REVIEWS = [*generate_reviews(150), *EDGE_CASE_REVIEWS]


def test_signed_ranking_includes_underrepresented_terms(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_POSITIONS_PER_ROW", 7)
    rankable = [(label, text) for label, text in REVIEWS if label and text != ""]
    docs = [
        (label, set(brute_force.tokens("rank", text, TOKENIZER.stopwords)))
        for label, text in rankable
    ]
    expected = []
    for category in {label for label, _ in docs}:
        terms_by_direction = {"over": [], "under": []}
        for term in set().union(*(terms for _, terms in docs)):
            cells = [(term in terms, label == category) for label, terms in docs]
            a, b, c, d = (
                cells.count((has_term, in_category))
                for has_term in (True, False)
                for in_category in (True, False)
            )
            if a * d != b * c:
                terms_by_direction["over" if a * d > b * c else "under"].append(
                    (-brute_force.chi2(a, b, c, d), term, a)
                )
        for direction, entries in terms_by_direction.items():
            for rank, (negated_score, term, a) in enumerate(
                sorted(entries)[:20], start=1
            ):
                expected.append(
                    (category, direction, rank, term, a, float(-negated_score))
                )
    assert_same_rows(
        TermRanking.of(corpus(spark, REVIEWS), TOKENIZER).signed_top_terms(20), expected
    )


def test_high_cardinality_plans_match_broadcast_results(spark, monkeypatch):
    reviews_df = corpus(spark, REVIEWS).withColumn("year", F.col("doc_id") % 2)

    def collect_results():
        overall = TermRanking.of(reviews_df, TOKENIZER)
        yearly = TermRanking.of(reviews_df, TOKENIZER, ["year"])
        return (
            collect_multiset(overall.scores()),
            collect_multiset(yearly.top_terms()),
            collect_multiset(measure_coverage(reviews_df, TOKENIZER, 3)),
        )

    broadcast_results = collect_results()
    monkeypatch.setattr(ranking, "FEW_CATEGORIES", 0)
    monkeypatch.setattr(ranking, "HOT_KEYS", 40)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert collect_results() == broadcast_results


def test_high_cardinality_ranking_scans_pairs_at_most_four_times(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FEW_CATEGORIES", 0)
    monkeypatch.setattr(ranking, "HOT_KEYS", 100)
    text = " ".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    reviews = (
        [("big", text)] * 50
        + [(f"small {n}", text) for n in range(200)]
        + [("big", "rare"), ("tiny", "rare")]
    )
    # Disable auto-broadcast: Spark would broadcast these small totals, which it cannot do for a large table.
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), capture_input_row_counts(spark) as input_row_counts:
        term_ranking = TermRanking.of(corpus(spark, reviews), TOKENIZER)
        top_terms = term_ranking.top_terms().collect()
    assert len(top_terms) == term_ranking.pairs.count() == 201 * 64 + 2
    assert len(top_terms) < sum(input_row_counts) < 4.5 * len(top_terms)


def test_separately_stored_sizes_preserve_ranking_with_edge_cases_and_duplicates(
    spark, monkeypatch
):
    reviews_df = corpus(spark, REVIEWS).union(
        corpus(spark, EDGE_CASE_REVIEWS + [("Wordless", None), (None, None)])
    )
    expected = collect_multiset(
        TermRanking(
            presence_counts(reviews_df.filter(is_rankable()), TOKENIZER)
        ).top_terms()
    )
    monkeypatch.setattr(ranking, "FEW_CATEGORIES", 0)
    monkeypatch.setattr(ranking, "HOT_KEYS", 40)
    assert (
        collect_multiset(TermRanking.of(reviews_df, TOKENIZER).top_terms()) == expected
    )


def test_ranking_ignores_row_order_and_duplicate_tokens(spark):
    doubled = [
        (category, text and f"{text} {text}")
        for category, text in random.Random(0).sample(REVIEWS, len(REVIEWS))
    ]
    shuffled_ranking = TermRanking.of(corpus(spark, doubled).repartition(3), TOKENIZER)
    assert collect_multiset(shuffled_ranking.top_terms()) == collect_multiset(
        TermRanking.of(corpus(spark, REVIEWS), TOKENIZER).top_terms()
    )


def test_single_category_scores_zero_and_breaks_ties_by_code_point(spark):
    top_terms_df = TermRanking.of(
        corpus(spark, [("only", "🙂🙂 ｚｚ"), ("only", "zz ｚｚ")]), TOKENIZER
    ).top_terms()
    assert_same_rows(
        top_terms_df,
        [("only", 1, "zz", 0.0), ("only", 2, "ｚｚ", 0.0), ("only", 3, "🙂🙂", 0.0)],
    )


@pytest.mark.parametrize("reviews", [[], [(None, "no category"), ("Books", "")]])
def test_handles_corpus_without_rankable_reviews(spark, reviews):
    reviews_df = corpus(spark, reviews)
    assert_same_rows(
        build_report_lines(TermRanking.of(reviews_df, TOKENIZER)), [(1, "", 0)]
    )
    assert_same_rows(
        summarize_corpus(reviews_df, TOKENIZER), [(0, 0, 0, 2, 0, 0, 0, 0)]
    )
