"""Low-cost approximate queries for profiling a corpus before a full run."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.functions.splits import in_sample
from termsieve.operators.corpus import is_rankable
from termsieve.operators.estimates import (
    estimate_distinct_terms,
    estimate_frequent_terms,
    estimate_length_quantiles,
)
from termsieve.operators.ranking import TermRanking, compare_with_sample
from termsieve.queries import inputs, sql
from termsieve.queries.ranking import TOP_TERMS_PER_CATEGORY_SQL

_SAMPLE_SHARE = 0.1


def approx_distinct_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in the ranking input, per category and overall."""
    reviews = inputs.reviews(spark, sf_dir).filter(is_rankable())
    return estimate_distinct_terms(reviews, inputs.rank_tokenizer(spark, sf_dir))


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which terms account for more than 1 in 5,000 tokens, as vocabulary or stop word candidates."""
    reviews = inputs.labelled_reviews(spark, sf_dir)
    return estimate_frequent_terms(reviews, inputs.tuned_tokenizer(spark, sf_dir))


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, upper percentiles and maximum of review length in tokens, per category."""
    reviews = inputs.labelled_reviews(spark, sf_dir)
    return estimate_length_quantiles(reviews, inputs.tuned_tokenizer(spark, sf_dir))


def sampled_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the top 75 terms per category from a reproducible 10% random sample of the reviews.

    Scores are computed on the sample, so they are roughly 10% of the full-corpus scores.
    """
    sample = inputs.reviews(spark, sf_dir).filter(in_sample("doc_id", _SAMPLE_SHARE))
    return TermRanking.of(sample, inputs.rank_tokenizer(spark, sf_dir)).top_terms()


_IN_SAMPLE = "('0x' || left(md5('sample:42:' || doc_id), 8))::BIGINT / 4294967296 < 0.1"

SAMPLED_TOP_TERMS_SQL = f"""
    WITH {sql.ranking_ctes("SELECT * FROM reviews WHERE " + _IN_SAMPLE)}
    SELECT category, term_rank, term, chi2 FROM top
"""


def sample_ranking_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sampled ranking's recall of the full-corpus top terms for each category."""
    is_sampled = in_sample("doc_id", _SAMPLE_SHARE)
    return compare_with_sample(
        inputs.reviews(spark, sf_dir), inputs.rank_tokenizer(spark, sf_dir), is_sampled
    )


SAMPLE_RANKING_AGREEMENT_SQL = f"""
    SELECT category, n_docs, n_sampled, coalesce(len(whole), 0) AS n_top_terms,
        coalesce(len(list_intersect(whole, preview)), 0) AS n_found,
        if(n_top_terms = 0, 0, n_found / n_top_terms) AS found_share
    FROM (
        SELECT category, count(*) AS n_docs, count(*) FILTER ({_IN_SAMPLE}) AS n_sampled
        FROM ({sql.rankable()}) GROUP BY category)
    LEFT JOIN (SELECT category, list(term) AS whole FROM ({TOP_TERMS_PER_CATEGORY_SQL}) GROUP BY ALL) USING (category)
    LEFT JOIN (SELECT category, list(term) AS preview FROM ({SAMPLED_TOP_TERMS_SQL}) GROUP BY ALL) USING (category)
"""
