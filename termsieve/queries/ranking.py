"""Chi-square term rankings by category, product, year and language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import ANY_TERM
from termsieve.operators.corpus import is_rankable
from termsieve.operators.dictionary import measure_coverage, merge_top_terms
from termsieve.operators.ranking import (
    TermRanking,
    count_terms,
    presence_counts,
    with_previous_rank,
)
from termsieve.queries import inputs, sql


def _counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    reviews = inputs.reviews(spark, sf_dir).filter(is_rankable())
    return presence_counts(reviews, inputs.rank_tokenizer(spark, sf_dir))


def _build_term_ranking(spark: SparkSession, sf_dir: str) -> TermRanking:
    return TermRanking.of(
        inputs.reviews(spark, sf_dir), inputs.rank_tokenizer(spark, sf_dir)
    )


def term_doc_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reviews and categories that contain each term."""
    return count_terms(_counts(spark, sf_dir))


TERM_DOC_COUNTS_SQL = f"""
    WITH {sql.ranking_ctes()} SELECT term, t AS term_docs, count(*) AS n_categories FROM pairs GROUP BY ALL
"""


def term_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's document frequency per category."""
    return (
        _counts(spark, sf_dir)
        .filter(F.col("term") != ANY_TERM)
        .select("term", "category", "n_docs")
    )


TERM_CATEGORY_COUNTS_SQL = (
    f"WITH {sql.ranking_ctes()} SELECT term, category, a AS n_docs FROM pairs"
)


def term_chi2_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 2x2 contingency table and chi-square score for each observed (category, term) pair."""
    return _build_term_ranking(spark, sf_dir).scores()


TERM_CHI2_SCORES_SQL = (
    f"WITH {sql.ranking_ctes()} SELECT category, term, a, b, c, d, chi2 FROM scores"
)


def top_terms_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 75 terms per category by chi-square score."""
    return _build_term_ranking(spark, sf_dir).top_terms()


TOP_TERMS_PER_CATEGORY_SQL = (
    f"WITH {sql.ranking_ctes()} SELECT category, term_rank, term, chi2 FROM top"
)


def merged_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the top terms of all categories into one sorted dictionary."""
    return merge_top_terms(top_terms_per_category(spark, sf_dir))


MERGED_DICTIONARY_SQL = f"""
    WITH {sql.ranking_ctes()}
    SELECT (row_number() OVER (ORDER BY term))::INT AS term_no, term, count(*) AS n_lists, max(chi2) AS best_chi2
    FROM top GROUP BY term
"""


def signed_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 75 most overrepresented and 75 most underrepresented terms per category."""
    return _build_term_ranking(spark, sf_dir).signed_top_terms()


SIGNED_TOP_TERMS_SQL = f"""
    WITH {sql.ranking_ctes()},
    every_pair AS (
        SELECT category, term, coalesce(held, 0) AS a, t - a AS b, m - a AS c, n - t - m + a AS d,
            if(a * d > b * c, 'over', 'under') AS direction
        FROM sizes JOIN (SELECT DISTINCT part, term, t FROM pairs) USING (part)
        LEFT JOIN (SELECT category, term, a AS held FROM pairs) USING (category, term))
    SELECT category, direction,
        (row_number() OVER (PARTITION BY category, direction ORDER BY {sql.EXACT_ORDER} DESC, term))::INT
            AS term_rank,
        term, a AS n_docs, {sql.CHI2} AS chi2
    FROM every_pair WHERE a * d <> b * c QUALIFY term_rank <= 75
"""


def product_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 75 terms per product; the product key is high-cardinality and skewed."""
    by_product = inputs.reviews(spark, sf_dir).withColumn(
        "category", F.col("product_code")
    )
    top_terms = TermRanking.of(
        by_product, inputs.rank_tokenizer(spark, sf_dir)
    ).top_terms()
    return top_terms.withColumnRenamed("category", "product_code")


PRODUCT_TOP_TERMS_SQL = f"""
    WITH {sql.ranking_ctes("SELECT product_code AS category, review_text FROM reviews")}
    SELECT category AS product_code, term_rank, term, chi2 FROM top
"""


def yearly_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top terms and their previous-year rank, treating each year's reviews as a separate corpus."""
    dated_reviews = inputs.reviews(spark, sf_dir).filter(F.col("posted_at").isNotNull())
    by_year = dated_reviews.withColumn("posted_year", F.year("posted_at"))
    ranking = TermRanking.of(
        by_year, inputs.rank_tokenizer(spark, sf_dir), within=["posted_year"]
    )
    return with_previous_rank(ranking.top_terms(), "posted_year")


YEARLY_TOP_TERMS_SQL = f"""
    WITH {sql.ranking_ctes("SELECT * FROM reviews WHERE posted_at IS NOT NULL", "year(posted_at)::INT")}
    SELECT part AS posted_year, category, term_rank, term, chi2, previous_rank
    FROM top LEFT JOIN (SELECT part + 1 AS part, category, term, term_rank AS previous_rank FROM top)
        USING (part, category, term)
"""


def language_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 75 terms per language in the long documents."""
    documents = inputs.documents_by_language(spark, sf_dir)
    return TermRanking.of(documents, inputs.rank_tokenizer(spark, sf_dir)).top_terms()


LANGUAGE_TOP_TERMS_SQL = f"""
    WITH {sql.ranking_ctes("SELECT lang AS category, text AS review_text FROM documents")}
    SELECT category, term_rank, term, chi2 FROM top
"""


def dictionary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each category, count the reviews containing any of its top terms and those containing any dictionary term."""
    return measure_coverage(
        inputs.reviews(spark, sf_dir), inputs.rank_tokenizer(spark, sf_dir)
    )


DICTIONARY_COVERAGE_SQL = f"""
    WITH {sql.ranking_ctes()}
    SELECT category, count(*) AS n_docs, count(*) FILTER (list_has_any(tokens, own)) AS n_with_own,
        count(*) FILTER (list_has_any(tokens, (SELECT list(term) FROM top))) AS n_with_any
    FROM docs LEFT JOIN (SELECT category, list(term) AS own FROM top GROUP BY category) USING (category)
    GROUP BY category
"""
