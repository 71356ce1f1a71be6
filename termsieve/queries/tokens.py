"""Queries that apply the three tokenizers and the stopword list to the stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.operators.corpus import is_rankable
from termsieve.operators.tokens import compare_tokenizers, count_stopword_hits
from termsieve.queries import inputs, sql

_JOINED_TOKENS = "doc_id, coalesce(array_to_string(tokens, ' '), '') AS tokens, len(tokens)::INT AS n_tokens"


def _tokenize_and_concat(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return reviews.select("doc_id", tokenizer.tokens().alias("list")).select(
        "doc_id",
        F.array_join("list", " ").alias("tokens"),
        F.size("list").alias("n_tokens"),
    )


def rank_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each review with the term-ranking tokenizer."""
    return _tokenize_and_concat(
        inputs.reviews(spark, sf_dir), inputs.rank_tokenizer(spark, sf_dir)
    )


RANK_TOKENS_SQL = (
    f"SELECT {_JOINED_TOKENS} FROM ({sql.rank_tokens('SELECT * FROM reviews')})"
)


def tuned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each labelled review with the tuned classifier's tokenizer."""
    return _tokenize_and_concat(
        inputs.labelled_reviews(spark, sf_dir), inputs.tuned_tokenizer(spark, sf_dir)
    )


TUNED_TOKENS_SQL = f"SELECT {_JOINED_TOKENS} FROM ({sql.tuned_tokens()})"


def fast_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each labelled review with the fixed-parameter classifier's tokenizer."""
    return _tokenize_and_concat(
        inputs.labelled_reviews(spark, sf_dir), Tokenizer.fast()
    )


def document_term_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rankable review's distinct terms, as used for document frequencies, in code-point order."""
    terms = F.sort_array(
        F.array_distinct(inputs.rank_tokenizer(spark, sf_dir).tokens())
    )
    return (
        inputs.reviews(spark, sf_dir)
        .filter(is_rankable())
        .withColumn("set", terms)
        .select(
            "doc_id",
            "category",
            F.array_join("set", " ").alias("terms"),
            F.size("set").alias("n_terms"),
        )
    )


DOCUMENT_TERM_SETS_SQL = f"""
    SELECT doc_id, category, coalesce(array_to_string(list_sort(list_distinct(tokens)), ' '), '') AS terms,
        list_unique(tokens)::INT AS n_terms
    FROM ({sql.rank_tokens(sql.rankable())})
"""


def tokenizer_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each tokenizer, count tokens, terms, empty reviews and terms exclusive to that tokenizer."""
    stopwords = inputs.stopwords(spark, sf_dir)
    tokenizers = {
        "rank": Tokenizer.rank(stopwords),
        "tuned": Tokenizer.tuned(stopwords),
        "fast": Tokenizer.fast(),
    }
    return compare_tokenizers(inputs.labelled_reviews(spark, sf_dir), tokenizers)


def stopword_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each stopword's matches in the labelled reviews; zero counts indicate an unused entry."""
    return count_stopword_hits(
        inputs.labelled_reviews(spark, sf_dir), inputs.tuned_tokenizer(spark, sf_dir)
    )


STOPWORD_HITS_SQL = f"""
    SELECT word, count(doc_id) AS n_occurrences, count(DISTINCT doc_id) AS n_docs,
        count(DISTINCT category) AS n_categories
    FROM ({sql.STOPWORDS})
    LEFT JOIN (SELECT doc_id, category, unnest({sql.TUNED_WORDS}) AS word FROM ({sql.LABELLED})) USING (word)
    GROUP BY word
"""
