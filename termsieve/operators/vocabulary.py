"""Build vocabularies and compute TF-IDF as DataFrames.

The results match MLlib's ``CountVectorizer`` and ``IDF``, except that frequency ties are
broken by code point rather than depending on the input partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termsieve.functions.statistics import inverse_document_frequency
from termsieve.functions.text import ANY_TERM, Tokenizer, lowercase_text
from termsieve.functions.token_arrays import count_levels
from termsieve.operators.tokens import explode_term_frequencies
from termsieve.plans.joins import MAX_BROADCAST_ROWS
from termsieve.plans.ordering import top_k_per_group


@dataclass(frozen=True)
class VocabularyLimits:
    """Limit a vocabulary to the ``size`` most frequent terms that occur in at least ``min_docs`` reviews."""

    size: int = 5000
    min_docs: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.size <= MAX_BROADCAST_ROWS:
            raise ValueError(
                f"a vocabulary is sent to every task: use 1 to {MAX_BROADCAST_ROWS:,} terms"
            )


def level_counts(
    reviews: DataFrame, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Count the reviews containing each term exactly ``tf`` times: ``(*by, term, tf, n_docs)``.

    The ``ANY_TERM`` row counts all reviews. The vocabulary, IDF and feature selection are all
    derived from this single pass over the texts. Tokenizers that split on fixed delimiters are
    aggregated per Arrow batch, which avoids generating a row per review and term.
    """
    if tokenizer.gaps:
        texts = reviews.select(*by, lowercase_text().alias("lowercased"))
        schema = (
            StructType(texts.schema.fields[:-1])
            .add("term", "string")
            .add("tf", "integer")
            .add("n_docs", "long")
        )
        batch_counts = texts.mapInArrow(
            partial(count_levels, tokenizer.gaps, sorted(tokenizer.stopwords)), schema
        )
        return batch_counts.groupBy(*by, "term", "tf").agg(
            F.sum("n_docs").alias("n_docs")
        )
    return (
        explode_term_frequencies(reviews, F.array_append(tokenizer.tokens(), ANY_TERM))
        .groupBy(*by, "term", "tf")
        .agg(F.count("*").alias("n_docs"))
    )


def build_vocabulary(
    levels: DataFrame,
    limits: VocabularyLimits = VocabularyLimits(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one vocabulary per ``by`` group from the output of :func:`level_counts`.

    Returns ``(*by, feature_index, term, total_count, doc_freq, idf, corpus_docs)``.
    """
    is_term = F.col("term") != ANY_TERM
    term_totals = (
        levels.groupBy(*by, "term")
        .agg(
            F.sum(F.col("tf") * F.col("n_docs")).alias("total_count"),
            F.sum("n_docs").alias("doc_freq"),
        )
        .filter(~is_term | (F.col("doc_freq") >= limits.min_docs))
    )
    # Rank ANY_TERM first so it is retained and can supply the corpus size to the other rows.
    top_terms = top_k_per_group(
        term_totals,
        by,
        [is_term, F.desc("total_count"), "term"],
        limits.size + 1,
        "place",
    )
    return (
        top_terms.withColumn(
            "corpus_docs", F.max("doc_freq").over(Window.partitionBy(*by))
        )
        .filter(is_term)
        .select(
            *by,
            (F.col("place") - 2).alias("feature_index"),
            "term",
            "total_count",
            "doc_freq",
            inverse_document_frequency(F.col("doc_freq"), F.col("corpus_docs")).alias(
                "idf"
            ),
            "corpus_docs",
        )
    )


def compute_tfidf(
    reviews: DataFrame, tokenizer: Tokenizer, vocabulary: DataFrame
) -> DataFrame:
    """Compute ``tf`` and ``tfidf`` without a shuffle, returning one row per review and vocabulary term in it."""
    return (
        explode_term_frequencies(reviews, tokenizer.tokens())
        .join(F.broadcast(vocabulary.select("feature_index", "term", "idf")), "term")
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )
