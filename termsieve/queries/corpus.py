"""Queries that summarize the stored reviews by category, split and fold."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.corpus import (
    count_categories,
    count_splits,
    index_labels,
    is_labelled,
)
from termsieve.operators.dictionary import summarize_corpus
from termsieve.queries import inputs, sql
from termsieve.sources.tables import read_table


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        read_table(spark, sf_dir, "reviews")
        .filter(is_labelled())
        .select("doc_id", "category")
    )


def category_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reviews per category: total, eligible for term ranking and eligible for classification."""
    return count_categories(read_table(spark, sf_dir, "reviews"))


CATEGORY_SIZES_SQL = """
    SELECT category, (row_number() OVER (ORDER BY category))::INT AS category_no, count(*) AS n_rows,
        count(*) FILTER (category <> '' AND review_text IS DISTINCT FROM '') AS n_ranking_docs,
        count(review_text) AS n_model_docs
    FROM reviews WHERE category IS NOT NULL GROUP BY category
"""


def corpus_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact counts of reviews, categories, stop words, tokens, terms and dictionary terms."""
    return summarize_corpus(
        inputs.reviews(spark, sf_dir), inputs.rank_tokenizer(spark, sf_dir)
    )


CORPUS_SUMMARY_SQL = f"""
    WITH {sql.ranking_ctes()}
    SELECT count(*) AS n_docs, count(*) FILTER (len(tokens) = 0) AS n_docs_without_terms,
        count(DISTINCT category) AS n_categories, (SELECT count(*) FROM ({sql.STOPWORDS})) AS n_stopwords,
        coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens, (SELECT count(DISTINCT term) FROM pairs) AS n_terms,
        (SELECT count(*) FROM pairs) AS n_pairs, (SELECT count(DISTINCT term) FROM top) AS n_dictionary_terms
    FROM docs
"""


def label_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each category a label index in descending order of frequency."""
    return index_labels(_labels(spark, sf_dir))


LABEL_INDEX_SQL = f"""
    SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS label,
        count(*) AS n_docs
    FROM ({sql.LABELLED}) GROUP BY category
"""


def split_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministically assign each labelled review to the train, validation or test split (70/15/15)."""
    return _labels(spark, sf_dir).withColumn("split", inputs.BY_DOC_ID.split())


SPLIT_ASSIGNMENT_SQL = f"SELECT doc_id, category, split FROM ({sql.with_splits()})"


def split_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reviews per category and split, flagging categories missing from the training split."""
    return count_splits(split_assignment(spark, sf_dir))


SPLIT_CATEGORY_COUNTS_SQL = f"""
    SELECT *, coalesce(n_train / nullif(sum(n_train) OVER (), 0), 0) AS train_share, n_train = 0 AS unseen
    FROM (
        SELECT category, count(*) FILTER (split = 'train') AS n_train,
            count(*) FILTER (split = 'validation') AS n_validation, count(*) FILTER (split = 'test') AS n_test
        FROM ({sql.with_splits()}) GROUP BY category)
"""


def cv_fold_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each training review to a cross-validation fold (0 to 4)."""
    train, _ = inputs.BY_DOC_ID.divide(_labels(spark, sf_dir))
    return train


CV_FOLD_ASSIGNMENT_SQL = f"SELECT doc_id, category, fold FROM ({sql.TRAIN})"
