"""Input datasets and tokenizers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.functions.splits import SplitRule
from termsieve.functions.text import Tokenizer
from termsieve.operators.corpus import is_labelled
from termsieve.plans.scratch import new_scratch_path
from termsieve.sources.stopwords import collect_stopwords
from termsieve.sources.tables import read_table, repartition_if_needed

BY_DOC_ID = SplitRule(key="doc_id")


def reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all stored reviews, repartitioning for tokenization if needed."""
    return repartition_if_needed(read_table(spark, sf_dir, "reviews"))


def labelled_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labelled reviews used by the classifiers."""
    return (
        reviews(spark, sf_dir)
        .filter(is_labelled())
        .select("doc_id", "category", "review_text")
    )


def train_and_held_out(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the training reviews with a ``fold`` column and the held-out reviews with a ``split`` column."""
    return BY_DOC_ID.divide(labelled_reviews(spark, sf_dir))


def documents_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the long documents as a corpus, using the language as the category."""
    documents = repartition_if_needed(read_table(spark, sf_dir, "documents"))
    return documents.withColumnsRenamed({"lang": "category", "text": "review_text"})


def stopwords(spark: SparkSession, sf_dir: str) -> frozenset[str]:
    return collect_stopwords(read_table(spark, sf_dir, "stopword_lines"))


def rank_tokenizer(spark: SparkSession, sf_dir: str) -> Tokenizer:
    return Tokenizer.rank(stopwords(spark, sf_dir))


def tuned_tokenizer(spark: SparkSession, sf_dir: str) -> Tokenizer:
    return Tokenizer.tuned(stopwords(spark, sf_dir))


def as_text_files(spark: SparkSession, sf_dir: str, table: str) -> str:
    """Write a table's ``line`` column unchanged to text files for use as job input, and return their path."""
    path = new_scratch_path(spark, table)
    read_table(spark, sf_dir, table).select("line").write.text(path)
    return path
