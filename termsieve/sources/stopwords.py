"""Stopword lists: UTF-8 text files with one word per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import strip_spaces

# Stopwords are part of the tokenizer, so they are serialized with every task and saved model.
MAX_STOPWORDS = 100_000


def read_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a stopword list. Carriage returns count as whitespace, not line separators."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def _words(lines: DataFrame) -> DataFrame:
    return lines.select(F.lower(strip_spaces(F.col("line"))).alias("word")).filter(
        F.col("word") != ""
    )


def clean_stopwords(lines: DataFrame) -> DataFrame:
    """Trim and lowercase the lines, drop empty ones and return ``(word, n_lines)`` counts."""
    return _words(lines).groupBy("word").agg(F.count("*").alias("n_lines"))


def collect_stopwords(lines: DataFrame) -> frozenset[str]:
    """Collect the distinct stopwords for a tokenizer. Raises ``ValueError`` if they exceed ``MAX_STOPWORDS``."""
    rows = _words(lines).take(MAX_STOPWORDS + 1)
    if len(rows) > MAX_STOPWORDS:
        rows = _words(lines).distinct().take(MAX_STOPWORDS + 1)
    if len(rows) > MAX_STOPWORDS:
        raise ValueError(
            f"the stop list has more than {MAX_STOPWORDS:,} distinct entries"
        )
    return frozenset(row.word for row in rows)


def read_stopwords(spark: SparkSession, path: str) -> frozenset[str]:
    """Read the stopword list at ``path`` into a set."""
    return collect_stopwords(read_stopword_lines(spark, path))
