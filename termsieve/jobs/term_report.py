"""Build a report of each category's most distinctive terms from a JSON Lines export."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.json_lines import is_blank
from termsieve.functions.text import ANY_TERM, Tokenizer
from termsieve.operators.corpus import is_rankable
from termsieve.operators.dictionary import build_report_lines
from termsieve.operators.ranking import TOP_TERMS, TermRanking, presence_counts
from termsieve.plans.scratch import materialize_to_parquet
from termsieve.sources.exports import read_reviews
from termsieve.sources.files import FileSystemClient
from termsieve.sources.stopwords import read_stopwords

log = logging.getLogger(__name__)

SKIP_REASONS = ("blank", "malformed", "null_category")


@dataclass(frozen=True)
class TermReport:
    """The ``(line_no, line)`` rows that were written, and summary statistics for the run."""

    lines: DataFrame
    flawed_lines: dict[str, int]
    n_stopwords: int
    n_reviews: int
    n_categories: int
    n_dictionary_terms: int
    example: Row | None

    def describe(self) -> str:
        skip_summary = ", ".join(
            f"{count} {reason}" for reason, count in self.flawed_lines.items()
        )
        example = (
            f"{self.example.category}: {' '.join(self.example.terms)}"
            if self.example
            else "none"
        )
        return (
            f"Skipped lines: {skip_summary}\n"
            f"Stop words: {self.n_stopwords}\n"
            f"Reviews: {self.n_reviews}\n"
            f"Categories: {self.n_categories}\n"
            f"Dictionary terms: {self.n_dictionary_terms}\n"
            f"Example review: {example}"
        )


def write_term_report(
    spark: SparkSession,
    input_path: str,
    stopwords_path: str,
    output_path: str,
    k: int = TOP_TERMS,
    strict: bool = False,
) -> TermReport:
    """Write the top ``k`` terms per category, and their dictionary, to a single text file.

    Blank lines, malformed lines and null categories are counted and skipped. In
    ``strict`` mode they raise ``ValueError`` before any output is written.
    """
    tokenizer = Tokenizer.rank(read_stopwords(spark, stopwords_path))
    records = read_reviews(spark, input_path, missing="")
    skip_reason = (
        F.when(is_blank(F.col("line")), "blank")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("category").isNull(), "null_category")
    )
    # Keep invalid lines, with their text set to null, so they are counted in the same scan.
    text = F.when(is_rankable(), F.col("review_text")).alias("review_text")
    reviews = records.filter(is_rankable() | skip_reason.isNotNull()).select(
        skip_reason.alias("flaw"), "category", text
    )
    counts = materialize_to_parquet(presence_counts(reviews, tokenizer, ["flaw"]))

    skipped_df = counts.filter(F.col("flaw").isNotNull() & (F.col("term") == ANY_TERM))
    skip_counts = dict.fromkeys(SKIP_REASONS, 0) | dict(
        skipped_df.select("flaw", "n_docs").collect()
    )
    if strict and any(skip_counts.values()):
        raise ValueError(f"{input_path} has flawed lines: {skip_counts}")

    ranking = TermRanking(counts.filter(F.col("flaw").isNull()))
    lines = build_report_lines(ranking, k)
    FileSystemClient(spark).write_lines(output_path, lines)

    terms = F.array_distinct(tokenizer.tokens()).alias("terms")
    report = TermReport(
        lines=lines.select("line_no", "line"),
        flawed_lines=skip_counts,
        n_stopwords=len(tokenizer.stopwords),
        n_reviews=ranking.n_docs,
        n_categories=ranking.n_categories,
        n_dictionary_terms=lines.agg(F.max_by("n_terms", "line_no")).first()[0],
        example=reviews.filter(F.col("review_text").isNotNull())
        .select("category", terms)
        .first(),
    )
    log.info("wrote %s\n%s", output_path, report.describe())
    return report
