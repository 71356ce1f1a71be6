"""Inspect, audit and load a JSON Lines export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.json_lines import is_blank
from termsieve.functions.text import abbreviate
from termsieve.operators.corpus import is_labelled
from termsieve.operators.lines import (
    PRESENT,
    count_field_types,
    validate_lines,
    infer_types,
)
from termsieve.plans.scratch import materialize, materialize_to_parquet
from termsieve.sources.exports import parse_lines, read_lines, read_reviews
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.sources.tables import create_small_dataframe, repartition_if_needed

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ExportSummary:
    """An export's inferred schema, a truncated preview of its first records, and its record count."""

    fields: DataFrame
    preview: DataFrame
    total_records: int


def inspect_export(
    spark: SparkSession, input_path: str, n_rows: int = PREVIEW_ROWS, width: int = 80
) -> ExportSummary:
    """Profile an export. Every non-blank line counts as a record, even if it parses to all nulls."""

    def read_records(first_file_only: bool) -> DataFrame:
        return read_lines(spark, input_path, first_file_only).filter(
            ~is_blank(F.col("line"))
        )

    all_records = read_records(first_file_only=False)
    type_counts = materialize(
        count_field_types(repartition_if_needed(all_records.select("line")))
    )
    total_records = sum(
        row["count"]
        for row in type_counts.filter(F.col("field_name").isNull()).collect()
    )

    # The first file almost always has enough records for the preview, which avoids a second full scan.
    for source in (read_records(first_file_only=True), all_records):
        preview_rows = source.orderBy("position").take(n_rows)
        if len(preview_rows) == min(n_rows, total_records):
            break
    numbered_lines = create_small_dataframe(
        spark,
        enumerate((row.line for row in preview_rows), start=1),
        "row_no int, line string",
    )
    preview_cols = [
        abbreviate(F.col(name), width).alias(name)
        for name in ("review_text", "category")
    ]
    return ExportSummary(
        infer_types(type_counts),
        parse_lines(numbered_lines).select("row_no", *preview_cols),
        total_records,
    )


def audit_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count ``(line_id, line)`` rows by the validation state of their category and text.

    Overwrites the ``quarantine`` table at ``quarantine_path`` with the invalid lines.
    """
    is_invalid = (F.col("category_state") != PRESENT) | (F.col("text_state") != PRESENT)
    # Materialize so lines are parsed only once; for valid lines, store just the ids and states.
    validated = materialize_to_parquet(
        validate_lines(lines).withColumn("line", F.when(is_invalid, F.col("line")))
    )
    TransactionalTableStore(lines.sparkSession, quarantine_path).replace(
        "quarantine", validated.filter(is_invalid)
    )
    return validated.groupBy("category_state", "text_state").agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def read_labelled_reviews(spark: SparkSession, input_path: str) -> DataFrame:
    """Read ``(category, review_text)`` from the records that have both fields."""
    return (
        read_reviews(spark, input_path)
        .filter(is_labelled())
        .select("category", "review_text")
    )


def load_export(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Overwrite the ``reviews`` table at ``table_path`` with an export's labelled reviews, and return it."""
    return TransactionalTableStore(spark, table_path).replace(
        "reviews", read_labelled_reviews(spark, input_path)
    )
