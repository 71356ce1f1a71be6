"""Parse a JSON Lines stream into labelled reviews and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termsieve.functions.json_lines import is_blank
from termsieve.operators.corpus import is_labelled
from termsieve.sources.exports import parse_lines
from termsieve.streaming.sinks import append_to_parquet

_SCHEMA = "line_id bigint, category string, review_text string, line string, reason string, outcome string"


def ingest_lines(lines: DataFrame, path: str) -> DataStreamWriter:
    """Append each ``(line_id, line)`` row to the ``accepted`` or ``quarantined`` partition of one table.

    With a single sink, each line is parsed once and the two partitions always stay consistent.
    """
    is_valid = is_labelled()
    rejection_reason = (
        F.when(is_blank(F.col("line")), "blank")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("category").isNull(), "no_category")
        .when(F.col("review_text").isNull(), "no_text")
    )
    output_df = parse_lines(lines).select(
        "line_id",
        F.when(is_valid, F.col("category")).alias("category"),
        F.when(is_valid, F.col("review_text")).alias("review_text"),
        F.when(~is_valid, F.col("line")).alias("line"),
        rejection_reason.alias("reason"),
        F.when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
    )
    return append_to_parquet(output_df, path).partitionBy("outcome")


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled reviews ingested so far."""
    return _read_by_outcome(spark, path, "accepted").select(
        "line_id", "category", "review_text"
    )


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines quarantined so far, with their rejection reasons."""
    return _read_by_outcome(spark, path, "quarantined").select(
        "line_id", "line", "reason"
    )


def _read_by_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path).filter(F.col("outcome") == outcome)
