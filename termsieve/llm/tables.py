"""Readers for a document corpus, stored as a directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.tables import repartition_if_needed

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"))
