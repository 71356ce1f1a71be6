"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages pass extra columns through, process texts of any
length without truncation, keep null and empty texts, and return an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.llm.decontamination import decontaminate
from termsieve.llm.mixing import Mix, round_robin_weights
from termsieve.llm.near_duplicates import drop_near_duplicates
from termsieve.llm.odd_sketches import SimilarityConfig
from termsieve.llm.personal_data import SpanModel
from termsieve.llm.queries import SOURCE_WEIGHTS, training_labels
from termsieve.llm.span_examples import generate_synthetic_examples
from termsieve.llm.tables import read_documents, read_table
from termsieve.llm.toxicity import ToxicityModel
from termsieve.plans.scratch import materialize_to_parquet
from termsieve.sources.tables import repartition_if_needed

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of at least 0.7, using a grammar fitted to the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicate rows get the same result regardless of nulls in other columns.
    """
    _configure_arrow_batch_size(spark)
    return ToxicityModel.fit(
        read_documents(spark, sf_dir), training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per id. Rows with null ids are kept."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Matching uses only the text, even for duplicate rows and null ids."""
    _configure_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every row, and set ``n_chars`` to the text length (null for null text)."""
    return (
        SpanModel.fit(generate_synthetic_examples(spark))
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times at its source's rate, indexed by ``copy``. Null is a separate source."""
    return Mix.of(docs, round_robin_weights(SOURCE_WEIGHTS)).emit(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, repartition_if_needed(docs), sf_dir), free_shuffles=True
        )
    return docs
