"""Queries that update the stored corpus, its term counts and its classifier from the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.models.classifier import predict_all
from termsieve.models.svm import fit_text_svm
from termsieve.operators.corpus import is_labelled
from termsieve.operators.ranking import TermRanking
from termsieve.operators.updates import ReviewTable, TermCountTable, apply_feed
from termsieve.plans.concurrency import run_concurrently
from termsieve.plans.scratch import new_scratch_path, materialize_to_parquet
from termsieve.queries import inputs, sql
from termsieve.sources.tables import read_table


def review_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stored corpus into a table, upsert the feed and return the merged rows."""
    table = ReviewTable(spark, new_scratch_path(spark, "reviews"))
    table.load(read_table(spark, sf_dir, "reviews"))
    table.merge(read_table(spark, sf_dir, "review_feed"))
    return table.read()


REVIEW_UPSERT_SQL = f"""
    SELECT * FROM ({sql.LATEST_VERSIONS})
    UNION ALL SELECT doc_id, category, review_text, NULL FROM reviews ANTI JOIN review_feed USING (doc_id)
"""


def incremental_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the stored corpus's term and category counts from the feed."""
    tokenizer = inputs.rank_tokenizer(spark, sf_dir)
    table = TermCountTable(
        spark,
        new_scratch_path(spark, "term-counts"),
        tokenizer,
        inputs.reviews(spark, sf_dir),
    )
    table.merge(read_table(spark, sf_dir, "review_feed"))
    counts = TermRanking(materialize_to_parquet(table.read())).pairs_with_sizes()
    return counts.select("term", "category", "n_docs", "category_docs")


INCREMENTAL_TERM_COUNTS_SQL = f"""
    WITH {sql.ranking_ctes(REVIEW_UPSERT_SQL)}
    SELECT term, category, a AS n_docs, m AS category_docs FROM pairs JOIN sizes USING (category)
"""


def retrain_after_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the merged corpus's held-out reviews with SVMs trained before and after the merge."""
    tokenizer = inputs.tuned_tokenizer(spark, sf_dir)
    merged = apply_feed(
        inputs.reviews(spark, sf_dir), read_table(spark, sf_dir, "review_feed")
    )
    old_train, _ = inputs.train_and_held_out(spark, sf_dir)
    new_train, held_out = inputs.BY_DOC_ID.divide(merged.filter(is_labelled()))
    svms = run_concurrently(
        spark,
        [partial(fit_text_svm, train, tokenizer) for train in (old_train, new_train)],
    )
    predictions = F.col("answers")["prediction"]
    return predict_all(held_out, svms).select(
        "doc_id",
        "split",
        "category",
        predictions[0].alias("old_prediction"),
        predictions[1].alias("new_prediction"),
    )
