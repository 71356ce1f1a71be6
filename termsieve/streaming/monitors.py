"""Streaming metrics for reviews and predictions. Late rows count toward the day or week of their own timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termsieve.functions.statistics import safe_divide
from termsieve.models.features import FeatureModel
from termsieve.operators.evaluation import overall_scores, suggestion_counts
from termsieve.plans.joins import semi_join_keys
from termsieve.plans.scratch import materialize
from termsieve.streaming.sinks import (
    maintain_running_totals,
    deduplicate_events_by_aggregation,
)


def track_daily_counts(
    feed: DataFrame, path: str, late_after_hours: int = 24
) -> DataStreamWriter:
    """Maintain the ``totals`` table: counts of all, non-empty and late events by change date and category."""
    deadline = F.col("changed_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    events = feed.dropna(subset=["changed_at", "category"]).select(
        "event_id",
        F.to_date("changed_at").alias("event_day"),
        "category",
        (F.col("review_text") != "").alias("has_text"),
        (F.col("arrived_at") > deadline).alias("is_late"),
    )
    keys = ["event_day", "category"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*keys).agg(
            F.count("*").alias("n_events"),
            F.count_if("has_text").alias("n_with_text"),
            F.count_if("is_late").alias("n_late"),
        )

    return maintain_running_totals(
        deduplicate_events_by_aggregation(events), path, keys, aggregate_batch
    ).outputMode("update")


def track_unknown_tokens(
    feed: DataFrame, feature_model: FeatureModel, path: str
) -> DataStreamWriter:
    """Maintain the ``rates`` table: the out-of-vocabulary token rate by arrival date."""
    # Reduce each text to two token counts before the deduplication shuffle.
    events = feature_model.count_known_tokens(
        feed.filter(F.col("review_text").isNotNull())
    ).select(
        "event_id",
        F.to_date("arrived_at").alias("arrival_day"),
        "n_tokens",
        "n_known_tokens",
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("arrival_day").agg(
            F.count("*").alias("n_events"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_tokens") - F.col("n_known_tokens")).alias(
                "n_unknown_tokens"
            ),
        )

    def with_unknown_rate(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "unknown_rate", safe_divide(F.col("n_unknown_tokens"), F.col("n_tokens"))
        )

    return maintain_running_totals(
        deduplicate_events_by_aggregation(events),
        path,
        ["arrival_day"],
        aggregate_batch,
        {"rates": with_unknown_rate},
    ).outputMode("update")


def track_weekly_scores(
    suggestions: DataFrame, reviews: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain the ``scores`` table: accuracy and weighted F1 by channel and week (starting on Monday).

    Each micro-batch reads review ids and categories within its ``doc_id`` range and shuffles only the matching rows.
    """
    group_cols = ["week_start", "channel"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        batch_df = materialize(batch_df)
        n_rows, min_id, max_id = batch_df.agg(
            F.count("*"), F.min("doc_id"), F.max("doc_id")
        ).first()
        labels = reviews.select("doc_id", "category").filter(
            F.col("doc_id").between(min_id, max_id)
        )
        return suggestion_counts(
            batch_df,
            semi_join_keys(labels, F.col("doc_id"), batch_df.select("doc_id"), n_rows),
            group_cols,
        )

    timestamped_df = suggestions.filter(F.col("suggested_at").isNotNull())
    weekly_df = timestamped_df.withColumn(
        "week_start", F.trunc(F.to_date("suggested_at"), "week")
    )
    views = {
        "scores": lambda confusion_counts: overall_scores(confusion_counts, group_cols)
    }
    return maintain_running_totals(
        weekly_df, path, [*group_cols, "category", "prediction"], aggregate_batch, views
    )
