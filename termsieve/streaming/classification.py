"""Classify streaming reviews and incrementally train the model on the labelled ones."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termsieve.models.classifier import (
    LinearClassifier,
    predict_with_model_groups,
    explode_predictions,
)
from termsieve.models.features import CountedReviews
from termsieve.models.online import OnlineSvm
from termsieve.models.training_sets import TrainingSet
from termsieve.operators.corpus import collect_category_sizes, is_labelled
from termsieve.operators.evaluation import confusion_counts, overall_scores
from termsieve.plans.scratch import materialize
from termsieve.sources.files import FileSystemClient
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.streaming.sinks import (
    append_to_parquet,
    deduplicate_events,
    for_each_batch,
)


def classify_feed(feed: DataFrame, model_path: str, path: str) -> DataStreamWriter:
    """Append a saved model's prediction for each event with non-null text to the Parquet table at ``path``."""
    classifier = LinearClassifier.load(feed.sparkSession, model_path)
    predictions = classifier.predict(feed.filter(F.col("review_text").isNotNull()))
    # Deduplicate after prediction: scoring a few duplicates is cheaper than shuffling all review text.
    labels = predictions.select("event_id", "doc_id", "category", "prediction")
    return append_to_parquet(deduplicate_events(labels), path)


def refresh_model(
    feed: DataFrame, model_factory: Callable[[], OnlineSvm], path: str
) -> DataStreamWriter:
    """Evaluate the model on each micro-batch's labelled events, then train on them (test-then-train).

    A backlog is processed in order of arrival week. The ``scores`` table gets one row per
    batch and week, with the initial model's F1 as a baseline. Scores and model are committed
    atomically. ``model_factory`` is called only if no model has been committed at ``path``.
    """
    spark = feed.sparkSession
    store = TransactionalTableStore(spark, path)
    if "model" not in store.notes:
        model = model_factory()
        model.classifier.save(spark, f"{path}/first_model")
        store.commit(notes={"model": _write_model(store, model)})
    baseline = LinearClassifier.load(spark, f"{path}/first_model")
    vectorized = CountedReviews.of(feed.filter(is_labelled()), [baseline.features])
    week_start = F.trunc(F.to_date("arrived_at"), "week").alias("week_start")
    events = deduplicate_events(
        vectorized.rows.select("event_id", week_start, "category", "counts")
    )

    def evaluate_and_train(
        batch: DataFrame, store: TransactionalTableStore, batch_id: int
    ) -> None:
        df = materialize(batch)
        weeks = sorted(
            df.groupBy("week_start").agg(F.sum(F.size("counts.indices"))).collect()
        )
        week_position = F.array_position(
            F.lit([week for week, _ in weeks]).cast("array<date>"), F.col("week_start")
        )
        df = df.withColumn("week_no", week_position - 1)
        category_sizes = df.groupBy("week_no", "category").agg(
            F.count("*").alias("n_docs")
        )
        category_sizes = collect_category_sizes(category_sizes, "week_no", len(weeks))

        models = [_read_committed_model(store)]
        for week_no, (_, n_entries) in enumerate(weeks):
            reviews = CountedReviews(
                df.filter(F.col("week_no") == week_no), vectorized.terms
            )
            models.append(
                models[-1].learn(
                    reviews,
                    TrainingSet(baseline.features, category_sizes[week_no], n_entries),
                )
            )

        scores = _score_weeks(CountedReviews(df, vectorized.terms), models, baseline)
        store.commit(
            append={
                "scores": scores.select(
                    F.lit(batch_id).cast("bigint").alias("batch_id"), "*"
                )
            },
            notes={"model": _write_model(store, models[-1]), "batch_id": batch_id},
        )

    return for_each_batch(events, path, evaluate_and_train)


def read_refreshed_model(spark: SparkSession, path: str) -> OnlineSvm:
    """Load the latest model committed by :func:`refresh_model`."""
    return _read_committed_model(TransactionalTableStore(spark, path))


def _write_model(store: TransactionalTableStore, model: OnlineSvm) -> str:
    """Write a model to a new file and return its relative path.

    Commits store only this path, which keeps them small and lets old models expire.
    """
    relative_path = f"models/{uuid.uuid4().hex}.json"
    FileSystemClient(store.spark).write_text(
        f"{store.path}/{relative_path}", json.dumps(model.to_dict()), replace=False
    )
    return relative_path


def _read_committed_model(store: TransactionalTableStore) -> OnlineSvm:
    return OnlineSvm.from_dict(
        json.loads(
            FileSystemClient(store.spark).read_text(
                f"{store.path}/{store.notes['model']}"
            )
        )
    )


def _score_weeks(
    batch: CountedReviews, models: list[OnlineSvm], baseline: LinearClassifier
) -> DataFrame:
    """Compute each week's metrics for the baseline and for the model before it was trained on that week."""
    predictions = predict_with_model_groups(
        batch, [[model.classifier, baseline] for model in models], F.col("week_no")
    )
    group_cols = ["week_start", "week_no", "model_no"]
    scores = overall_scores(
        confusion_counts(explode_predictions(predictions), group_cols), group_cols
    )
    n_train_docs = F.lit([model.n_docs for model in models])[F.col("week_no")].cast(
        "bigint"
    )
    return scores.groupBy("week_start", n_train_docs.alias("n_learnt")).agg(
        F.max("n_pairs").alias("n_scored"),
        F.min_by("accuracy", "model_no").alias("accuracy"),
        F.min_by("weighted_f1", "model_no").alias("weighted_f1"),
        F.max_by("weighted_f1", "model_no").alias("first_model_f1"),
    )
