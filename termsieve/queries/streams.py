"""Queries that run the streaming jobs over all available data in the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.scoring import train_and_save
from termsieve.models.features import FeatureModel
from termsieve.models.online import OnlineSvm
from termsieve.plans.scratch import new_scratch_path
from termsieve.queries import inputs, sql
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.sources.tables import read_table, stream_table
from termsieve.streaming.classification import classify_feed, refresh_model
from termsieve.streaming.ingest import ingest_lines, read_accepted
from termsieve.streaming.monitors import (
    track_daily_counts,
    track_unknown_tokens,
    track_weekly_scores,
)
from termsieve.streaming.sinks import run_available_now
from termsieve.streaming.top_terms import track_top_terms


def stream_json_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of export lines as labelled reviews and quarantine invalid lines."""
    path = new_scratch_path(spark, "ingest")
    run_available_now(
        spark, ingest_lines(stream_table(spark, sf_dir, "review_lines"), path)
    )
    return read_accepted(spark, path)


STREAM_JSON_INGEST_SQL = (
    f"SELECT line_id, category, review_text FROM ({sql.LABELLED_LINES})"
)


def stream_daily_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count deduplicated events per day and category, including late arrivals."""
    path = new_scratch_path(spark, "daily-counts")
    run_available_now(
        spark, track_daily_counts(stream_table(spark, sf_dir, "review_feed"), path)
    )
    return TransactionalTableStore(spark, path).read("totals")


STREAM_DAILY_CATEGORY_COUNTS_SQL = """
    SELECT changed_at::DATE AS event_day, category, count(*) AS n_events,
        count(*) FILTER (review_text <> '') AS n_with_text,
        count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOUR) AS n_late
    FROM (SELECT DISTINCT * FROM review_feed) WHERE changed_at IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""


def stream_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 75 terms per category, using the latest version of each review in the feed."""
    path = new_scratch_path(spark, "top-terms")
    feed = stream_table(spark, sf_dir, "review_feed")
    run_available_now(
        spark, track_top_terms(feed, inputs.rank_tokenizer(spark, sf_dir), path)
    )
    return TransactionalTableStore(spark, path).read("top_terms")


STREAM_TOP_TERMS_SQL = f"""
    WITH {sql.ranking_ctes(sql.LATEST_VERSIONS)} SELECT category, term_rank, term, chi2 FROM top
"""


def stream_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify incoming events with a saved SVM trained on all stored reviews."""
    scratch_dir = new_scratch_path(spark, "labelled-feed")
    model_path = f"{scratch_dir}/model"
    table_path = f"{scratch_dir}/predictions"
    train_and_save(
        inputs.reviews(spark, sf_dir), inputs.tuned_tokenizer(spark, sf_dir), model_path
    )
    run_available_now(
        spark,
        classify_feed(
            stream_table(spark, sf_dir, "review_feed"), model_path, table_path
        ),
    )
    return spark.read.parquet(table_path)


def stream_weekly_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weekly accuracy and weighted F1 of each channel's suggestions."""
    path = new_scratch_path(spark, "weekly-scores")
    suggestions = stream_table(spark, sf_dir, "category_suggestions")
    run_available_now(
        spark,
        track_weekly_scores(suggestions, read_table(spark, sf_dir, "reviews"), path),
    )
    return TransactionalTableStore(spark, path).read("scores")


STREAM_WEEKLY_F1_SQL = sql.overall_scores(
    f"""
    SELECT *, date_trunc('week', suggested_at)::DATE AS week_start
    FROM ({sql.SUGGESTION_PAIRS}) WHERE suggested_at IS NOT NULL
    """,
    "week_start, channel",
)


def stream_unknown_token_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the feed's daily out-of-vocabulary token rate against the stored corpus's vocabulary."""
    path = new_scratch_path(spark, "unknown-tokens")
    feature_model = FeatureModel.fit(
        inputs.labelled_reviews(spark, sf_dir), inputs.tuned_tokenizer(spark, sf_dir)
    )
    run_available_now(
        spark,
        track_unknown_tokens(
            stream_table(spark, sf_dir, "review_feed"), feature_model, path
        ),
    )
    return TransactionalTableStore(spark, path).read("rates")


STREAM_UNKNOWN_TOKEN_RATE_SQL = f"""
    WITH {sql.vocabulary_ctes()}, events AS ({sql.tuned_tokens(sql.EVENTS_WITH_TEXT)})
    SELECT arrived_at::DATE AS arrival_day, count(DISTINCT event_id) AS n_events, count(term) AS n_tokens,
        n_tokens - count(feature_index) AS n_unknown_tokens,
        if(n_tokens = 0, 0, n_unknown_tokens / n_tokens) AS unknown_rate
    FROM events
    LEFT JOIN (SELECT event_id, unnest(tokens) AS term FROM events) USING (event_id)
    LEFT JOIN vocabulary USING (term)
    GROUP BY arrival_day
"""


def stream_model_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the weekly test-then-train metrics of an online SVM with those of a static baseline."""
    path = new_scratch_path(spark, "model-refresh")

    def fit_initial_model() -> OnlineSvm:
        return OnlineSvm.fit(
            inputs.labelled_reviews(spark, sf_dir),
            inputs.tuned_tokenizer(spark, sf_dir),
        )

    run_available_now(
        spark,
        refresh_model(
            stream_table(spark, sf_dir, "review_feed"), fit_initial_model, path
        ),
    )
    return TransactionalTableStore(spark, path).read("scores")
