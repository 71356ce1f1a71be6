"""Check that each stream gives the same result in one batch as in multiple micro-batches with restarts."""

import random
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termsieve.jobs.scoring import train_and_save
from termsieve.models.features import FeatureModel
from termsieve.models.online import OnlineSvm
from termsieve.models.svm import SvmSetting
from termsieve.queries import inputs, streams
from termsieve.sources.files import FileSystemClient
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.sources.tables import read_table, stream_table
from termsieve.streaming.classification import (
    classify_feed,
    read_refreshed_model,
    refresh_model,
)
from termsieve.streaming.ingest import ingest_lines, read_accepted, read_quarantined
from termsieve.streaming.monitors import (
    track_daily_counts,
    track_unknown_tokens,
    track_weekly_scores,
)
from termsieve.streaming.sinks import (
    append_to_parquet,
    run_available_now,
    deduplicate_events,
    start,
)
from termsieve.streaming.top_terms import track_top_terms
from tests import brute_force
from tests.helpers import (
    Stop,
    collect_multiset,
    capture_shuffle_row_counts,
    read_table_rows,
)

FAST_SVM_SETTING = SvmSetting(max_iter=3)


class MicroBatchSource:
    """Test source that replays a table as a file stream, one file per micro-batch."""

    def __init__(self, spark, source_dir, name, work_dir):
        self.rows = pq.read_table(f"{source_dir}/{name}.parquet")
        self.output = str(work_dir / "output")
        self._spark = spark
        self.table_dir = work_dir / f"{name}.parquet"
        self.table_dir.mkdir()
        self.stream = stream_table(spark, str(work_dir), name, batch_bytes=1)

    def thirds(self):
        shuffled_indices = random.Random(0).sample(
            range(len(self.rows)), len(self.rows)
        )
        return [self.rows.take(shuffled_indices[offset::3]) for offset in range(3)]

    def run(self, job, *batches):
        for batch in batches:
            pq.write_table(
                batch, self.table_dir / f"{len(list(self.table_dir.iterdir()))}.parquet"
            )
        run_available_now(self._spark, job(self.stream, self.output))

    def run_with_a_restart(self, job):
        first_batch, *remaining_batches = self.thirds()
        self.run(job, first_batch)
        self.run(job, *remaining_batches)
        self.run(job)

    def run_with_stops(self, job, monkeypatch, batches=None):
        """Run the job, injecting one failure between write and commit and another between commit and checkpoint."""
        first_batch, second_batch, third_batch = batches or self.thirds()
        self.run(job, first_batch)
        write_text = FileSystemClient.write_text
        commit = TransactionalTableStore.commit

        def fail_before_commit(fs, path, *args, **kwargs):
            if "/_commits/" in path:
                raise Stop
            write_text(fs, path, *args, **kwargs)

        def fail_after_commit(*args, **kwargs):
            commit(*args, **kwargs)
            raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(FileSystemClient, "write_text", fail_before_commit)
            self.run(job, second_batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(TransactionalTableStore, "commit", fail_after_commit)
            self.run(job)
        self.run(job, third_batch, self.rows.slice(0, 0))
        return TransactionalTableStore(self._spark, self.output)


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return MicroBatchSource(spark, odd_dir, "review_feed", tmp_path)


def test_ingest_accepts_or_quarantines_every_line(spark, odd_dir, tmp_path):
    source = MicroBatchSource(spark, odd_dir, "review_lines", tmp_path)
    source.run_with_a_restart(ingest_lines)
    accepted = collect_multiset(read_accepted(spark, source.output))
    quarantined = read_quarantined(spark, source.output).collect()
    assert accepted == collect_multiset(streams.stream_json_ingest(spark, odd_dir))
    accepted_ids = {line_id for line_id, _, _ in accepted}
    expected_quarantined = [
        tuple(row.values())
        for row in read_table_rows(odd_dir, "review_lines")
        if row["line_id"] not in accepted_ids
    ]
    assert sorted(row[:2] for row in quarantined) == sorted(expected_quarantined)
    assert {row.reason for row in quarantined} == {
        "blank",
        "malformed",
        "no_category",
        "no_text",
    }


def test_duplicate_burst_is_deduplicated_before_shuffle(spark, feed):
    pq.write_table(feed.rows.take([0] * 5000), feed.table_dir / "storm.parquet")
    query = start(
        spark,
        append_to_parquet(deduplicate_events(feed.stream), feed.output).trigger(
            availableNow=True
        ),
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
    assert "rocksdbGetCount" in state.customMetrics
    assert (
        spark.read.parquet(feed.output).toArrow().to_pylist()
        == feed.rows.slice(0, 1).to_pylist()
    )


def test_daily_counts_deduplicate_events_before_shuffle(spark, feed):
    event = feed.rows.drop_null().slice(0, 1)
    pq.write_table(event.take([0] * 5000), feed.table_dir / "storm.parquet")
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        run_available_now(spark, track_daily_counts(feed.stream, feed.output))
    assert (
        max(shuffle_row_counts) == 1
        and TransactionalTableStore(spark, feed.output).read("totals").first().n_events
        == 1
    )


def test_daily_counts(spark, odd_dir, feed, monkeypatch):
    totals_df = feed.run_with_stops(track_daily_counts, monkeypatch).read("totals")
    assert collect_multiset(totals_df) == collect_multiset(
        streams.stream_daily_category_counts(spark, odd_dir)
    )


def test_top_terms(spark, odd_dir, feed, monkeypatch):
    tokenizer = inputs.rank_tokenizer(spark, odd_dir)
    store = feed.run_with_stops(
        lambda df, path: track_top_terms(df, tokenizer, path), monkeypatch
    )
    assert collect_multiset(store.read("top_terms")) == collect_multiset(
        streams.stream_top_terms(spark, odd_dir)
    )


def test_unknown_token_rate(spark, odd_dir, feed, monkeypatch):
    feature_model = FeatureModel.fit(
        inputs.labelled_reviews(spark, odd_dir), inputs.tuned_tokenizer(spark, odd_dir)
    )
    store = feed.run_with_stops(
        lambda df, path: track_unknown_tokens(df, feature_model, path), monkeypatch
    )
    assert collect_multiset(store.read("rates")) == collect_multiset(
        streams.stream_unknown_token_rate(spark, odd_dir)
    )


def test_weekly_scores(spark, odd_dir, tmp_path, monkeypatch):
    suggestions = MicroBatchSource(spark, odd_dir, "category_suggestions", tmp_path)
    reviews_df = read_table(spark, odd_dir, "reviews")
    store = suggestions.run_with_stops(
        lambda df, path: track_weekly_scores(df, reviews_df, path), monkeypatch
    )
    assert collect_multiset(store.read("scores")) == collect_multiset(
        streams.stream_weekly_f1(spark, odd_dir)
    )


def test_streaming_predictions_match_batch_predictions(spark, odd_dir, feed, tmp_path):
    model_path = str(tmp_path / "model")
    model = train_and_save(
        inputs.reviews(spark, odd_dir),
        inputs.tuned_tokenizer(spark, odd_dir),
        model_path,
        FAST_SVM_SETTING,
    )
    feed.run_with_a_restart(lambda df, path: classify_feed(df, model_path, path))
    events_df = (
        read_table(spark, odd_dir, "review_feed")
        .dropna(subset="review_text")
        .distinct()
    )
    predictions_df = spark.read.parquet(feed.output)
    assert collect_multiset(predictions_df) == collect_multiset(
        model.predict(events_df).select(predictions_df.columns)
    )


def test_refresh_scores_each_event_once_before_training_on_it(
    spark, odd_dir, feed, monkeypatch
):
    fitted_models = []

    def fit_initial_model():
        tokenizer = inputs.tuned_tokenizer(spark, odd_dir)
        fitted_models.append(
            OnlineSvm.fit(
                inputs.labelled_reviews(spark, odd_dir), tokenizer, FAST_SVM_SETTING
            )
        )
        return fitted_models[0]

    # Batches are cumulative: each one redelivers all events from the previous batch.
    batches = [
        feed.rows.filter(pc.field("arrived_at") < datetime(2024, 3, day))
        for day in (4, 8, 31)
    ]
    store = feed.run_with_stops(
        lambda df, path: refresh_model(df, fit_initial_model, path),
        monkeypatch,
        batches,
    )

    (initial_model,) = fitted_models
    scores = sorted(store.read("scores").collect())
    events_df = (
        read_table(spark, odd_dir, "review_feed")
        .dropna(subset=["category", "review_text"])
        .distinct()
    )
    assert [(row.batch_id, row.week_start.day) for row in scores] == [
        (0, 26),
        (1, 4),
        (2, 4),
        (2, 11),
    ]
    assert all(
        next_row.n_learnt == row.n_learnt + row.n_scored
        for row, next_row in pairwise(scores)
    )
    assert (
        read_refreshed_model(spark, feed.output).n_docs
        == initial_model.n_docs + events_df.count()
    )
    assert (
        max(
            commit.stat().st_size
            for commit in Path(feed.output).glob("_commits/*.json")
        )
        < 2_000
    )
    initial_predictions_df = initial_model.classifier.predict(
        events_df.filter("arrived_at < '2024-03-04'")
    ).select("category", "prediction")
    assert scores[0].weighted_f1 == pytest.approx(
        brute_force.weighted_f1(initial_predictions_df.collect())
    )
