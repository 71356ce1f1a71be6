"""Test helpers for building, reading and comparing tables."""

from collections import Counter
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from termsieve.sources.tables import create_small_dataframe

CORPUS_SCHEMA = "doc_id bigint, category string, review_text string"


def corpus(spark, labelled_texts):
    """Create a corpus DataFrame from ``(category, text)`` pairs, with ids starting at 0."""
    return create_small_dataframe(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(labelled_texts)],
        CORPUS_SCHEMA,
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def assert_same_rows(df, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-10) if isinstance(v, float) else v
                for v in expected_row
            )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_shuffle_row_counts(spark):
    """Capture the shuffle write row count of each stage run in a ``with`` block. The list is populated on exit."""
    return _capture_stage_row_counts(spark, lambda stage: stage.shuffleWriteRecords())


def capture_input_row_counts(spark):
    """Capture the file input row count of each stage run in a ``with`` block. The list is populated on exit."""
    return _capture_stage_row_counts(spark, lambda stage: stage.inputRecords())


@contextmanager
def _capture_stage_row_counts(spark, rows_of):
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    row_counts = []
    yield row_counts
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = set()
    for job in filter(
        None,
        map(
            tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
        ),
    ):
        # Long sessions evict skipped stages first. Those wrote nothing, but every executed stage must still be tracked.
        executed_stages = [
            stage
            for stage in map(tracker.getStageInfo, job.stageIds)
            if stage and stage.numCompletedTasks
        ]
        assert (
            len(executed_stages)
            >= context.statusStore().job(job.jobId).numCompletedStages()
        )
        stage_ids.update(stage.stageId for stage in executed_stages)
    row_counts += [
        rows_of(context.statusStore().lastStageAttempt(stage_id))
        for stage_id in stage_ids
    ]


class Stop(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(monkeypatch, target, method_name, call=1):
    """Patch a method to raise :class:`Stop` instead of running on invocation number ``call`` (1-based)."""
    original, calls = getattr(target, method_name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_on_nth_call)
