from datetime import datetime

import pytest

from termsieve.functions.text import Tokenizer
from termsieve.operators import updates
from termsieve.operators.corpus import is_rankable
from termsieve.operators.ranking import presence_counts
from termsieve.operators.updates import ReviewTable, TermCountTable
from termsieve.plans import joins
from termsieve.sources.files import FileSystemClient
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.sources.tables import SCHEMAS, create_small_dataframe, stream_table
from termsieve.streaming.monitors import track_weekly_scores
from termsieve.streaming.sinks import run_available_now
from termsieve.streaming.top_terms import track_top_terms
from tests.helpers import (
    CORPUS_SCHEMA,
    Stop,
    assert_same_rows,
    collect_multiset,
    corpus,
    capture_shuffle_row_counts,
    inject_failure,
)
from tests.warehouse import EDGE_CASE_REVIEWS, generate_feed_events, generate_reviews

TOKENIZER = Tokenizer.rank({"the"})
STORED_REVIEWS = [*EDGE_CASE_REVIEWS, *generate_reviews(50)]
FEED = generate_feed_events(90)
FEED_BATCHES = FEED[60:], FEED[:30], FEED[20:70]


def expected_merged_reviews(events):
    reviews = {
        doc_id: (doc_id, *pair, None) for doc_id, pair in enumerate(STORED_REVIEWS)
    }
    for event_id, doc_id, category, text, *_ in sorted(
        events, key=lambda event: (event[4] or datetime.min, event[0])
    ):
        reviews[doc_id] = (doc_id, category, text, event_id)
    return list(reviews.values())


def recompute_presence_counts(spark, events):
    reviews_df = create_small_dataframe(
        spark, [review[:3] for review in expected_merged_reviews(events)], CORPUS_SCHEMA
    )
    return collect_multiset(
        presence_counts(reviews_df.filter(is_rankable()), TOKENIZER)
    )


def make_feed_df(spark, events):
    return create_small_dataframe(spark, events, SCHEMAS["review_feed"])


@pytest.fixture(params=["small feeds", "large feeds"])
def any_feed_size(request, monkeypatch):
    if request.param == "large feeds":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(updates, "MAX_PIECES", 1)


@pytest.mark.usefixtures("any_feed_size")
def test_merges_overlapping_out_of_order_batches(spark, tmp_path):
    review_table = ReviewTable(spark, str(tmp_path / "reviews"))
    review_table.load(corpus(spark, STORED_REVIEWS))
    count_table = TermCountTable(
        spark, str(tmp_path / "counts"), TOKENIZER, corpus(spark, STORED_REVIEWS)
    )
    for batch in FEED_BATCHES:
        review_table.merge(make_feed_df(spark, batch))
        count_table.merge(make_feed_df(spark, batch))
        if batch is FEED_BATCHES[0]:
            review_table.compact()
    assert_same_rows(review_table.read(), expected_merged_reviews(FEED))
    assert collect_multiset(count_table.read()) == recompute_presence_counts(
        spark, FEED
    )


def test_interrupted_merge_leaves_reviews_readable(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    ReviewTable(spark, path).load(corpus(spark, STORED_REVIEWS))
    inject_failure(monkeypatch, FileSystemClient, "write_text")
    with pytest.raises(Stop):
        ReviewTable(spark, path).merge(make_feed_df(spark, FEED))
    assert_same_rows(ReviewTable(spark, path).read(), expected_merged_reviews([]))
    ReviewTable(spark, path).merge(make_feed_df(spark, FEED))
    assert_same_rows(ReviewTable(spark, path).read(), expected_merged_reviews(FEED))


def test_term_count_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def open_table(tokenizer=TOKENIZER):
        return TermCountTable(
            spark, str(tmp_path), tokenizer, corpus(spark, STORED_REVIEWS)
        )

    inject_failure(monkeypatch, FileSystemClient, "write_text", call=2)
    with pytest.raises(Stop):
        open_table().merge(make_feed_df(spark, FEED))
    assert collect_multiset(open_table().read()) == recompute_presence_counts(spark, [])
    for _ in range(2):
        open_table().merge(make_feed_df(spark, FEED))
    assert collect_multiset(open_table().read()) == recompute_presence_counts(
        spark, FEED
    )
    with pytest.raises(ValueError, match="another tokenizer"):
        open_table(Tokenizer.rank())


def test_unaffected_reviews_are_not_shuffled_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    spark.range(20_000).selectExpr(
        "id AS doc_id", "'Books' AS category", "'plot' AS review_text"
    ).write.parquet(f"{tmp_path}/reviews.parquet")
    stored_df = spark.read.parquet(f"{tmp_path}/reviews.parquet")
    make_feed_df(spark, FEED).write.parquet(f"{tmp_path}/review_feed.parquet")
    suggestions = [
        (doc_id, "writer", "Books", datetime(2024, 1, 1))
        for doc_id in range(0, 20_000, 200)
    ]
    suggestions_df = create_small_dataframe(
        spark, suggestions, SCHEMAS["category_suggestions"]
    )
    suggestions_df.write.parquet(f"{tmp_path}/category_suggestions.parquet")
    review_table = ReviewTable(spark, f"{tmp_path}/table")
    review_table.load(stored_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with capture_shuffle_row_counts(spark) as shuffle_rows_by_stage:
        review_table.merge(make_feed_df(spark, FEED))
        merged_rows = review_table.read().collect()
        event_stream = stream_table(spark, str(tmp_path), "review_feed")
        suggestion_stream = stream_table(spark, str(tmp_path), "category_suggestions")
        run_available_now(
            spark,
            track_top_terms(
                event_stream, TOKENIZER, f"{tmp_path}/terms", stored=stored_df
            ),
        )
        run_available_now(
            spark,
            track_weekly_scores(suggestion_stream, stored_df, f"{tmp_path}/scores"),
        )
    assert 0 < max(shuffle_rows_by_stage) < 1_000
    assert len(merged_rows) == len({*range(20_000), *(event[1] for event in FEED)})
    assert TransactionalTableStore(spark, f"{tmp_path}/scores").read(
        "scores"
    ).first().n_pairs == len(suggestions)
