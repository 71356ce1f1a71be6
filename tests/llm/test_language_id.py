"""Test the language mixture model on three synthetic languages and on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from termsieve.llm import language_id, queries
from termsieve.llm.language_id import LanguageMixture
from termsieve.llm.tables import read_table
from termsieve.sources.tables import create_small_dataframe
from tests.llm import corpora


def training_docs(spark):
    rng = random.Random(5)
    rows = [
        (lang, corpora.generate_text(rng, 200, lang))
        for lang in corpora.SYLLABLES
        for _ in range(20)
    ]
    return create_small_dataframe(
        spark, [*rows, (None, "ignored"), ("aa", None)], "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageMixture.fit(training_docs(spark))


def test_detects_languages_and_their_proportions(spark, model):
    rng = random.Random(6)
    word_counts_per_doc = [
        {"aa": 300},
        {"bb": 3},
        {"aa": 300, "bb": 60},
        {"cc": 200, "bb": 100, "aa": 50},
    ]
    segments_per_doc = [
        {lang: corpora.generate_text(rng, n, lang) for lang, n in word_counts.items()}
        for word_counts in word_counts_per_doc
    ]
    texts = [" ".join(segments.values()).upper() for segments in segments_per_doc]
    for segments, row in zip(
        segments_per_doc,
        model.predict(corpora.make_documents(spark, texts)).orderBy("doc_id").collect(),
    ):
        proportions = {
            lang: len(segment.encode()) / len(row.text.encode())
            for lang, segment in segments.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert row.lang_pred == next(iter(segments)) and row.score == pytest.approx(
            max(proportions.values()), abs=0.03
        )


def test_single_foreign_word_does_not_add_language(spark, model):
    rng = random.Random(7)
    text = f"{corpora.generate_text(rng, 200)} ungber {corpora.generate_text(rng, 200)}"
    assert dict(
        model.predict(corpora.make_documents(spark, [text])).first().languages
    ) == {"aa": 1.0}


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageMixture.fit(
        create_small_dataframe(
            spark, [("y", "same"), ("x", "same")], "lang string, text string"
        )
    )
    row = tied_model.predict(corpora.make_documents(spark, ["same"])).first()
    assert (row.lang_pred, row.score) == ("x", 0.5)


def test_query_is_accurate_on_held_out_documents(spark, typical_dir):
    held_out_df = queries.document_languages(spark, typical_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_table(spark, typical_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_edge_case_predictions_are_independent_of_partitioning(spark, model):
    docs = corpora.make_edge_case_documents(spark)
    partitioned_rows, coalesced_rows = (
        model.predict(df).collect() for df in (docs, docs.coalesce(1))
    )
    assert partitioned_rows == coalesced_rows
    for row in partitioned_rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (corpora.SYLLABLES if has_letter else ["und"])
        assert (
            0 < row.score <= 1 if has_letter else (row.score, row.languages) == (0, [])
        )


def test_handles_empty_tables(spark, model):
    assert model.predict(corpora.make_empty_documents(spark)).isEmpty()
    untrained_model = LanguageMixture.fit(corpora.make_empty_documents(spark))
    assert {
        row.lang_pred
        for row in untrained_model.predict(
            corpora.make_edge_case_documents(spark)
        ).collect()
    } == {"und"}


def test_fit_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="2 languages"):
        LanguageMixture.fit(training_docs(spark))
