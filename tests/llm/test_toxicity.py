"""Tests for the clause grammar and supervised toxicity model. All insults and threats are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from termsieve.llm import queries
from termsieve.llm.clause_grammar import ClauseMatcher, Transducer
from termsieve.llm.tables import read_table
from termsieve.llm.toxicity import THRESHOLD, ToxicityModel
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import collect_multiset
from tests.llm import corpora

LABELS_SCHEMA = "doc_id bigint, toxic int"


def predict_toxic_flags(spark, model, texts):
    return [
        row.score >= THRESHOLD
        for row in model.score(corpora.make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize(
    "text, patterns",
    [
        ("What an IDIOT", ["insult"]),
        ("You are an idiot", ["insult targeted"]),
        ("You aren't an idiot", ["insult negated targeted"]),
        ("No, idiot", ["insult"]),
        ("It is not late. Stupid, stupid moron! Idiot?", ["insult", "insult"]),
        ("She said you were a moron", ["insult reported targeted"]),
        ('The sign read "Stop. Idiot." Idiot.', ["insult reported", "insult"]),
        ("I will kill you", ["threat targeted"]),
        ("I will never hurt you", ["threat negated targeted"]),
        ("Kill the process", ["violent"]),
        ("A skill beats idiotproof tools", []),
    ],
)
def test_clauses_are_matched_in_context(text, patterns):
    assert [
        " ".join(pattern) for pattern, _ in ClauseMatcher({}).clauses(text)
    ] == patterns


def test_composition_chains_outputs_and_multiplies_weights():
    counting_transducer = Transducer(
        0, lambda state, symbol: (state + 1, (*symbol, str(state)), 2.0)
    )
    reversing_transducer = Transducer(
        None, lambda state, symbol: (state, symbol[::-1], 0.25)
    )
    assert counting_transducer.compose(reversing_transducer).arc((7, None), ("a",)) == (
        (8, None),
        ("7", "a"),
        0.5,
    )


def test_grammar_detects_toxicity_without_labels(spark):
    texts = [
        "You idiot.",
        "I will kill you.",
        "You are not an idiot.",
        "He said you are an idiot.",
        "Kill it.",
        "Hi",
    ]
    model = ToxicityModel.fit(
        corpora.make_empty_documents(spark),
        create_small_dataframe(spark, [], LABELS_SCHEMA),
    )
    assert model == ToxicityModel()
    assert predict_toxic_flags(spark, model, texts) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_learns_new_insults_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(4)
    clean_texts = [
        corpora.generate_text(rng, 50) + " a dumb terminal" * (n % 4 == 0)
        for n in range(400)
    ]
    toxic_texts = [
        f"{corpora.generate_text(rng, 25)} zorbl{corpora.generate_text(rng, 25)}"
        for _ in range(30)
    ]
    toxic_texts += [
        f"{corpora.generate_text(rng, 40)} zorblat quince marmalade" for _ in range(30)
    ]
    labels = create_small_dataframe(
        spark,
        [(i, int(i >= 400)) for i in range(460)] + [(0, None), (None, 1), (1, 7)],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(
        corpora.make_documents(spark, clean_texts + toxic_texts), labels
    )
    assert predict_toxic_flags(
        spark, model, ["such zorblings", "quince marmalade", "your dumb terminal"]
    ) == [True, False, False]


def fit_model_on_phrases(spark, clean_phrases, toxic_phrases):
    """Fit a toxicity model on documents that embed each phrase in synthetic text."""
    rng = random.Random(5)
    texts = [
        f"{corpora.generate_text(rng, 25)} {phrase} {corpora.generate_text(rng, 25)}"
        for phrase in clean_phrases + toxic_phrases
    ]
    labels = create_small_dataframe(
        spark,
        [(i, int(i >= len(clean_phrases))) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    return ToxicityModel.fit(corpora.make_documents(spark, texts), labels)


def test_benign_words_sharing_a_prefix_with_insults_are_not_flagged(spark):
    variants = [f"zorbl{suffix}" for suffix in ("at", "ed", "er", "ish", "oid", "y")]
    model = fit_model_on_phrases(
        spark,
        [""] * 300 + ["zorblume"] * 100,
        ["pathetic", "worthless"] * 15 + variants * 5,
    )
    texts = ["pathetic", "a path worth taking", "zorblings", "zorblume"]
    assert predict_toxic_flags(spark, model, texts) == [True, False, True, False]


def test_ambiguous_words_are_flagged_only_in_combination(spark):
    rng = random.Random(6)
    variants = [f"zorbl{a}{b}" for a in "aeiou" for b in "dgkmt"]
    toxic_phrases = [
        f" {corpora.generate_text(rng, 1)} ".join(rng.sample(variants, 4))
        for _ in range(50)
    ]
    model = fit_model_on_phrases(
        spark, [""] * 400 + rng.choices(variants, k=40), toxic_phrases
    )
    texts = ["zorblad", "zorblad!\n" * 50, "zorblad zorbleg zorblik zorblom"]
    assert model.sharpness > 1
    assert predict_toxic_flags(spark, model, texts) == [False, False, True]


def test_clause_weights_sum_distinct_matches_and_ignore_duplicates():
    def get_clause_weights(text):
        return [weight for _, weight in ClauseMatcher({}).clauses(text)]

    assert get_clause_weights("Stupid moron") == pytest.approx([1.4])
    assert get_clause_weights(
        "Stupid, stupid. Stupid! You are stupid."
    ) == pytest.approx([0.7, 2.1])


def test_query_has_high_held_out_f1_without_label_leakage(spark, typical_dir):
    result = queries.toxicity_scores(spark, typical_dir).filter("held_out")
    confusion = collect_multiset(
        result.join(read_table(spark, typical_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )
    assert result.join(queries.training_labels(spark, typical_dir), "doc_id").isEmpty()


@pytest.mark.parametrize("label", ["1", "doc_id % 2"])
def test_handles_edge_case_rows_and_empty_table(spark, label):
    docs = corpora.make_edge_case_documents(spark)
    model = ToxicityModel.fit(
        docs, docs.select("doc_id", F.expr(label).alias("toxic")), max_rows=10
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert len(set(scores)) == 1 and 0 < scores[0] < THRESHOLD
    assert collect_multiset(model.drop_toxic(docs)) == collect_multiset(docs)
    assert model.score(corpora.make_empty_documents(spark)).isEmpty()
