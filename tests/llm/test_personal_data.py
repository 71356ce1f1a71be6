"""Tests for PII span detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsieve.llm import queries, span_candidates
from termsieve.llm.boosting import BoostedTrees
from termsieve.llm.personal_data import SpanModel
from termsieve.llm.span_candidates import PII_TYPES
from termsieve.llm.span_examples import generate_synthetic_examples
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    collect_multiset,
    physical_plan,
    read_table_rows,
)
from tests.llm import corpora


def strict_spans(text):
    def reversed_digits(value):
        return [int(digit) for digit in reversed(value) if digit.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(reversed_digits(value))
            )
            % 10
            == 0
        )

    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(reversed_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    candidates = (
        (pii_type, is_valid, m)
        for pii_type, (pattern, is_valid) in formats.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, is_valid, match in candidates
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.fit(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in model.redact(corpora.make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_query_output_includes_all_strict_spans(spark, typical_dir):
    result = queries.personal_data_spans(spark, typical_dir)
    expected = []
    spans_by_doc = dict(result.select("doc_id", "spans").collect())
    for row in read_table_rows(typical_dir, "documents"):
        spans = [":".join(map(str, span)) for span in strict_spans(row["text"])]
        counts = (
            sum(span.startswith(pii_type) for span in spans) for pii_type in PII_TYPES
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
            )
        )
        assert set(spans) <= set(spans_by_doc[row["doc_id"]].split(","))
        assert spans or not spans_by_doc[row["doc_id"]]
    assert_same_rows(result.drop("spans"), expected)


def test_strict_spans_match_reference_regexes_on_random_text(spark, model):
    rng = random.Random(3)
    fragments = "a|b.c|@|a@b.c|.|.|-|+|_| |(|)|1|25|256|0007|1.2|3.4.5|+1 |555-0142|4111 1111 1111 1111|😀|é|\n".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for row in model.find(corpora.make_documents(spark, texts)).collect():
        spans = list(map(tuple, row.spans))
        assert list(map(tuple, row.strict_spans)) == strict_spans(row.text)
        assert set(strict_spans(row.text)) <= set(spans)
        assert spans == sorted(
            set(spans), key=lambda span: (PII_TYPES.index(span[0]), span)
        )


def test_email_prefilter_has_no_false_negatives(spark):
    rng = random.Random(12)
    fragments = (
        "kim|é|org| |@| at | AT |at|[at]|(at)|{at}|.|.org| dot |[dot]|(.)|[|)".split(
            "|"
        )
    )
    docs = corpora.make_documents(
        spark, ["".join(rng.choices(fragments, k=9)) for _ in range(20_000)]
    )
    matches = docs.where(F.col("text").rlike(span_candidates._LOOSE_EMAIL))
    matches = collect_multiset(
        matches.select(F.col("text").rlike(span_candidates._EMAIL_PREFILTER))
    )
    assert matches.keys() == {(True,)} and matches.total() > 500


def test_redacts_non_strict_spans_based_on_format_and_context(spark, model):
    expected_redactions = {
        "Write to jane [at] example [dot] org today.": "Write to [EMAIL] today.",
        "\ufeff😀 josé@exämple.org\ufeff": "\ufeff😀 [EMAIL]\ufeff",
        "Call 555-0142 now": "Call [PHONE] now",
        "(415) 555-0132 is ours": "[PHONE] is ours",
        "Charged 3782 822463 10005.": "Charged [CARD].",
        "from 2001:db8::8a2e:7334 and 192.0.2.7": "from [IP] and [IP]",
        "+1 192.0.2.77": "[PHONE]",
    }
    non_pii_texts = [
        "Order 555-0142 left on 2021-03-14 at 12:30:45.",
        "ISBN 978-3-1614-8410-0",
    ]
    non_pii_texts += ["pi is 3.14159265", "look at example.com"]
    assert redact_texts(spark, model, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    rows = model.find(
        generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
            "spans", "truth"
        )
    ).collect()
    precision_hits = [
        span in row.truth
        for row in rows
        for span in row.spans
        if span not in row.strict_spans
    ]
    recall_hits = [
        span in row.spans
        for row in rows
        for span in row.truth
        if span not in row.strict_spans
    ]
    assert np.mean(precision_hits) > 0.9 and np.mean(recall_hits) > 0.85


def test_boosted_tree_margins_match_in_numpy_and_sql(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 2) != (features[:, 2] > 1)
    trees = BoostedTrees.fit(
        features, np.ones(400), labels, n_trees=10, depth=2, rate=0.5
    )
    assert ((trees.margins(features) > 0) == labels).all()
    sql_margins = (
        create_small_dataframe(spark, zip(features.tolist()), "x array<int>")
        .select(trees.margin(F.col("x")))
        .collect()
    )
    assert [margin for (margin,) in sql_margins] == pytest.approx(
        trees.margins(features)
    )


def test_redacts_text_with_many_spans(spark, model):
    assert redact_texts(spark, model, ["é a@b.example; " * 8_000]) == [
        "é [EMAIL]; " * 8_000
    ]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    docs = corpora.make_edge_case_documents(spark)
    assert model.redact(docs).columns == docs.columns and collect_multiset(
        model.redact(docs)
    ) == collect_multiset(docs)
    assert [row.spans for row in model.find(docs).collect()] == [[]] * len(
        corpora.make_edge_case_rows()
    )
    assert model.find(corpora.make_empty_documents(spark)).isEmpty()
    untrained_model = SpanModel.fit(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_model, ["a@b.example, call 555-0142"]) == [
        "[EMAIL], call 555-0142"
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, model):
    plan = physical_plan(
        model.redact(model.find(corpora.make_edge_case_documents(spark)))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
