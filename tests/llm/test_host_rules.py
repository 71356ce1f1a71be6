"""Test quality rule metrics and host-level filtering, using synthetic host names."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsieve.llm import joins, queries
from termsieve.llm.host_rules import (
    extract_domain,
    host_failure_rates,
    apply_host_rules,
)
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, collect_multiset, physical_plan
from tests.llm import corpora


def count_repeated_ngram_words(words):
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    corpora.assert_matches_sql(
        queries.host_quality_rules(spark, corpus_dir),
        queries.TEXT_COUNTS_SQL,
        corpus_dir,
    )


def test_overlapping_repeated_ngrams_count_each_word_once(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.choices(["a", "b", "A"], [6, 3, 1], k=rng.randint(0, 30)))
        for _ in range(500)
    ]
    result_df = apply_host_rules(corpora.make_documents(spark, texts), F.lit("host"))
    expected = [
        (doc_id, count_repeated_ngram_words(text.split()))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "n_repeat_words"), expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_rejects_host_only_with_sufficient_sample_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    good_text = corpora.generate_text(random.Random(9), 30)
    bad_text = good_text.replace(" ", "### ")
    hosts = {
        "https://WWW.spam.example/a": (40, 360),
        "http://tiny.example": (1, 2),
        None: (5, 50),
    }
    hosts |= {f"site{i}": (18, 2) for i in range(30)}
    rows = [
        (0, text, url)
        for url, (n_good, n_bad) in hosts.items()
        for text in [good_text] * n_good + [bad_text] * n_bad
    ]
    result_df = apply_host_rules(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, url string"),
        extract_domain("url"),
    )
    assert result_df.count() == len(rows)
    assert collect_multiset(result_df.where("NOT kept").select("host")) == {
        ("spam.example",): 400
    }


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(2, 8, 2000)
    rows = [
        (str(host), bool(rng.random() < rate))
        for host, rate in enumerate(rates)
        for _ in range(10)
    ]
    for row in host_failure_rates(
        create_small_dataframe(spark, rows, "host string, failed boolean")
    ).collect():
        assert row.host_failure_rate == pytest.approx((row.n_failed + 2) / 20, abs=0.03)


def test_handles_edge_case_rows_and_empty_table(spark):
    result_df = apply_host_rules(
        corpora.make_edge_case_documents(spark), F.col("source")
    )
    expected = []
    for doc_id, text, *_ in corpora.make_edge_case_rows():
        words = corpora.words(text)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) < 10
                or 100 * count_repeated_ngram_words(words) > 20 * len(words),
            )
        )
    assert_same_rows(result_df.select("doc_id", "n_words", "base_failed"), expected)
    assert result_df.where(
        "kept IS NULL OR kept AND base_failed OR host IS NULL AND host_rejected"
    ).isEmpty()
    assert result_df.where("(host IS NULL) <> (host_failure_rate IS NULL)").isEmpty()
    assert apply_host_rules(
        corpora.make_empty_documents(spark), F.col("source")
    ).isEmpty()
