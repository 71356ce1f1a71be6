"""Tests that token counts match the tokenizer libraries and that caching avoids re-encoding."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termsieve.llm import joins, queries, token_counts
from termsieve.llm.token_counts import CountCache, Vocabulary, count_tokens
from termsieve.plans import joins as plain_joins
from tests.helpers import assert_same_rows, inject_failure, read_table_rows
from tests.llm import corpora


def expected_counts(vocabulary, rows):
    texts = [text or "" for _, text, *_ in rows]
    if vocabulary.library == "tokenizers":
        encodings = Tokenizer.from_buffer(vocabulary.content).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encodings = SentencePieceProcessor(model_proto=vocabulary.content).encode(texts)
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


def test_query_matches_tokenizer_library(spark, typical_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(typical_dir, "documents")
    ]
    expected = [
        (*row, row[2] > 1024)
        for row in expected_counts(Vocabulary.read(queries.TOKENIZER), rows)
    ]
    assert_same_rows(queries.token_counts(spark, typical_dir), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_library_for_whitespace_and_special_tokens(spark, tmp_path, name):
    rng = random.Random(10)
    vocabulary = Vocabulary.read(name)
    fragments = [
        *"   \n\t\r\x1c\x85\u00a0\u180e\u2028\u3000",
        "'s",
        "'",
        "the",
        "É",
        "12",
        "!",
        "😀",
    ]
    fragments += ["<|endoftext|>", "<s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(2000)]
    counts = count_tokens(
        corpora.make_documents(spark, texts), CountCache(str(tmp_path), vocabulary)
    )
    assert_same_rows(counts, expected_counts(vocabulary, list(enumerate(texts))))


def test_plain_words_are_tokenized_once_regardless_of_trailing_punctuation(monkeypatch):
    tokenizer_json = Vocabulary.read(queries.TOKENIZER).content
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer_spy = Mock(wraps=tokenizer, model=Mock(wraps=tokenizer.model))
    monkeypatch.setattr(
        token_counts, "Tokenizer", Mock(from_buffer=lambda _: tokenizer_spy)
    )
    count_batch = token_counts._load_json_counter(tokenizer_json)
    for text in ("tea, café, café. café чай", "tea. чай, isn't"):
        assert list(count_batch(pa.array([text]))) == [len(tokenizer.encode(text))]
    assert tokenizer_spy.model.tokenize.call_count == 3
    encoded_pieces = [
        piece
        for call in tokenizer_spy.encode_batch_fast.mock_calls
        for piece in call.args[0]
    ]
    assert sorted(encoded_pieces) == ["", " isn't", ",", "."]


@pytest.mark.parametrize("added", [[], ["?!", "<é>"], ["he", "e."]])
def test_counts_match_library_for_unicode_scripts_and_added_tokens(monkeypatch, added):
    monkeypatch.setattr(token_counts, "_MAX_KNOWN_PIECES", 5_000)
    rng = random.Random(11)
    tokenizer = Tokenizer.from_buffer(Vocabulary.read(queries.TOKENIZER).content)
    tokenizer.add_tokens(added)
    # Build synthetic test texts from random fragments.
    fragments = [
        *"     \n\t\0.,?!_'²ßя中\u0301\u00a0",
        "s",
        "ll",
        "the",
        "é",
        "7",
        "<é>",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(10_000)
    ]
    texts += [f"{c} the{c} {c}s. a{c}  {c}" for c in map(chr, range(0x3100))]
    count_batch = token_counts._load_json_counter(tokenizer.to_str().encode())
    counts = [
        n
        for start in range(0, len(texts), 3000)
        for n in count_batch(pa.array(texts)[start : start + 3000])
    ]
    assert counts == [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch
):
    cache = CountCache(str(tmp_path), Vocabulary.read(queries.TOKENIZER))
    count_tokens(
        corpora.make_documents(spark, ["one", "one", "two words", None, ""]), cache
    )
    assert cache.entries(spark).count() == 3
    count_tokens(
        corpora.make_documents(spark, ["ONE", "And three more"]),
        cache,
        normalise=F.lower,
    )
    assert cache.entries(spark).count() == 4

    inject_failure(monkeypatch, CountCache, "add")
    assert_same_rows(
        count_tokens(corpora.make_documents(spark, ["and three more", "one"]), cache),
        [(0, 14, 3), (1, 3, 1)],
    )
    modified_vocabulary = Vocabulary("tokenizers", cache.vocabulary.content + b"\n")
    assert CountCache(str(tmp_path), modified_vocabulary).entries(spark).isEmpty()


def test_handles_edge_case_rows_and_empty_table_without_broadcast_joins(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 8)
    monkeypatch.setattr(plain_joins, "MAX_BROADCAST_ROWS", 0)
    cache = CountCache(str(tmp_path), Vocabulary.read(queries.TOKENIZER))
    assert count_tokens(corpora.make_empty_documents(spark), cache).isEmpty()
    counts = count_tokens(corpora.make_edge_case_documents(spark), cache)
    assert_same_rows(
        counts, expected_counts(cache.vocabulary, corpora.make_edge_case_rows())
    )
