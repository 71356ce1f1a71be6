import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer, abbreviate, format_decimals
from termsieve.operators.tokens import explode_term_frequencies
from termsieve.queries.tokens import fast_tokens, tokenizer_comparison
from termsieve.sources import stopwords
from termsieve.sources.tables import create_small_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows, corpus


def tokenize(spark, tokenizer, texts):
    rows = (
        corpus(spark, [("any", text) for text in texts])
        .select("doc_id", tokenizer.tokens())
        .collect()
    )
    return [tokens for _, tokens in sorted(rows)]


@pytest.mark.parametrize(
    ("text", "rank", "tuned", "fast"),
    [
        ("Don't buy", ["don", "buy"], ["don", "t", "buy"], ["buy"]),
        ("MP3_player", ["mp", "player"], ["mp", "player"], ["mp3_player"]),
        ("Café", ["café"], ["café"], ["caf"]),
        ("<b> w", ["<b>"], ["<b>", "w"], ["b", "w"]),
        ("ab\xa0cd", ["ab", "cd"], ["ab\xa0cd"], ["ab", "cd"]),
        ("ab٣cd", ["ab", "cd"], ["ab٣cd"], ["ab", "cd"]),
        ("🙂 🙂🙂", ["🙂🙂"], ["🙂", "🙂🙂"], []),
        ("ΟΔΟΣ Straße", ["οδος", "straße"], ["οδος", "straße"], ["stra", "e"]),
        ("123 !!!", [], [], ["123"]),
        (None, [], [], []),
    ],
)
def test_profiles_differ_as_documented(spark, text, rank, tuned, fast):
    tokenizers = Tokenizer.rank(), Tokenizer.tuned(), Tokenizer.fast()
    assert [tokenize(spark, tokenizer, [text])[0] for tokenizer in tokenizers] == [
        rank,
        tuned,
        fast,
    ]


@pytest.mark.parametrize("profile", ["rank", "tuned", "fast"])
def test_tokenizer_matches_python_for_all_assigned_code_points(spark, profile):
    characters = map(chr, range(sys.maxunicode))
    words = [
        f"qq{char}zz"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    tokenizer = getattr(Tokenizer, profile)()
    assert tokenize(spark, tokenizer, texts) == [
        brute_force.tokens(profile, text) for text in texts
    ]


def test_removes_stopwords_with_special_characters(spark):
    special_words = [
        "don't",
        "back\\slash",
        "${spark.master}",
        "%_",
        "'",
        "\\",
        "🙂",
        "nul\0",
        '"',
    ]
    assert tokenize(
        spark,
        Tokenizer(r"[^ ]+", frozenset(special_words)),
        [" ".join([*special_words, "kept"])],
    ) == [["kept"]]


def test_term_frequencies_count_all_tokens(spark):
    texts = ["", "b a b", "x", "la " * 50_000 + "fin"]
    counts_df = explode_term_frequencies(
        corpus(spark, [("any", text) for text in texts]), Tokenizer.tuned().tokens()
    )
    expected = [(1, "a", 1), (1, "b", 2), (2, "x", 1), (3, "fin", 1), (3, "la", 50_000)]
    assert_same_rows(counts_df.select("doc_id", "term", "tf"), expected)


def test_stopwords_are_stripped_and_lowercased(spark, tmp_path):
    (tmp_path / "stop.txt").write_bytes(
        "The\n\tthe \n\nIS\r\n\xa0Groß　\nsort of".encode()
    )
    assert stopwords.read_stopwords(spark, str(tmp_path / "stop.txt")) == {
        "the",
        "is",
        "groß",
        "sort of",
    }


def test_rejects_oversized_stopword_list(spark, monkeypatch):
    monkeypatch.setattr(stopwords, "MAX_STOPWORDS", 2)
    with pytest.raises(ValueError, match="stop list"):
        stopwords.collect_stopwords(
            create_small_dataframe(spark, zip("abc"), "line string")
        )


def test_format_decimals_matches_python_formatting(spark):
    numbers = [0.0, 0.0078125, 0.0234375, 56 / 15, 1e-9, 123456789012.5]
    formatted_df = create_small_dataframe(spark, zip(numbers), "x double").select(
        "x", format_decimals(F.col("x"), 6)
    )
    assert dict(formatted_df.collect()) == {
        number: f"{number:.6f}" for number in numbers
    }


def test_abbreviation_counts_code_points(spark):
    texts_df = create_small_dataframe(
        spark, zip(["🙂" * 5, "🙂" * 6, None]), "text string"
    )
    assert_same_rows(
        texts_df.select(abbreviate(F.col("text"), 5)), zip(["🙂" * 5, "🙂🙂...", None])
    )
