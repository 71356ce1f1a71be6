"""Tokenizers as column expressions.

There are three profiles, and they deliberately differ:

``rank``
    For term ranking. Splits on Unicode whitespace, Unicode digits and the
    delimiter symbols; drops one-character tokens.
``tuned``
    For the tuned classifier. Splits on ASCII whitespace, ASCII digits and the
    delimiter symbols; keeps one-character tokens.
``fast``
    For the fixed-parameter classifier. Keeps runs of ASCII word characters and
    uses Spark's English stop word list.
"""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are never empty, so the empty string serves as a sentinel term that occurs once in every
# review. Counting it with the real terms yields corpus and category sizes in the same pass.
ANY_TERM = ""

# The symbols that delimit tokens. All others, such as < > ^ and |, stay inside tokens.
DELIMITERS = "()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/"

# The contents of Java character classes. The three explicit digit ranges are newer
# than Java 17's Unicode tables.
_SYMBOLS = "".join(f"\\{symbol}" for symbol in DELIMITERS)
_ASCII_SPACES_AND_DIGITS = r" \t\n\x0b\f\r0123456789"
_UNICODE_SPACES = r"\p{Z}\t-\r\x1c-\x1f\x85"
_UNICODE_DIGITS = r"\p{Nd}\x{11f50}-\x{11f59}\x{16ac0}-\x{16ac9}\x{1e4f0}-\x{1e4f9}"

_TUNED_PATTERN = f"[^{_ASCII_SPACES_AND_DIGITS}{_SYMBOLS}]+"
_FAST_PATTERN = r"\w+"

# Matching these patterns is equivalent to splitting on UTF-8 byte sequences that include all ASCII whitespace.
_DELIMITERS_BY_PATTERN = {
    _TUNED_PATTERN: tuple(
        delimiter.encode()
        for delimiter in string.whitespace + string.digits + DELIMITERS
    ),
    _FAST_PATTERN: tuple(re.findall(rb"\W", bytes(range(256)))),
}


@dataclass(frozen=True)
class Tokenizer:
    """Lowercases text, extracts the matches of ``pattern`` and drops ``stopwords``.

    The pattern is a Java regular expression whose matches must be non-empty and contain no line feeds.
    """

    pattern: str
    stopwords: frozenset[str] = frozenset()

    @classmethod
    def rank(cls, stopwords: Iterable[str] = ()) -> "Tokenizer":
        # Matching a-z first avoids the slower Unicode lookups for most characters.
        token_char = f"[[a-z][^{_UNICODE_SPACES}{_UNICODE_DIGITS}{_SYMBOLS}]]"
        return cls(token_char + "{2,}", frozenset(stopwords))

    @classmethod
    def tuned(cls, stopwords: Iterable[str] = ()) -> "Tokenizer":
        return cls(_TUNED_PATTERN, frozenset(stopwords))

    @classmethod
    def fast(cls) -> "Tokenizer":
        return cls(
            _FAST_PATTERN, frozenset(StopWordsRemover.loadDefaultStopWords("english"))
        )

    @classmethod
    def from_dict(cls, config: dict) -> "Tokenizer":
        return cls(config["pattern"], frozenset(config["stopwords"]))

    def to_dict(self) -> dict:
        return {"pattern": self.pattern, "stopwords": sorted(self.stopwords)}

    @property
    def gaps(self) -> tuple[bytes, ...]:
        """The byte delimiters that split :func:`lowercase_text` output into tokens; empty if the regex is required."""
        return _DELIMITERS_BY_PATTERN.get(self.pattern, ())

    def words(self, text: Column | str = "review_text") -> Column:
        """Return all tokens in order, including stop words. Null text yields an empty array."""
        return F.regexp_extract_all(lowercase_text(text), F.lit(self.pattern), 0)

    def tokens(self, text: Column | str = "review_text") -> Column:
        """Return the tokens with stop words removed, preserving order and duplicates."""
        return F.call_function(
            "filter", self.words(text), F.expr(f"word -> NOT {self._is_listed('word')}")
        )

    def removed_words(self, text: Column | str = "review_text") -> Column:
        """Return the tokens that are stop words."""
        return F.call_function(
            "filter", self.words(text), F.expr(f"word -> {self._is_listed('word')}")
        )

    def is_stopword(self, column: str) -> Column:
        """Return whether ``column`` is a stop word. Intended for exploded tokens, where the check uses codegen."""
        return F.expr(self._is_listed(column))

    def _is_listed(self, word_sql: str) -> str:
        # As SQL text the list needs one JVM call; ``isin`` makes several per word.
        stopwords_sql = ", ".join(
            map(string_literal, sorted(self.stopwords - {ANY_TERM}))
        )
        return f"{word_sql} IN ({stopwords_sql})" if stopwords_sql else "false"


def lowercase_text(text: Column | str = "review_text") -> Column:
    """Lowercase text for tokenization, treating null as the empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def string_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    # Escape the dollar sign too, since it could trigger variable substitution in the SQL parser.
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def strip_spaces(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only the ASCII space."""
    return F.regexp_replace(text, rf"\A[{_UNICODE_SPACES}]+|[{_UNICODE_SPACES}]+\z", "")


def abbreviate(text: Column, width: int) -> Column:
    """Truncate text to ``width`` code points for display, ending with an ellipsis if truncated."""
    truncated = F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    return F.when(F.length(text) > width, truncated).otherwise(text)


def format_decimals(number: Column, decimals: int) -> Column:
    """Format a number with half-even rounding; ``format_string`` rounds half up."""
    return F.call_function("format_number", number, F.lit("0." + "0" * decimals))
