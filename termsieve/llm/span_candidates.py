"""Spark SQL expressions that find PII spans and candidate spans in text and compute their features.

A span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. All patterns are possessive
or bounded and match only from the start of a run, so long alphanumeric runs take linear time and constant stack space.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termsieve.functions.binding import let
from termsieve.llm.columns import prefix_scan

PII_TYPES = ("email", "ip", "card", "phone")

# Strict patterns: a match that passes validation is PII regardless of context.
_STRICT_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_STRICT_NUMBERS = (
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# High-recall patterns, which produce many false positives and overlapping matches.
_AT = r"(?:@ ?|[\[({]at[\])}] ?|(?<= )at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_LOCAL = r"[\p{L}0-9._%+'-]"
_LABEL = r"[\p{L}0-9-]++"
_LOOSE_EMAIL = rf"(?i)(?<!{_LOCAL}){_LOCAL}++ ?{_AT}{_LABEL}(?:{_DOT}{_LABEL})++"
_EMAIL_PREFILTER = rf"(?i)[@ \[({{](?:(?<=@)|at[ \])}}]) ?{_LABEL}{_DOT}{_LABEL}"
_IPV6 = r"(?<![0-9A-Za-z:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![0-9A-Za-z])"
_LOOSE_NUMBERS = (
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"),
    (
        "card",
        r"(?<![0-9])[3-6][0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    ("phone", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    (
        "phone",
        r"(?<![0-9])(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
)

# Keywords shortly before a span that indicate its PII type, and keywords that indicate it is not PII.
_CONTEXT_KEYWORDS = {
    "email": "contact|e-?mail|mail|reach|send|write|correo|courriel",
    "ip": "address|client|connection|host|ip|logged|login|server",
    "card": "amex|card|charged?|credit|debit|mastercard|pay|payment|visa|carte|karte|tarjeta",
    "phone": "call|cell|dial|fax|mobile|phone|reach|ring|tel|telephone|whatsapp|telefon|teléfono|téléphone",
}
_NEGATIVE_KEYWORDS = "build|id|invoice|isbn|look|order|part|ref|release|section|see|serial|sku|total|tracking|version|visit"

_DATE = r"^(?:(?:19|20)[0-9]{2}[ ./-]+(?:[01]?[0-9][./-]|(?:19|20)[0-9]{2})|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20))"
_CONTEXT_CHARACTERS = 32
_MAX_FEATURE = 40


def strict_spans(text: Column) -> Column:
    """Return the leftmost matches of each strict pattern that pass validation, ordered by kind and then start."""
    email_spans = _find_matches(
        _prefilter_text(text.contains("@"), text), "email", _STRICT_EMAIL
    )
    return F.transform(
        F.filter(
            F.concat(email_spans, _find_numeric_matches(text, _STRICT_NUMBERS)),
            _is_valid,
        ),
        bare_span,
    )


def candidate_spans(text: Column) -> Column:
    """Return the high-recall matches, each with its ``value`` and the context ``before`` and ``after`` it."""
    return F.concat(
        _find_matches(
            _prefilter_text(text.rlike(_EMAIL_PREFILTER), text), "email", _LOOSE_EMAIL
        ),
        _find_matches(_prefilter_text(text.contains(":"), text), "ip", _IPV6),
        _find_numeric_matches(text, _LOOSE_NUMBERS),
    )


def _prefilter_text(could_match: Column, text: Column) -> Column:
    """Replace text that cannot match with an empty string, to avoid running the full regex on it."""
    return F.when(could_match, text).otherwise("")


def _find_numeric_matches(text: Column, formats: Sequence[tuple[str, str]]) -> Column:
    with_digits = _prefilter_text(text.rlike("[0-9]"), text)
    return let(
        with_digits,
        lambda filtered: F.concat(
            *(_find_matches(filtered, *entry) for entry in formats)
        ),
    )


def bare_span(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return a span for each match, deriving offsets from the lengths of the matches and the gaps between them."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda left, right: left + right), build_span
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0)


def passes_luhn(value: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return (
        F.aggregate(
            F.transform(digits, to_luhn_value), F.lit(0), lambda acc, digit: acc + digit
        )
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(_extract_numbers(value), lambda octet: octet.cast("double") <= 255)


def _is_valid(span: Column) -> Column:
    kind = span["kind"]
    value = span["value"]
    n_digits = F.length(_extract_digits(span["value"]))
    return (
        F.when(kind == "ip", _has_valid_octets(value))
        .when(kind == "card", n_digits.between(16, 19) & passes_luhn(value))
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(True)
    )


def pii_type_index(span: Column) -> Column:
    return (F.array_position(F.lit(list(PII_TYPES)), span["kind"]) - 1).cast("int")


def span_features(span: Column) -> Column:
    """Return a candidate's format and context features as small integers. The first is its PII type index."""
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)\b(?:{keywords})\b")

    format_features = [
        F.length(value),
        F.length(_extract_digits(value)),
        F.size(_extract_numbers(value)),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "^[0-9]*", 0)),
        F.left(_extract_digits(value), F.lit(1)).try_cast("int"),
        *(
            F.regexp_count(value, F.lit(separator))
            for separator in (" ", r"\.", "-", ":", "@", r"[\[({]")
        ),
        value.startswith("+"),
        value.contains("::"),
        value.rlike(r"(?i)\bdot\b"),
        value.rlike(r"(?i)\b(?:com|edu|gov|info|net|org|[a-z]{2})$"),
        value.rlike(_DATE),
        passes_luhn(value),
        _has_valid_octets(value),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(span["kind"] == kind, is_preceded_by(keywords))
                for kind, keywords in _CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NEGATIVE_KEYWORDS),
        before.rlike(r"[\p{L}_#/=-]\z"),
        before.rlike(r"[0-9][ ,.:-]\z"),
        before.rlike(r"\p{Sc} ?\z"),
        after.rlike(r"^[\p{L}_%]"),
        after.rlike(r"^[ ,.:-][0-9]"),
    ]
    features = F.array(
        *(
            feature.cast("int")
            for feature in [pii_type_index(span), *format_features, *context_features]
        )
    )
    return F.transform(
        features, lambda feature: F.least(F.zeroifnull(feature), F.lit(_MAX_FEATURE))
    )
