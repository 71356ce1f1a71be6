"""Synthetic training data for the span model, for users who have no annotations of their own.

Every value is generated from a template, covering PII in many formats and similar-looking non-PII values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.binding import let
from termsieve.llm.span_candidates import passes_luhn

# Pipe-separated values for each template placeholder. L, the Luhn check digit, comes last.
_PLACEHOLDER_VALUES = {
    "#": "|".join("0123456789"),
    "N": "|".join("23456789"),
    "H": "|".join("0123456789abcdef"),
    "O": "|".join(map(str, range(256))),
    "W": "ana|brook|dana|example|harbor|josé|kim|lee|maple|müller|north|o'neil|post|river|sam|studio",
    "T": "com|org|net|edu|de|fr|es|io",
}

# The templates and optional context prefixes for each PII type.
_PII_TEMPLATES = {
    "email": (
        "W@W.T|W.W##@W#.W.T|W_W@W.W.T|W @ W.T|W [at] W [dot] T|W(at)W(dot)T|W[at]W.T|W at W dot T|W.W {at} W.T",
        "contact|email:|write to|send it to|reach me:",
    ),
    "ip": (
        "O.O.O.O|O.O.O.O|O[.]O[.]O[.]O|O.O.O[.]O|2HHH:HHH:HHHH:HHHH:HHHH:HHH:HHHH:HHHH|2HHH:HHH::HHHH:HHH|fe80::HHHH",
        "ip|client address|login from|server|connection from",
    ),
    "card": (
        "4##############L|5### #### #### ###L|4###-####-####-###L|6###.####.####.###L|"
        "37## ###### ####L|34############L",
        "card|visa|credit card number:|charged to|payment with",
    ),
    "phone": (
        "+1 (N##) N##-####|+## ## #### ####|+## ###/#######|(N##) N##-####|N##-N##-####|N##.N##.####|"
        "0N ## ## ## ##|0N# #### ####|0N## ######|0N#/#######|1-800-N##-####",
        "call|phone:|tel.|mobile|fax|reach us on",
    ),
}

# Templates that are labelled as PII only when they follow a PII context prefix.
_AMBIGUOUS_TEMPLATES = {
    "phone": "N#########|N##-####|0N########|N## ### ###|N#######",
    "card": "4###########L|30###########L",
}

_NON_PII_TEMPLATES = (
    "20##-0N-1#|1#.0N.20##|0N/1#/19##|19##-20##|20##-0N-2# 1#:3#:0#|1#:2#:4#|N:1#:3#|"
    "N ### ###|N.###.###|N#.###.###.###|"
    "#.#######|N#.######|N##.#########|$N######|N############|1############|N###############|#### #### #### ####|"
    "978-#-####-####-#|978##########|#-###-#####-#|v#.#.#.#|#.#.#.#.#|#.#.####.###|O.O.N##.9##|HHHH#######HHHHHHHHH|"
    "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|W-########|W#######|W=#########|# # # # # # # #|## ## ## ##|N####-####|"
    "W at W.T|W at W.W|W@N.#|W@#x.png|W at #.##|W @ ##.##|dead::beef|a::b"
)

# Prefixes that mark a value as non-PII, and hard negatives that are non-PII only after such a prefix.
_NON_PII_PREFIXES = "order|invoice|version|release|ISBN|serial|tracking number|total|see section|id|build|part"
_HARD_NEGATIVE_TEMPLATES = (
    "#.#.#.#|#.##.#.#|N##-N##-####|0N########|N#########|4###########L"
)

_TEXT_PREFIXES = (
    "|and then|it was|the|for more|as noted,|und der|de la|(|Thanks.|on Monday"
)
_TEXT_SUFFIXES = "|.|, and then| it was|\nThanks.|)| on Monday| de la"


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate short ``text`` examples annotated with the ``spans`` of the inserted PII.

    One in four examples has two consecutive values, whose digits the candidate patterns can merge into one match.
    """
    row_hashes_df = spark.range(n_examples).select(
        F.xxhash64("id", F.lit(seed)).alias("ticket")
    )
    row_hash = F.col("ticket")
    empty_spans = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    initial = F.struct(
        _choose_by_hash(F.lit(_TEXT_PREFIXES), row_hash).alias("text"),
        empty_spans.alias("spans"),
    )
    value_indices = F.sequence(F.lit(1), F.when(row_hash % 4 == 0, 2).otherwise(1))
    example = F.aggregate(
        value_indices,
        initial,
        lambda acc, i: _append_synthetic_value(acc, F.xxhash64(row_hash, i)),
    )
    examples_df = row_hashes_df.select(row_hash, F.inline(F.array(example)))
    return examples_df.select(
        F.concat("text", _choose_by_hash(F.lit(_TEXT_SUFFIXES), row_hash)).alias(
            "text"
        ),
        "spans",
    )


def _build_weighted_cases() -> Sequence[tuple[str, str, str]]:
    """Return ``(kind, templates, prefixes)`` tuples, repeated by sampling weight. ``kind`` is empty for non-PII."""
    cases = []
    for kind, (templates, prefixes) in _PII_TEMPLATES.items():
        cases += [(kind, templates, prefixes)] * 3 + [(kind, templates, "")] * 4
        cases += [
            (kind, _AMBIGUOUS_TEMPLATES.get(kind, templates), prefixes),
            ("", _AMBIGUOUS_TEMPLATES.get(kind, _NON_PII_TEMPLATES), ""),
        ] * 2
        cases += [("", _NON_PII_TEMPLATES, "")] * 6 + [
            ("", _NON_PII_TEMPLATES, _NON_PII_PREFIXES)
        ] * 2
        cases += [("", _HARD_NEGATIVE_TEMPLATES, _NON_PII_PREFIXES)]
    return cases


def _choose_by_hash(
    alternatives: Column, hash_key: Column, separator: str = r"\|"
) -> Column:
    choices = F.split(alternatives, separator)
    return let(
        choices,
        lambda options: options[F.pmod(F.hash(hash_key, options[0]), F.size(options))],
    )


def _append_synthetic_value(example: Column, hash_key: Column) -> Column:
    def append_value(kind: Column, prefix: Column, value: Column) -> Column:
        text = F.concat_ws(
            " ", F.array_remove(F.array(example["text"], prefix, value), "")
        )
        end = F.length(text)
        span = F.struct(
            kind.alias("kind"), (end - F.length(value)).alias("start"), end.alias("end")
        )
        spans = F.when(kind == "", example["spans"]).otherwise(
            F.concat(example["spans"], F.array(span))
        )
        return F.struct(text.alias("text"), spans.alias("spans"))

    def apply_case(case: Column) -> Column:
        value = _fill_template(_choose_by_hash(case[1], hash_key), hash_key)
        return let(
            value,
            lambda filled: append_value(
                case[0], _choose_by_hash(case[2], hash_key), filled
            ),
        )

    cases_tsv = F.lit("\n".join("\t".join(case) for case in _build_weighted_cases()))
    return let(F.split(_choose_by_hash(cases_tsv, hash_key, "\n"), "\t"), apply_case)


def _fill_template(template: Column, hash_key: Column) -> Column:
    def fill_luhn_digit(value: Column) -> Column:
        candidates = F.transform(
            F.lit(list("0123456789")), lambda digit: F.replace(value, F.lit("L"), digit)
        )
        return F.when(
            value.endswith("L"), F.filter(candidates, passes_luhn)[0]
        ).otherwise(value)

    def fill_placeholder(char: Column, index: Column) -> Column:
        placeholders = F.map_from_arrays(
            F.lit(list(_PLACEHOLDER_VALUES)), F.lit(list(_PLACEHOLDER_VALUES.values()))
        )
        return F.coalesce(
            _choose_by_hash(placeholders[char], F.xxhash64(hash_key, index)), char
        )

    return let(
        F.concat_ws("", F.transform(F.split(template, ""), fill_placeholder)),
        fill_luhn_digit,
    )
