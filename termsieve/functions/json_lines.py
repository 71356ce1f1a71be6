"""Strict parsing of one JSON object per line, with no limit on line length.

Spark's JSON functions stop reading after the first value, so they would accept two concatenated
records and silently drop the second. To detect this, each line is parsed as the first element of
``[<line>,<sentinel>]``, where the sentinel holds a hash of the line. The sentinel is recovered only if
the line has no trailing content. Spark's parser treats a line nested 1,000 levels deep as malformed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termsieve.functions.binding import let

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# Java regexes for JSON whitespace and for the contents of a string literal.
_SPACE = r"[ \t\n\r]*+"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

# Matches an array, object or number that the parser reserialized when reading it as a string.
_RESERIALIZED_PATTERN = r'\A(?:[\[{]|-?[0-9][0-9.E-]*+\z|"-?Infinity"\z)'


def _parse_single_object(line: Column, schema: str, sentinel_key: str) -> Column:
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit("["), line, F.lit(f',{{"{sentinel_key}":"'), sentinel, F.lit('"}]')
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)[sentinel_key] == sentinel),
            F.get(values, 0),
        )

    return let(
        F.from_json(wrapped, f"array<{schema}>", _STANDARD_JSON), unwrap_if_valid
    )


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def extract_json_fields(column: str, keys: Sequence[str]) -> Column:
    """Extract the top-level ``keys`` from ``column`` as a struct of strings, or null if it is not a JSON object.

    Non-string values are returned as raw JSON text, exactly as they appear in the line.
    """

    # As SQL text these lambdas need one JVM call; building them with the Column API takes several hundred.
    def build_field_sql(key: str) -> str:
        raw_value_sql = f"if(left(record.{key}, 40) RLIKE r'{_RESERIALIZED_PATTERN}', {_raw_non_string_sql(column, key)}, NULL)"
        return f"'{key}', coalesce({raw_value_sql}, record.{key})"

    restore_raw_values = F.expr(
        f"record -> if(record IS NULL, NULL, named_struct({', '.join(map(build_field_sql, keys))}))"
    )
    schema = ", ".join(f"{key} string" for key in keys)
    parsed = _parse_single_object(F.col(column), f"struct<{schema}>", keys[0])
    return F.call_function("transform", F.array(parsed), restore_raw_values)[0]


def _raw_non_string_sql(column: str, key: str) -> str:
    """Build SQL that extracts the raw text of a top-level non-string value from a valid JSON object.

    Parsing would normalize the value, for example from ``1e2`` to ``100.0``.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    token_pattern = rf'"{_STRING_BODY}"(?:{_SPACE}:)?|[\[\]{{}},]|[^"\[\]{{}},]++'
    # The state holds the nesting depth, the token count, and the value's start and end token offsets.
    return rf"""
        transform(array(regexp_extract_all({column}, r'{token_pattern}', 0)), tokens -> aggregate(
            tokens,
            array(0, 0, 0, 0),
            (state, token) -> array(
                state[0] + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
                state[1] + 1,
                if(state[0] = 1 AND token RLIKE r'\A"{key_pattern}"{_SPACE}:', state[1] + 1, state[2]),
                if(state[0] = 1 AND state[2] > state[3] AND token IN (',', '}}'), state[1], state[3])),
            state -> get(filter(
                array(btrim(array_join(slice(tokens, state[2] + 1, state[3] - state[2]), ''), ' \t\n\r')),
                source -> NOT startswith(source, '"')), 0)))[0]
    """


def parse_field_skeletons(line: Column) -> Column:
    """Map each top-level key to the skeleton of its value, or return null if the line is not a JSON object.

    A skeleton is a value's JSON text with all string values emptied. The skeleton of a string is the empty string.
    """
    line_skeleton = F.regexp_replace(
        line, rf'("){_STRING_BODY}(")(?!{_SPACE}:)|("{_STRING_BODY}")', "$1$2$3"
    )
    return let(
        line_skeleton,
        lambda skeleton: _parse_single_object(skeleton, "map<string, string>", "seal"),
    )


def infer_value_type(skeleton: Column) -> Column:
    """Infer a value's type from its skeleton: null, string, bigint, double, boolean, array or struct."""
    return (
        F.when(skeleton.isNull(), "null")
        .when(skeleton == "", "string")
        .when(skeleton.startswith("{"), "struct")
        .when(skeleton.startswith("["), "array")
        .when(skeleton.isin("true", "false"), "boolean")
        .when(skeleton.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )


# Matches one segment of a path produced by :func:`flatten_json_paths`.
PATH_STEP = r"(?s)\.(?:[^\\.\[]|\\.)*+|\[\]"


def flatten_json_paths(fields: Column) -> Column:
    """Flatten :func:`parse_field_skeletons` output to ``(path, kind)`` for every value at any depth, breadth-first.

    A path starts with ``$``. An object key appends a dot and its name, with backslashes, dots and
    opening brackets escaped; array elements append ``[]``.
    """

    def make_node(path: Column, skeleton: Column) -> Column:
        return F.struct(path.alias("path"), skeleton.alias("outline"))

    def expand_object(path: Column, skeletons: Column) -> Column:
        def entry_to_node(entry: Column) -> Column:
            return make_node(
                F.concat(
                    path,
                    F.lit("."),
                    F.regexp_replace(entry["key"], r"[\\.\[]", r"\\$0"),
                ),
                entry["value"],
            )

        return F.transform(F.map_entries(skeletons), entry_to_node)

    def get_children(parent: Column) -> Column:
        path, skeleton = parent["path"], parent["outline"]
        elements = F.from_json(skeleton, "array<string>", _STANDARD_JSON)
        return (
            F.when(
                skeleton.startswith("{"),
                expand_object(
                    path, F.from_json(skeleton, "map<string, string>", _STANDARD_JSON)
                ),
            )
            .when(
                skeleton.startswith("["),
                F.transform(
                    elements,
                    lambda element: make_node(F.concat(path, F.lit("[]")), element),
                ),
            )
            .otherwise(F.array())
        )

    def visit_level(visited: Column, level: Column) -> Column:
        path_types = F.transform(
            level,
            lambda node: F.struct(
                node["path"], infer_value_type(node["outline"]).alias("kind")
            ),
        )
        return F.struct(
            F.concat(visited, path_types).alias("found"),
            F.flatten(F.transform(level, get_children)).alias("level"),
        )

    def descend(state: Column, _: Column) -> Column:
        return F.when(
            F.size(state["level"]) > 0, visit_level(state["found"], state["level"])
        ).otherwise(state)

    opening_brackets = F.regexp_extract_all(
        F.concat_ws("", F.map_values(fields)), F.lit(r"[\[{]"), 0
    )
    return F.aggregate(
        opening_brackets,
        visit_level(F.array(), expand_object(F.lit("$"), fields)),
        descend,
    )["found"]
