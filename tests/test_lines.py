"""Tests for JSON Lines parsing. The malformed lines are synthetic."""

import gzip
import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from termsieve.cli import main
from termsieve.jobs.exports import inspect_export
from termsieve.operators.lines import validate_lines, profile_fields, profile_paths
from termsieve.queries.exports import json_nested_schema
from termsieve.sources import tables
from termsieve.sources.exports import (
    parse_lines,
    read_lines,
    read_numbered_lines,
    read_reviews,
)
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows

NON_OBJECT_LINES = [
    '{"category": "a", "reviewText": "b"} trailing',
    '{"category": "a", "reviewText": "b"},{}',
    '{"category": "a", "reviewText": "b"}]',
    '{"category": "a", "reviewText": "b"},{"category": "c", "reviewText": "d"}]',
    '{"category": "a", "reviewText": "b"},null] junk',
    '{"category": "a", "reviewText": "b",}',
    '{"category": "a", "reviewText": "b"',
    '{"category": "a", "reviewText": "b", "stars": NaN}',
    '{"category": "a", "reviewText": "b", "note": "\\q"}',
    '{"category": "a", "reviewText": "raw\ttab"}',
    '[{"category": "a", "reviewText": "b"}]',
    "[]",
    '""',
    '"text"',
    "true",
]


def lines(spark, texts):
    return create_small_dataframe(spark, zip(texts), "line string")


def test_lines_other_than_one_valid_json_object_are_malformed(spark):
    validated_df = validate_lines(
        parse_lines(lines(spark, NON_OBJECT_LINES), missing="")
    )
    assert_same_rows(
        validated_df,
        [
            (line, False, None, None, "malformed", "malformed")
            for line in NON_OBJECT_LINES
        ],
    )


def test_distinguishes_missing_null_empty_and_non_string_values(spark):
    cases = [
        ("{}", "", "", "missing", "missing"),
        ('{"category": null, "reviewText": ""}', None, "", "null", "empty"),
        (
            '{"c\\u0061tegory": "caf\\u00e9", "reviewText": " "}',
            "café",
            " ",
            "present",
            "present",
        ),
        (
            '{"category": true, "reviewText": [1,"a"]}',
            "true",
            '[1,"a"]',
            "non_string",
            "non_string",
        ),
        (
            '{"shop": {"category": "a"}, "reviewText": "null"}',
            "",
            "null",
            "missing",
            "present",
        ),
    ]
    validated_df = validate_lines(
        parse_lines(lines(spark, [case[0] for case in cases]), missing="")
    )
    assert_same_rows(validated_df.drop("is_object"), cases)


def test_infers_field_types_from_all_values(spark):
    json_lines = [
        '{"int": 9223372036854775807, "huge": 9223372036854775808, "point": 1.0, "mixed": [], "void": null}',
        '{"int": -1, "huge": 1, "exponent": 1e2, "mixed": {}, "Int": {"inner": 1}, "point": null}',
    ]
    expected = [
        ("int", "bigint", 2, 0),
        ("huge", "double", 2, 0),
        ("point", "double", 2, 1),
        ("exponent", "double", 1, 0),
        ("mixed", "string", 2, 0),
        ("void", "string", 1, 1),
        ("Int", "struct", 1, 0),
    ]
    assert_same_rows(
        profile_fields(lines(spark, json_lines + NON_OBJECT_LINES)), expected
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    texts = [f"line {number}" for number in range(600)]
    (tmp_path / "a.json").write_text("\n".join(texts[:10]))
    (tmp_path / "b.json").write_text("\n".join(texts[10:]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert_same_rows(read_numbered_lines(spark, str(tmp_path)), enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_preserves_raw_text_of_non_string_values(spark):
    values = [
        "0.0001",
        "12345678.5",
        "1.10",
        "1e2",
        "1e999",
        "-0",
        '[ 1.50, "a,]" ]',
        '{"reviewText": {"}": 2.0}}',
    ]
    unrelated_fields = '"note": "\\"reviewText\\": 1", "inner": {"reviewText": 2}, "list": ["reviewText", 3]'
    texts = [
        f'{{{unrelated_fields}, "review\\u0054ext" : {value} , "category":{value}}}'
        for value in values
    ]
    texts += [json.dumps({"category": value, "reviewText": value}) for value in values]
    assert_same_rows(
        parse_lines(lines(spark, texts)).select("category", "review_text"),
        [(v, v) for v in values] * 2,
    )


def test_parses_very_long_strings_and_numbers(spark):
    long_line = F.concat(
        F.lit('{"category": "a", "reviewText": "'),
        F.repeat(F.lit("x\\n "), 7_000_000),
        F.lit('"}'),
    )
    nested_line = f'{{"category": "a", "reviewText": "b", "n": {"9" * 2000}, "deep": {"[" * 990}{"]" * 990}}}'
    lines_df = (
        spark.range(1)
        .select(F.when(F.col("id") == 0, long_line).alias("line"))
        .union(lines(spark, [nested_line]))
    )
    validated_df = validate_lines(parse_lines(lines_df)).select(
        F.length("review_text"), "text_state"
    )
    assert_same_rows(validated_df, [(21_000_000, "present"), (1, "present")])
    types = {
        row.field_name: (row.data_type, row.n_present)
        for row in profile_fields(lines_df).collect()
    }
    assert types == {
        "category": ("string", 2),
        "reviewText": ("string", 2),
        "n": ("double", 1),
        "deep": ("array", 1),
    }


def test_check_reports_all_fields_for_filenames_with_special_characters(
    spark, tmp_path, capsys
):
    keys = [f"field{number}" for number in range(120)] + ["category", "reviewText"]
    (tmp_path / "reviews[1] x.json").write_text(
        json.dumps(dict.fromkeys(keys, "first")) + "\n"
    )
    (tmp_path / "reviews[2].json").write_text(
        '{"reviewText": "second", "shop": {"code": 1}}\n'
    )
    main(["check", str(tmp_path), "--nested"])
    assert {*keys, "$.shop.code"} <= set(capsys.readouterr().out.split())
    assert read_lines(spark, str(tmp_path), first_file_only=True).count() == 1
    assert [
        row.review_text
        for row in inspect_export(spark, str(tmp_path)).preview.collect()
    ] == ["first", "second"]


def test_repartitions_large_compressed_file_to_default_parallelism(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_SPLIT_BYTES", 1)
    (tmp_path / "reviews.json.gz").write_bytes(
        gzip.compress(b'{"category": "a"}\n' * 500)
    )
    partitions_df = (
        read_reviews(spark, str(tmp_path)).select(F.spark_partition_id()).distinct()
    )
    assert partitions_df.count() == spark.sparkContext.defaultParallelism


def expected_path_profile(texts):
    """Compute the expected ``profile_paths`` rows by recursively traversing the parsed objects."""
    type_names = {
        str: "string",
        bool: "boolean",
        int: "bigint",
        float: "double",
        list: "array",
        dict: "struct",
    }

    def profile_subtree(path, depth, values):
        types = {type_names[type(value)] for _, value in values if value is not None}
        data_type = (
            "double"
            if types == {"bigint", "double"}
            else types.pop() if len(types) == 1 else "string"
        )
        if depth:
            n_lines = len(Counter(line_id for line_id, _ in values))
            yield path, depth, data_type, len(values), sum(
                value is None for _, value in values
            ), n_lines
        children = defaultdict(list)
        if data_type == "array":
            children["[]"] = [
                (line_id, element)
                for line_id, value in values
                for element in value or ()
            ]
        for line_id, value in values if data_type == "struct" else ():
            for key, member in (value or {}).items():
                children["." + re.sub(r"[\\.[]", r"\\\g<0>", key)].append(
                    (line_id, member)
                )
        for segment, members in children.items():
            yield from profile_subtree(path + segment, depth + 1, members)

    def try_parse_json(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    return list(
        profile_subtree(
            "$",
            0,
            [
                pair
                for pair in enumerate(map(try_parse_json, texts))
                if isinstance(pair[1], dict)
            ],
        )
    )


def test_profiles_all_paths_except_those_under_mixed_types(spark):
    json_lines = [
        '{"a.b": {"[": 1, "\\\\": null, "": {"x": "{}"}}, "never": [], "mixed": {"x": [1]}}',
        '{"grid": [[1, 2.5], [], null]}',
        '{"a": {"b": true}, "never": [], "mixed": 3, "rows": [{"id": 1}, {"id": null, "tags": ["x", "[1]"]}]}',
        '{"deep": ' + '{"on": [' * 40 + "1e999" + "]}" * 40 + "}",
        "{}",
        "[1]",
        "",
    ]
    expected = expected_path_profile(json_lines * 2)
    assert ("$.never[]", 2, "string", 0, 0, 0) in expected and (
        "$.rows[].id",
        3,
        "bigint",
        4,
        2,
        2,
    ) in expected
    assert_same_rows(profile_paths(lines(spark, json_lines * 2)), expected)
    assert profile_paths(lines(spark, [])).isEmpty()
