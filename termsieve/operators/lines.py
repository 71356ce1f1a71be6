"""Profile and validate the raw JSON lines of an export. Inputs have a string column ``line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.json_lines import (
    PATH_STEP,
    extract_json_fields,
    parse_field_skeletons,
    is_blank,
    flatten_json_paths,
    infer_value_type,
)
from termsieve.plans.joins import semi_join_keys
from termsieve.plans.ordering import add_row_numbers
from termsieve.plans.scratch import materialize
from termsieve.sources.exports import EXPORT_KEYS, parse_lines

PRESENT = "present"


def _with_fields(lines: DataFrame) -> DataFrame:
    # The generator blocks expression inlining and predicate pushdown, so each line is parsed only once.
    return lines.withColumn(
        "fields", F.explode(F.array(parse_field_skeletons(F.col("line"))))
    )


def count_field_types(lines: DataFrame) -> DataFrame:
    """Return ``(field_name, kind, count)`` for top-level fields. The row with a null name counts all lines."""
    line_sentinel = F.array(F.lit(None))
    entries = F.coalesce(
        F.concat(F.map_entries("fields"), line_sentinel), line_sentinel
    )
    fields = _with_fields(lines).select(F.inline(entries).alias("field_name", "value"))
    return fields.groupBy(
        "field_name", infer_value_type(F.col("value")).alias("kind")
    ).count()


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the inferred type, occurrence count and null count of each top-level field."""
    return infer_types(count_field_types(lines))


def infer_types(type_counts: DataFrame) -> DataFrame:
    """Merge each field's observed types: a mix of bigint and double widens to double, any other mix to string."""
    return (
        type_counts.filter(F.col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(*_type_aggregates("n_present"))
    )


def _type_aggregates(total_alias: str) -> list[Column]:
    """Build the data type, total and null count aggregates over ``(kind, count)`` rows, ignoring a NULL ``kind``."""
    value_type = F.col("kind")
    observed_types = F.sort_array(
        F.collect_list(F.when(value_type != "null", value_type))
    )
    data_type = (
        F.when(F.size(observed_types) == 1, F.get(observed_types, 0))
        .when(observed_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return [
        data_type.alias("data_type"),
        _sum_counts_if(value_type.isNotNull()).alias(total_alias),
        _sum_counts_if(value_type == "null").alias("n_null"),
    ]


def _sum_counts_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def profile_paths(lines: DataFrame) -> DataFrame:
    """Profile the nested schema in one scan, returning ``(path, depth, data_type, n_values, n_null, n_lines)``.

    Paths look like ``$.shop.code`` and ``$.votes[]``. Paths with conflicting types fall back to string, and
    their descendants are omitted. Every array gets a row for its elements, even if it is always empty.
    """
    values = _with_fields(lines).select(
        F.explode(F.array(flatten_json_paths(F.col("fields")))).alias("values")
    )
    # Emit one extra entry with a null kind per distinct path in a line, to count the lines containing that path.
    sentinels = F.arrays_zip(
        F.array_distinct("values.path").alias("path"), F.array().alias("kind")
    )
    counts = materialize(
        values.select(F.inline(F.concat("values", sentinels)))
        .groupBy("path", "kind")
        .count()
    )
    elements = counts.filter(F.col("kind") == "array").select(
        F.concat("path", F.lit("[]")), F.lit(None), F.lit(0)
    )
    n_lines = _sum_counts_if(F.col("kind").isNull()).alias("n_lines")
    paths = materialize(
        counts.union(elements)
        .groupBy("path")
        .agg(*_type_aggregates("n_values"), n_lines)
    )

    segments = F.regexp_extract_all("path", F.lit(PATH_STEP), 0)
    ancestors = paths.select(
        "path", segments.alias("steps"), F.posexplode(segments).alias("n_steps", "step")
    )
    ancestor_path = F.concat_ws("", F.lit("$"), F.slice("steps", 1, F.col("n_steps")))
    string_paths = paths.filter(F.col("data_type") == "string").select("path")
    excluded = semi_join_keys(
        ancestors, ancestor_path, string_paths, string_paths.count()
    )
    return paths.join(excluded, "path", "left_anti").select(
        "path", F.size(segments).alias("depth"), *paths.columns[1:]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the validation columns ``category_state`` and ``text_state``.

    Each state is one of blank, malformed, missing, null, non_string, empty or present.
    """

    def validate_field(key: str) -> Column:
        value_type = infer_value_type(F.col("fields")[key])
        return (
            F.when(
                F.col("record").isNull(),
                F.when(is_blank(F.col("line")), "blank").otherwise("malformed"),
            )
            .when(~F.map_contains_key("fields", key), "missing")
            .when(value_type == "null", "null")
            .when(value_type != "string", "non_string")
            .when(F.col("record")[key] == "", "empty")
            .otherwise(PRESENT)
        )

    state_cols = validate_field("category").alias("category_state"), validate_field(
        "reviewText"
    ).alias("text_state")
    record = F.explode(F.array(extract_json_fields("line", list(EXPORT_KEYS))))
    return (
        _with_fields(lines)
        .withColumn("record", record)
        .select(*lines.columns, *state_cols)
    )


def assign_doc_ids(lines: DataFrame) -> DataFrame:
    """Return the records whose category and text are not empty strings, with their line number as ``doc_id``.

    Lines are numbered from 0 in order of their unique ``line_id``, including lines that are filtered out.
    Only the IDs are sorted; the texts are joined back afterwards.
    """
    doc_ids = add_row_numbers(lines.select("line_id"), ["line_id"], "doc_id")
    records = parse_lines(lines, missing="").filter(
        F.col("is_object")
        & ~F.col("category").eqNullSafe("")
        & ~F.col("review_text").eqNullSafe("")
    )
    return records.join(doc_ids, "line_id").select("doc_id", "category", "review_text")
