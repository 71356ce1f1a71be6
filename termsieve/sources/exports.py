"""Review exports: JSON Lines files with the top-level keys ``category`` and ``reviewText``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.json_lines import (
    extract_json_fields,
    parse_field_skeletons,
    is_blank,
)
from termsieve.plans.ordering import add_row_numbers
from termsieve.plans.scratch import materialize
from termsieve.sources.files import FileSystemClient
from termsieve.sources.tables import repartition_if_needed

# Maps each JSON key in an export to its column name.
EXPORT_KEYS = {"category": "category", "reviewText": "review_text"}


def read_lines(
    spark: SparkSession, path: str, first_file_only: bool = False
) -> DataFrame:
    """Read the text files at ``path`` as ``(position, line)`` rows.

    ``position`` is a struct that sorts by file name, then by line order within the file.
    """
    lines = spark.read.text(path)
    file_path = F.col("_metadata.file_path")
    if first_file_only:
        for uri in FileSystemClient(spark).first_uris(lines, 1):
            lines = lines.filter(file_path.isin(uri, uri.replace(":///", ":/", 1)))
    position = F.struct(
        file_path,
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("sequence"),
    )
    return lines.select(position.alias("position"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``(line_id, line)`` rows, numbered from 0 in file order."""
    return add_row_numbers(read_lines(spark, path), ["position"], "line_id").select(
        "line_id", "line"
    )


def write_lines_with_ordered_head(lines: DataFrame, path: str, n_records: int) -> str:
    """Write ``(line_id, line)`` rows as text files and return a glob that matches them.

    The output starts with the first ``n_records`` non-blank lines in order. The rest are unordered to avoid a full sort.
    """
    head = materialize(
        lines.filter(~is_blank(F.col("line"))).orderBy("line_id").limit(n_records)
    )
    remaining = lines.filter(
        ~F.col("line_id").isin(
            [row.line_id for row in head.select("line_id").collect()]
        )
    )
    head.select("line").write.text(f"{path}/first")
    remaining.select("line").write.text(f"{path}/others")
    return f"{path}/*"


def parse_lines(lines: DataFrame, missing: str | None = None) -> DataFrame:
    """Parse the ``line`` column as JSON and add ``is_object``, ``category`` and ``review_text``.

    Absent keys default to ``missing``; explicit nulls stay null. Both fields are
    null if the line is not a JSON object. Also supports streaming DataFrames.
    """
    # Filters cannot be pushed through a generator, so each line is parsed once.
    parsed = lines.withColumn(
        "record", F.explode(F.array(extract_json_fields("line", list(EXPORT_KEYS))))
    )
    record = F.col("record")
    field_map = None if missing is None else parse_field_skeletons(F.col("line"))
    columns = {"is_object": record.isNotNull()}
    for key, column in EXPORT_KEYS.items():
        columns[column] = record[key]
        if missing is not None:
            is_key_missing = record.isNotNull() & ~F.map_contains_key(field_map, key)
            columns[column] = F.coalesce(record[key], F.when(is_key_missing, missing))
    return parsed.withColumns(columns).drop("record")


def read_reviews(
    spark: SparkSession, path: str, missing: str | None = None
) -> DataFrame:
    """Read an export with the declared two-field schema; see :func:`parse_lines`."""
    return parse_lines(
        repartition_if_needed(read_lines(spark, path).select("line")), missing
    )
