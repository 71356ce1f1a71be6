"""Queries that profile, validate and load the raw export and stop word list."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.exports import audit_lines, load_export
from termsieve.operators.lines import assign_doc_ids, profile_fields, profile_paths
from termsieve.plans.scratch import new_scratch_path
from termsieve.queries import inputs, sql
from termsieve.sources.exports import read_lines
from termsieve.sources.stopwords import clean_stopwords, read_stopword_lines
from termsieve.sources.tables import read_table, repartition_if_needed


def json_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each top-level field in the export, with presence and null counts."""
    lines = read_lines(spark, inputs.as_text_files(spark, sf_dir, "review_lines"))
    return profile_fields(repartition_if_needed(lines.select("line")))


JSON_SCHEMA_INFERENCE_SQL = f"""
    WITH fields AS (
        SELECT entry.key AS field_name, replace(nullif(entry.type, 'NULL'), 'UBIGINT', 'BIGINT') AS kind
        FROM ({sql.OBJECT_LINES}), json_each(object) AS entry)
    SELECT field_name,
        CASE string_agg(DISTINCT kind, ',' ORDER BY kind)
            WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT,DOUBLE' THEN 'double'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
            ELSE 'string' END AS data_type,
        count(*) AS n_present, count(*) - count(kind) AS n_null
    FROM fields GROUP BY field_name
"""


def json_nested_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the export's full schema, including nested fields and array elements, with counts per path."""
    lines = read_lines(spark, inputs.as_text_files(spark, sf_dir, "review_lines"))
    return profile_paths(repartition_if_needed(lines.select("line")))


def json_reviews_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the export's labelled reviews into a table and return its rows."""
    export_path = inputs.as_text_files(spark, sf_dir, "review_lines")
    return load_export(spark, export_path, new_scratch_path(spark, "loaded-reviews"))


JSON_REVIEWS_LOAD_SQL = f"SELECT category, review_text FROM ({sql.LABELLED_LINES})"


def numbered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export's records without an empty category or text, identified by their line number."""
    return assign_doc_ids(
        repartition_if_needed(read_table(spark, sf_dir, "review_lines"))
    )


NUMBERED_DOCUMENTS_SQL = f"""
    SELECT doc_id, category, review_text
    FROM (SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS doc_id FROM review_lines)
    JOIN ({sql.OBJECT_LINES}) USING (line_id)
    WHERE json_exists(object, '$.category') AND json_exists(object, '$.reviewText')
        AND category IS DISTINCT FROM '' AND review_text IS DISTINCT FROM ''
"""


def line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the export's lines by validation status and quarantine the invalid ones."""
    return audit_lines(
        repartition_if_needed(read_table(spark, sf_dir, "review_lines")),
        new_scratch_path(spark, "line-audit"),
    )


def _field_state_sql(key: str, column: str) -> str:
    return f"""
        CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank' WHEN object IS NULL THEN 'malformed'
            WHEN NOT json_exists(object, '$.{key}') THEN 'missing' WHEN {column} IS NULL THEN 'null'
            WHEN json_type(object, '$.{key}') <> 'VARCHAR' THEN 'non_string'
            WHEN {column} = '' THEN 'empty' ELSE 'present' END
    """


LINE_AUDIT_SQL = f"""
    SELECT {_field_state_sql("category", "category")} AS category_state,
        {_field_state_sql("reviewText", "review_text")} AS text_state,
        count(*) AS n_lines, min(line_id) AS first_line_id
    FROM review_lines LEFT JOIN ({sql.OBJECT_LINES}) USING (line_id) GROUP BY ALL
"""


def stopword_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stop words used by the jobs, with the number of source lines for each."""
    return clean_stopwords(
        read_stopword_lines(
            spark, inputs.as_text_files(spark, sf_dir, "stopword_lines")
        )
    )


STOPWORD_SET_SQL = sql.STOPWORDS
