"""Queries that run the end-to-end report jobs on a warehouse's export and stop word list."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.jobs.classification import (
    TEXT_SPLIT_RULE,
    write_fast_svm_report,
    write_selected_terms,
    write_tuned_svm_report,
)
from termsieve.jobs.exports import PREVIEW_ROWS, inspect_export
from termsieve.jobs.scoring import PROFILES, train_portable_model
from termsieve.jobs.term_report import write_term_report
from termsieve.models.classifier import (
    LinearClassifier,
    predict_all,
    explode_predictions,
)
from termsieve.operators.corpus import is_labelled
from termsieve.operators.selection import BUDGETS
from termsieve.plans.concurrency import run_concurrently
from termsieve.plans.scratch import new_scratch_path
from termsieve.queries import inputs, sql
from termsieve.sources.exports import parse_lines, write_lines_with_ordered_head
from termsieve.sources.tables import read_table, repartition_if_needed


def _write_job_inputs(spark: SparkSession, sf_dir: str) -> list[str]:
    tables = ("review_lines", "stopword_lines")
    return run_concurrently(
        spark, [partial(inputs.as_text_files, spark, sf_dir, table) for table in tables]
    )


def corpus_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export's first five records, with its total record count and all field names."""
    lines = read_table(spark, sf_dir, "review_lines")
    summary = inspect_export(
        spark,
        write_lines_with_ordered_head(
            lines, new_scratch_path(spark, "review_lines"), PREVIEW_ROWS
        ),
    )
    field_names = summary.fields.select(
        F.array_join(F.sort_array(F.collect_list("field_name")), ",")
    ).scalar()
    total_records = F.lit(summary.total_records).cast("bigint")
    return summary.preview.withColumns(
        {"total_records": total_records, "field_names": field_names}
    )


CORPUS_CHECK_JOB_SQL = f"""
    WITH objects AS ({sql.OBJECT_LINES})
    SELECT (row_number() OVER (ORDER BY line_id))::INT AS row_no,
        if(length(review_text) > 80, left(review_text, 77) || '...', review_text) AS review_text,
        if(length(category) > 80, left(category, 77) || '...', category) AS category,
        count(*) OVER () AS total_records,
        (SELECT string_agg(DISTINCT name, ',' ORDER BY name)
            FROM (SELECT unnest(json_keys(object)) AS name FROM objects)) AS field_names
    FROM review_lines LEFT JOIN objects USING (line_id)
    WHERE trim(line, ' ' || chr(9)) <> '' QUALIFY row_no <= 5
"""


def term_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines of the export's term report: the top 75 terms per category, then the merged dictionary."""
    output_path = f"{new_scratch_path(spark, 'term-report')}/report.txt"
    return write_term_report(
        spark, *_write_job_inputs(spark, sf_dir), output_path
    ).lines


_LINES_WITH_TEXT_KEY = (
    f"SELECT * FROM ({sql.OBJECT_LINES}) WHERE json_exists(object, '$.reviewText')"
)

TERM_REPORT_JOB_SQL = f"""
    WITH {sql.ranking_ctes(_LINES_WITH_TEXT_KEY)},
    lines AS (
        SELECT category,
            concat_ws(' ', category, string_agg(term || printf(':%.6f', chi2), ' ' ORDER BY term_rank)) AS line
        FROM sizes LEFT JOIN top USING (category) GROUP BY category
        UNION ALL SELECT NULL, coalesce(string_agg(DISTINCT term, ' ' ORDER BY term), '') FROM top)
    SELECT (row_number() OVER (ORDER BY category NULLS LAST))::INT AS line_no, line FROM lines
"""


def selected_terms_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the 2,000 terms selected by chi-square on the export's training split."""
    output_path = f"{new_scratch_path(spark, 'selected-terms')}/terms.txt"
    return write_selected_terms(spark, *_write_job_inputs(spark, sf_dir), output_path)


_TRAINING_LINES = f"""
    SELECT line_id AS doc_id, * FROM ({sql.with_splits(sql.LABELLED_LINES, "review_text")}) WHERE split = 'train'
"""

SELECTED_TERMS_JOB_SQL = f"""
    WITH {sql.selection_ctes(_TRAINING_LINES)}
    SELECT (row_number() OVER (ORDER BY feature_index))::INT AS line_no, feature_index, term
    FROM ranked WHERE selection_rank <= 2000
"""


def fast_svm_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an SVM with fixed hyperparameters on the export and return the split sizes and held-out F1."""
    output_path = f"{new_scratch_path(spark, 'fast-svm')}/report.txt"
    return write_fast_svm_report(
        spark, inputs.as_text_files(spark, sf_dir, "review_lines"), output_path
    )


def tuned_svm_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate on the export and return the best hyperparameters and their F1 for 2,000 and 500 features."""
    scratch_dir = new_scratch_path(spark, "tuned-svm")
    output_paths = f"{scratch_dir}/terms.txt", f"{scratch_dir}/report.txt"
    return write_tuned_svm_report(
        spark, *_write_job_inputs(spark, sf_dir), *output_paths
    )


def tuned_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune on the export and save the best model per feature budget, then reload both to score the held-out lines."""
    scratch_dir = new_scratch_path(spark, "tuned-model")
    output_paths = f"{scratch_dir}/terms.txt", f"{scratch_dir}/report.txt"
    write_tuned_svm_report(
        spark,
        *_write_job_inputs(spark, sf_dir),
        *output_paths,
        model_path=f"{scratch_dir}/models",
    )

    best_models, model_metadata = zip(
        *(
            LinearClassifier.load_with_notes(spark, f"{scratch_dir}/models/{budget}")
            for budget in BUDGETS
        )
    )
    records = parse_lines(
        repartition_if_needed(read_table(spark, sf_dir, "review_lines"))
    ).drop("line")
    predictions = explode_predictions(
        predict_all(
            TEXT_SPLIT_RULE.divide(records.filter(is_labelled()))[1], best_models
        )
    )
    budget, *tuning_cols = (
        F.lit([metadata[name] for metadata in model_metadata])[F.col("model_no")].alias(
            name
        )
        for name in ("budget", "reg_param", "standardization", "max_iter", "test_f1")
    )
    return predictions.select(
        budget, "line_id", "split", "category", "prediction", *tuning_cols
    )


def portable_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each profile's classifier as a ``PipelineModel``; return held-out predictions before and after reloading."""
    scratch_dir = new_scratch_path(spark, "portable-models")
    input_paths = f"{sf_dir}/reviews.parquet", inputs.as_text_files(
        spark, sf_dir, "stopword_lines"
    )
    _, held_out = inputs.train_and_held_out(spark, sf_dir)

    def train_and_predict(profile: str) -> DataFrame:
        fitted_df = train_portable_model(
            spark, profile, *input_paths, f"{scratch_dir}/{profile}"
        ).predict(held_out)
        fitted_df = fitted_df.select(
            *held_out.columns, F.col("prediction").alias("fitted_prediction")
        )
        comparison_df = (
            PipelineModel.load(f"{scratch_dir}/{profile}")
            .transform(fitted_df)
            .withColumn("profile", F.lit(profile))
        )
        return comparison_df.select(
            "profile",
            "doc_id",
            "split",
            "category",
            "n_tokens",
            "prediction",
            "fitted_prediction",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(train_and_predict, profile) for profile in PROFILES]
        ),
    )
