"""End-to-end tests for the file-based jobs, mostly run through the CLI. The malformed lines are synthetic."""

import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from termsieve.cli import main
from termsieve.functions.text import Tokenizer
from termsieve.jobs.classification import write_tuned_svm_report
from termsieve.jobs.term_report import write_term_report
from termsieve.models.classifier import LinearClassifier
from termsieve.models.features import FeatureModel
from termsieve.models.portable import save_pipeline_model
from termsieve.models.svm import SvmSetting
from termsieve.operators import dictionary
from termsieve.sources import stopwords as stop_lists
from termsieve.sources.files import FileSystemClient
from termsieve.sources.outputs import TransactionalTableStore
from tests.helpers import Stop, assert_same_rows, inject_failure
from tests.warehouse import as_json_line, generate_reviews

TINY_EXPORT = """\
{"category": "Books", "reviewText": "Great plot, great author!"}
{"category": "Books", "reviewText": "The plot is slow; 2 stars"}
{"category": "Books", "reviewText": "Author's best PLOT"}
{"category": "Music", "reviewText": "Great sound & great lyrics"}
{"category": "Music", "reviewText": "sound is flat"}
{"category": "Toys", "reviewText": "123 !!! a"}
{"category": "Toys", "reviewText": ""}
{"category": "", "reviewText": "orphan text"}
{"category": "Music", "reviewText": null}
{"category": "Books"}

{"category": null, "reviewText": "no label"}
{"category": "Books", "reviewText": "cut o
"""

TINY_REPORT = """\
Books plot:7.000000 author:3.733333 slow:1.555556 stars:1.555556 great:0.058333
Music sound:3.733333 flat:1.555556 lyrics:1.555556 great:0.058333
Toys
author flat great lyrics plot slow sound stars
"""


def run(*args):
    main(list(map(str, args)))


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return path


@pytest.fixture
def tiny(tmp_path):
    return write(tmp_path / "tiny export.json", TINY_EXPORT)


@pytest.fixture
def export(tmp_path):
    return write(
        tmp_path / "export.json",
        "\n".join(as_json_line(*review) for review in generate_reviews(300)),
    )


@pytest.fixture(autouse=True)
def stopwords(spark, tmp_path):
    return write(tmp_path / "stopwords.txt", "the\nis\nbest\n")


def test_term_report_overwrites_existing_file(tiny, stopwords, tmp_path, capsys):
    report_path = write(tmp_path / "report.txt", "an older and longer report\n" * 100)
    run("term-report", tiny, stopwords, report_path)
    assert report_path.read_text() == TINY_REPORT
    expected_summary = "1 blank, 1 malformed, 1 null_category\nStop words: 3\nReviews: 7\nCategories: 3\nDictionary terms: 8"
    assert expected_summary in capsys.readouterr().out


def test_long_term_report_is_numbered_by_range_and_includes_example(
    spark, tiny, stopwords, tmp_path, monkeypatch
):
    monkeypatch.setattr(dictionary, "SHORT_REPORT_TERMS", 0)
    report = write_term_report(
        spark, *map(str, (tiny, stopwords, tmp_path / "report.txt"))
    )
    assert (tmp_path / "report.txt").read_text() == TINY_REPORT
    examples = [
        "Books great plot author",
        "Books plot slow stars",
        "Books author plot",
        "Music great sound lyrics",
    ]
    assert " ".join([report.example.category, *report.example.terms]) in [
        *examples,
        "Music sound flat",
        "Toys",
    ]


def test_stopword_limit_counts_only_distinct_entries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stop_lists, "MAX_STOPWORDS", 2)
    assert stop_lists.read_stopwords(
        spark, str(write(tmp_path / "two.txt", "a\nA\nb\n" * 9))
    ) == {"a", "b"}
    with pytest.raises(ValueError, match="distinct entries"):
        stop_lists.read_stopwords(
            spark, str(write(tmp_path / "three.txt", "a\nb\nc\n"))
        )


def test_strict_term_report_fails_on_invalid_lines_without_writing_output(
    tiny, stopwords, tmp_path
):
    with pytest.raises(ValueError, match="flawed lines"):
        run("term-report", tiny, stopwords, tmp_path / "report.txt", "--strict")
    assert not (tmp_path / "report.txt").exists()


def test_check_prints_schema_sample_records_and_record_count(tiny, capsys):
    run("check", tiny, "--nested")
    stdout = capsys.readouterr().out
    assert (
        "reviewText\tstring\t10\t1\n" in stdout
        and "$.reviewText\t1\tstring\t10\t1\t10\n" in stdout
    )
    assert (
        "sound is flat" in stdout
        and "123 !!!" not in stdout
        and "Records: 12" in stdout
    )


def test_audit_quarantines_invalid_lines_unchanged(spark, tiny, tmp_path):
    run("audit", tiny, tmp_path / "audit")
    quarantine = TransactionalTableStore(spark, str(tmp_path / "audit")).read(
        "quarantine"
    )
    assert_same_rows(
        quarantine.select("line_id", "line"),
        list(enumerate(TINY_EXPORT.splitlines()))[6:],
    )


def test_load_is_idempotent(spark, tiny, tmp_path):
    for _ in range(2):
        run("load", tiny, tmp_path / "table")
    assert (
        TransactionalTableStore(spark, str(tmp_path / "table")).read("reviews").count()
        == 8
    )


def test_fast_svm_report_includes_hyperparameters(export, tmp_path):
    run(
        "fast-svm", export, tmp_path / "report.txt", "--reg-param", 0.5, "--max-iter", 5
    )
    expected_pattern = r"Validation F1: 0\.[89]\d{3}\nTest F1: 0\.[89]\d{3}\n\n.*\nregParam = 0\.5\nmaxIter = 5\n"
    assert re.search(expected_pattern, (tmp_path / "report.txt").read_text())


def test_tuned_svm_job_writes_scores_and_selected_terms(
    spark, export, stopwords, tmp_path
):
    terms_path = tmp_path / "terms.txt"
    report_path = tmp_path / "report.txt"
    selected_path = tmp_path / "selected.txt"
    param_grid = [SvmSetting(max_iter=0), SvmSetting(max_iter=4)]
    summary = write_tuned_svm_report(
        spark,
        *map(str, (export, stopwords, terms_path, report_path)),
        param_grid,
        budgets=[20, 5],
    )
    small_budget_row, large_budget_row = sorted(summary.collect())
    assert (
        large_budget_row.max_iter == 4
        and large_budget_row.test_f1 > small_budget_row.test_f1
    )
    f1_scores = [
        large_budget_row.validation_f1,
        large_budget_row.test_f1,
        small_budget_row.test_f1,
        large_budget_row.cv_f1,
    ]
    assert re.findall(r"F1: (.*)", report_path.read_text()) == [
        f"{score:.4f}" for score in f1_scores
    ]

    run("select-terms", export, stopwords, selected_path, "--budget", 20)
    assert (
        terms_path.read_bytes() == selected_path.read_bytes()
        and terms_path.read_bytes().count(b"\n") == 20
    )


def test_portable_model_is_replaced_atomically_and_requires_only_text_column(
    spark, odd_dir, stopwords, tmp_path, monkeypatch
):
    model_path = str(tmp_path / "model")
    input_df = spark.createDataFrame([("The PLOT is slow",)], "review_text string")
    run("portable-model", f"{odd_dir}/reviews.parquet", stopwords, model_path)
    constant_model = LinearClassifier(
        FeatureModel(Tokenizer.tuned(), (), ()), ("Only",), np.ones((1, 1))
    )
    inject_failure(monkeypatch, FileSystemClient, "_publish")
    with pytest.raises(Stop):
        save_pipeline_model(spark, constant_model, model_path)
    assert_same_rows(
        PipelineModel.load(model_path).transform(input_df),
        [("The PLOT is slow", "Books", 2)],
    )
    save_pipeline_model(spark, constant_model, model_path)
    assert_same_rows(
        PipelineModel.load(model_path).transform(input_df),
        [("The PLOT is slow", "Only", 4)],
    )
    with pytest.raises(FileExistsError):
        save_pipeline_model(spark, constant_model, str(tmp_path))


def test_trained_model_scores_another_export(spark, export, tiny, stopwords, tmp_path):
    run("train", export, stopwords, tmp_path / "model", "--max-iter", 5)
    for _ in range(2):
        run("score", tiny, tmp_path / "model", tmp_path / "scored")
    rows = sorted(
        TransactionalTableStore(spark, str(tmp_path / "scored"))
        .read("predictions")
        .collect()
    )
    assert [row.line_id for row in rows] == [0, 1, 2, 3, 4, 5, 6, 7, 11]
    assert [row.prediction for row in rows[:5]] == ["Books"] * 3 + ["Music"] * 2


def test_query_runs_by_name(spark, odd_dir, tmp_path):
    run("query", odd_dir, "label_index", "--parquet", tmp_path / "labels")
    assert (
        spark.read.parquet(str(tmp_path / "labels"))
        .filter("label = 0")
        .first()
        .category
        == "Books"
    )
