"""End-to-end pipeline tests on synthetic documents with injected toxicity, duplicates, contamination and PII."""

import random

import pytest

import corpus_pipeline
from termsieve.llm import queries
from termsieve.llm.tables import read_table
from termsieve.plans.scratch import materialize_to_parquet
from tests.helpers import collect_multiset
from tests.llm import corpora

RNG = random.Random(11)
CLEAN_TEXTS = [corpora.generate_text(RNG, 150) for _ in range(30)]
BENCHMARK_ITEM = corpora.generate_text(RNG, 25, "bb")
INJECTED_TEXTS = {
    30: f"{corpora.generate_text(RNG, 50)}. You stupid idiot.",
    31: CLEAN_TEXTS[0],
    32: corpora.apply_random_edits(RNG, CLEAN_TEXTS[1], 2),
    33: f"{corpora.generate_text(RNG, 50)} {corpora.apply_random_edits(RNG, BENCHMARK_ITEM, 2)}",
    34: "Write to kim@example.org",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    docs = [
        (doc_id, text, "aa", f"s{doc_id % 3}", len(text))
        for doc_id, text in [*enumerate(CLEAN_TEXTS), *INJECTED_TEXTS.items()]
    ]
    labels = [(doc_id, 1, int(doc_id == 30)) for doc_id in range(31)]
    return corpora.write_tables(
        tmp_path_factory.mktemp("planted"), docs, labels, [(0, BENCHMARK_ITEM)]
    )


def test_each_stage_changes_only_its_target_documents(spark, folder):
    original_docs = docs = read_table(spark, folder, "documents")
    changed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows_before, docs = collect_multiset(docs), materialize_to_parquet(
            stage(spark, docs, folder)
        )
        changed_ids_by_stage[name] = sorted(
            row[0] for row in rows_before - collect_multiset(docs)
        )
        assert docs.dtypes == original_docs.dtypes
    assert changed_ids_by_stage == {
        "toxicity": [30],
        "near_duplicates": [31, 32],
        "decontamination": [33],
        "personal_data": [34],
    }
    assert (34, "Write to [EMAIL]", "aa", "s1", 16) in collect_multiset(docs)

    mixed_docs = corpus_pipeline.run(spark, folder)
    assert collect_multiset(mixed_docs) == collect_multiset(
        corpus_pipeline.mix_sources(spark, docs, folder)
    )
    assert dict(
        mixed_docs.filter("doc_id < 30").groupBy("source").count().collect()
    ) == pytest.approx({"s0": 30 * 5 / 8, "s1": 30 * 2 / 8, "s2": 30 / 8}, abs=1)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, stage):
    docs = corpora.make_edge_case_documents(spark)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    assert set(collect_multiset(result.drop("n_chars", "copy"))) <= set(
        collect_multiset(docs.drop("n_chars", "copy"))
    )
    assert (
        name == "mixing"
        or result.filter("text IS NULL OR text = '' OR length(text) > 100000").count()
        == 5
    )
    assert stage(spark, corpora.make_empty_documents(spark), folder).isEmpty()


PREDICTIONS_SCHEMA = "held_out boolean, score double, predicted int"


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            queries.near_duplicates,
            "n_shingles bigint, component_id bigint, kept boolean",
        ),
        (
            queries.personal_data_spans,
            "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
        ),
        (
            queries.language_model_scores,
            "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, "
            "perplexity double",
        ),
        (queries.toxicity_scores, PREDICTIONS_SCHEMA),
        (
            queries.document_languages,
            "held_out boolean, lang_pred string, score double, languages string",
        ),
        (
            queries.source_mix,
            "size bigint, source_size bigint, target double, taken bigint, copies bigint",
        ),
        (
            queries.host_quality_rules,
            "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, kept boolean, host_failure_rate double",
        ),
        (queries.benchmark_contamination, "contaminated boolean, matches string"),
        (queries.quality_scores, PREDICTIONS_SCHEMA),
        (queries.token_counts, "n_bytes bigint, n_tokens bigint, over_limit boolean"),
    ],
)
def test_query_returns_expected_schema_and_one_complete_row_per_document(
    spark, odd_corpus_dir, query, columns
):
    result = query(spark, odd_corpus_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == f"doc_id bigint, {columns}"
    # Only host_failure_rate can be null, for documents without a host.
    non_null_df = result.drop("host_failure_rate").dropna()
    assert collect_multiset(non_null_df.select("doc_id")) == collect_multiset(
        read_table(spark, odd_corpus_dir, "documents").select("doc_id")
    )
