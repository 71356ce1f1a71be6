"""Test benchmark contamination detection against a reference edit distance, using synthetic items and edits."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termsieve.llm import decontamination, queries
from termsieve.llm.decontamination import decontaminate, find_contamination
from termsieve.llm.edit_search import (
    EditSearchConfig,
    ItemIndex,
    min_substring_edit_distance,
)
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import collect_multiset, read_table_rows
from tests.llm import corpora

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("length", [5, 14, 40, 150])
def test_meets_target_recall_at_max_edits_without_false_positives(length):
    rng = random.Random(length)
    config = EditSearchConfig()
    items = [corpora.generate_text(rng, length) for _ in range(300)]
    max_edits = config.max_edits(length)
    edited_items = [
        corpora.apply_random_edits(rng, item, max_edits + (item_id >= 250))
        for item_id, item in enumerate(items)
    ]
    texts = [
        f"{corpora.generate_text(rng, n % 20)} {edited_item} {corpora.generate_text(rng, n % 7)}"
        for n, edited_item in enumerate(edited_items)
    ]
    actual_matches = (
        ItemIndex(pa.array(range(300)), pa.array(items), config)
        .matches(pa.array(texts))
        .to_pylist()
    )
    distances = [
        reference_edit_distance(item.split(), text.split())
        for item, text in zip(items, texts)
    ]
    expected_matches = [
        [{"item_id": item_id, "edits": edits}] * (edits <= max_edits)
        for item_id, edits in enumerate(distances)
    ]
    assert all(
        actual in ([], expected)
        for actual, expected in zip(actual_matches, expected_matches)
    )
    assert sum(map(bool, actual_matches)) >= config.recall * sum(
        map(bool, expected_matches)
    )


def test_query_flags_verbatim_items_with_few_extra_matches(spark, typical_dir):
    items = [row["text"] for row in read_table_rows(typical_dir, "benchmark")]
    docs = read_table_rows(typical_dir, "documents")
    expected_ids = {
        row["doc_id"] for row in docs if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, typical_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )


def test_matching_ignores_case_punctuation_and_benchmark_block_size(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 60)
    english_item = "Which river flows through the old café town?"
    chinese_item = "世界上最高的山是哪一座"
    items = [
        (1, english_item),
        (1, english_item),
        (2, english_item),
        (None, chinese_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, "?!"),
    ]
    text_with_both_items = (
        f"“WHICH river — flows,\nthrough the old CAFÉ town” 问{chinese_item}呢"
    )
    texts = [
        text_with_both_items,
        "which river runs through the old café town",
        "too short",
    ]
    result_df = find_contamination(
        corpora.make_documents(spark, texts),
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
    ).orderBy("doc_id")
    matches = [
        (row.contaminated, list(map(tuple, row.matches))) for row in result_df.collect()
    ]
    assert matches == [
        (True, [(None, 0), (1, 0), (2, 0)]),
        (True, [(1, 1), (2, 1)]),
        (False, []),
    ]


def test_matches_do_not_span_document_boundaries():
    index = ItemIndex(
        pa.array([1]), pa.array(["a b c d e f g h i j"]), EditSearchConfig()
    )
    assert index.matches(pa.array(["a b c d e", None, "f g h i j"])).to_pylist() == [
        [],
        [],
        [],
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = corpora.make_edge_case_documents(spark)
    rows = corpora.make_edge_case_rows()
    longest_text_suffix = " ".join(
        max((row[1] or "" for row in rows), key=len).split()[-20:]
    )
    leaked_items = [longest_text_suffix, rows[-2][1], rows[-3][1]]
    benchmark = create_small_dataframe(spark, enumerate(leaked_items), BENCHMARK_SCHEMA)
    expected = {
        row: n
        for row, n in collect_multiset(docs).items()
        if not any(item in (row[1] or "") for item in leaked_items)
    }
    assert collect_multiset(decontaminate(docs, benchmark)) == expected
    assert collect_multiset(
        find_contamination(docs, benchmark).select("contaminated")
    ) == {(True,): 4, (False,): len(rows) - 4}
    assert collect_multiset(
        decontaminate(docs, create_small_dataframe(spark, [], BENCHMARK_SCHEMA))
    ) == collect_multiset(docs)
    assert find_contamination(corpora.make_empty_documents(spark), benchmark).isEmpty()
