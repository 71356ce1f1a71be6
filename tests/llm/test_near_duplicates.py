"""Test near-duplicate clustering against a brute-force pairwise comparison, and test its individual steps."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termsieve.llm import joins, near_duplicates, queries
from termsieve.llm.components import connected_components
from termsieve.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from termsieve.llm.odd_sketches import SimilarityConfig
from termsieve.plans import joins as plain_joins
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, collect_multiset, capture_shuffle_row_counts
from tests.llm import corpora


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def brute_force_clusters(rows, shingle_size):
    def make_shingles(text):
        words = corpora.lower_words(text)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    doc_shingles = [(doc_id, make_shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_component_roots(dict(doc_shingles), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def test_query_matches_reference_sql(spark, typical_dir):
    result_df = queries.near_duplicates(spark, typical_dir)
    corpora.assert_matches_sql(result_df, queries.NEAR_DUPLICATES_SQL, typical_dir)


def test_tiling_large_groups_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 50)
    monkeypatch.setattr(plain_joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    base_text = corpora.generate_text(rng, 120)
    edit_chain = [corpora.generate_text(rng, 100)]
    footer = corpora.generate_text(rng, 80)
    for _ in range(40):
        edit_chain.append(corpora.apply_random_edits(rng, edit_chain[-1], 5))
    texts = (
        [
            corpora.apply_random_edits(rng, base_text, rng.randint(1, 12))
            for _ in range(200)
        ]
        + edit_chain
        + [edit_chain[7]] * 150
    )
    texts += [
        f"{corpora.generate_text(rng, rng.randint(5, 20))} {footer}" for _ in range(60)
    ]
    # The first pair has a Jaccard similarity of exactly 0.8; the second is just below that threshold.
    texts += ["a b c d e", "A B C D E F", "p q r s", "p q r s t"]
    rng.shuffle(texts)
    expected = brute_force_clusters(list(enumerate(texts)), 2)
    assert_same_rows(
        cluster_near_duplicates(
            corpora.make_documents(spark, texts), SimilarityConfig(shingle_words=2)
        ),
        expected,
    )


def test_shuffles_band_keys_once_when_shared_buckets_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BAND_SLOTS", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    bands = [
        (doc_id, [doc_id * 10 + band for band in range(10)]) for doc_id in range(1000)
    ] + [(1000, [3, -1])]
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        candidates_df = near_duplicates._find_candidate_pivots(
            create_small_dataframe(spark, bands, "doc_id bigint, bands array<bigint>")
        )
    assert_same_rows(
        candidates_df.select("doc_id", "pivot", "centrality"),
        [(0, 1000, 2), (1000, 1000, 2)],
    )
    assert 10_000 < sum(shuffle_row_counts) < 20_000


def test_skewed_bucket_stays_distributed_across_partitions(spark):
    bands_df = spark.range(0, 6000, 1, 4).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 2000) AS band"
    )
    result_df = near_duplicates._with_bucket_aggregate(
        bands_df, near_duplicates._find_skewed_slots(bands_df), "size", F.count("*")
    )
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row.size) for row in rows) == [
        (n, 3 if n % 2 else 3000) for n in range(6000)
    ]
    assert len({row.task for row in rows if row.band == -1}) == 4


def test_handles_edge_case_rows_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 1)
    assert_same_rows(
        cluster_near_duplicates(corpora.make_edge_case_documents(spark)),
        brute_force_clusters(corpora.make_edge_case_rows(), 5),
    )


def test_handles_edge_case_rows(spark):
    assert_same_rows(
        cluster_near_duplicates(corpora.make_edge_case_documents(spark)),
        brute_force_clusters(corpora.make_edge_case_rows(), 5),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = corpora.make_edge_case_documents(spark)
    canonical_ids = {
        doc_id
        for doc_id, _, _, is_canonical in brute_force_clusters(
            corpora.make_edge_case_rows(), 5
        )
        if is_canonical
    }
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert collect_multiset(result_df) == dict.fromkeys(
        (row for row in collect_multiset(docs) if row[0] in canonical_ids), 1
    )


def test_handles_empty_table(spark):
    assert cluster_near_duplicates(corpora.make_empty_documents(spark)).isEmpty()


@pytest.mark.parametrize("n_shared, similarity", [(4, 0.8), (400, 0.8), (380, 0.95)])
def test_sketches_estimate_high_similarities_precisely(n_shared, similarity):
    config = SimilarityConfig(shingle_words=1)
    n_words = round(n_shared / similarity)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(n))
        for pair in range(300)
        for n in (n_shared, n_words)
    ]
    signatures = config.signatures(pa.array(texts))
    sketches = np.frombuffer(
        b"".join(signatures.field("sketch").to_pylist()), np.uint64
    ).reshape(300, 2, -1)
    hamming_distances = np.bitwise_count(sketches[:, 0] ^ sketches[:, 1]).sum(axis=1)
    estimates = config.estimate(hamming_distances)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() < 0.055 * (1 - similarity) ** 0.5
    assert hamming_distances.max() <= config.max_odd_bits
    bands = np.array(signatures.field("bands").to_pylist())
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(999, n) for n in range(500, 900)]
        + [(200, 200)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert_same_rows(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )
