"""Tests for query plan properties that determine performance on large and skewed data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.models.features import FeatureModel
from termsieve.operators.corpus import is_labelled, is_rankable
from termsieve.operators.ranking import TermRanking, presence_counts
from termsieve.operators.vocabulary import level_counts
from termsieve.plans import joins
from termsieve.plans.joins import join_skewed_totals
from termsieve.plans.ordering import add_row_numbers, top_k_per_group
from termsieve.plans.scratch import get_scratch_dir, materialize_to_parquet
from termsieve.sources.exports import (
    parse_lines,
    read_lines,
    write_lines_with_ordered_head,
)
from termsieve.sources.tables import read_table, repartition_if_needed
from tests.helpers import assert_same_rows, physical_plan, capture_shuffle_row_counts

TOKENIZER = Tokenizer.rank({"the"})


@pytest.fixture
def reviews(spark, odd_dir):
    return read_table(spark, odd_dir, "reviews")


@pytest.mark.parametrize("count", [presence_counts, level_counts])
def test_counting_tokenizes_once_in_the_jvm_and_shuffles_partial_sums(reviews, count):
    plan = physical_plan(count(reviews.filter(is_rankable()), TOKENIZER))
    assert plan.count("regexp_extract_all") == plan.count("Exchange") == 1
    assert "partial_" in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(category)" in plan
    assert "ReadSchema: struct<category:string,review_text:string>" in plan


def test_top_terms_applies_partial_limit_before_shuffle(reviews):
    plan = physical_plan(TermRanking.of(reviews, TOKENIZER).top_terms())
    assert (
        "75, Partial" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )


@pytest.mark.parametrize("method", ["tfidf", "unit_values", "count_known_tokens"])
def test_feature_transforms_do_not_shuffle(reviews, method):
    plan = physical_plan(
        getattr(FeatureModel(TOKENIZER, ("plot",), (1.0,)), method)(reviews)
    )
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange")
        and "Python" not in plan
    )


def test_filtering_does_not_reparse_json(spark, odd_dir):
    plan = physical_plan(
        parse_lines(read_table(spark, odd_dir, "review_lines")).filter(is_labelled())
    )
    assert plan.count("from_json") == 1


def test_repartitions_only_inputs_with_few_files(spark, reviews, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, 1, n_cores).write.parquet(str(tmp_path / "many"))
    assert "Exchange" not in physical_plan(
        repartition_if_needed(spark.read.parquet(str(tmp_path / "many")))
    )
    assert (
        repartition_if_needed(reviews).select(F.spark_partition_id()).distinct().count()
        == n_cores
    )


def test_skew_join_does_not_shuffle_hot_key_rows(spark):
    join_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 2000)
    skewed_df = spark.range(0, 6000, 1, 8).withColumn("key", join_key)
    totals_df = materialize_to_parquet(
        skewed_df.groupBy("key").agg(F.count("*").alias("total"))
    )
    hot_df, remaining_df = join_skewed_totals(
        skewed_df, totals_df, ["key"], "total", n_hot_keys=10
    )
    assert_same_rows(
        hot_df.select("id", "total"), [(n, 3000) for n in range(0, 6000, 2)]
    )
    assert_same_rows(
        remaining_df.select("id", "total"), [(n, 3) for n in range(1, 6000, 2)]
    )
    assert "hashpartitioning" not in physical_plan(hot_df)
    assert (
        max(
            size for _, size in hot_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(4000).withColumn("odd", F.col("id") % 2)
    expected = [(3999 - n, (3999 - n) % 2, n // 2 + 1) for n in range(2 * k)]
    assert_same_rows(top_k_per_group(df, ["odd"], [F.desc("id")], k, "place"), expected)


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_rows_are_numbered_across_partitions(spark, count):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered_df = add_row_numbers(
            spark.range(count).selectExpr("id * id AS square"),
            [F.desc("square")],
            "n",
            start=1,
        )
        assert_same_rows(
            numbered_df, [((count - n) ** 2, n) for n in range(1, count + 1)]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)


def test_undersized_bloom_filter_does_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 3)
    df = spark.range(300).selectExpr("nullif(int(id), 0) AS key")
    keys_df = spark.range(0, 400, 4)
    assert_same_rows(
        joins.semi_join_keys(df, F.col("key"), keys_df, 100), zip(range(4, 300, 4))
    )
    unmatched_keys = [None, *(n for n in range(300) if n % 4)]
    assert_same_rows(
        joins.anti_join_keys(df, F.col("key"), keys_df, 100), zip(unmatched_keys)
    )


def test_staging_sorts_only_the_first_records(spark, tmp_path):
    lines_df = spark.range(0, 500, 1, 7).selectExpr(
        "499 - id AS line_id", "if(id = 498, ' ', string(499 - id)) AS line"
    )
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        files = write_lines_with_ordered_head(lines_df, str(tmp_path / "export"), 3)
    staged = [
        row.line for row in read_lines(spark, files).orderBy("position").collect()
    ]
    assert (
        sum(shuffle_row_counts) <= 3 * 7
        and staged[:3] == ["0", "2", "3"]
        and len(set(staged)) == len(staged) == 500
    )
