"""Test that every skew-aware join strategy matches a plain left join and respects the broadcast limits."""

import pytest
from pyspark.sql import functions as F

from termsieve.llm import joins
from termsieve.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows

# Join key -> (row count, array length). Keys 1 and 2 are equally hot, with a narrow and a wide lookup row respectively.
KEYS = {1: (40, 1), 2: (40, 50), 3: (1, 2)}
SCHEMA = "key bigint, n_rows bigint, items array<bigint>"


@pytest.mark.parametrize(
    "max_keys, max_hot_keys, by_width, expected",
    [
        (3, 5, False, {1, 2, 3}),
        (2, 5, False, {1, 2}),
        (53, 5, True, {1, 2, 3}),
        (52, 5, True, {1}),
        (52, 2, True, set()),
    ],
)
def test_broadcasts_only_keys_within_limits(
    spark, monkeypatch, max_keys, max_hot_keys, by_width, expected
):
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    expected_rows = [
        (key, length) for key, (n_rows, length) in KEYS.items() for _ in range(n_rows)
    ]
    expected_rows += [(4, None), (None, None)]
    left_df = create_small_dataframe(
        spark, [(key,) for key, _ in expected_rows], "key bigint"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(key, n_rows, [0] * length) for key, (n_rows, length) in KEYS.items()],
        SCHEMA,
    )

    joined_df = joins.skew_aware_left_join(
        left_df, lookup_df, "key", width=F.size("items") if by_width else 1
    )

    assert_same_rows(joined_df.select("key", F.size("items")), expected_rows)
    assert {row["key"] for df in broadcast_dfs for row in df.collect()} == expected


def test_empty_lookup_table_leaves_all_rows_unmatched(spark):
    lookup_df = spark.createDataFrame([], SCHEMA)
    joined_df = joins.skew_aware_left_join(
        create_small_dataframe(spark, [(1,)], "key bigint"),
        lookup_df,
        "key",
        width=F.size("items"),
    )
    assert_same_rows(joined_df, [(1, None)])
