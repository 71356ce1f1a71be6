"""Skew-aware joins for attaching per-key lookup tables to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 200_000
MAX_HOT_KEYS = 50_000


def skew_aware_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str = "n_rows",
    width: Column | int = 1,
) -> DataFrame:
    """Left-join a materialized lookup table that has one row per key, with the key's row count in ``count_col``.

    A small lookup table is broadcast. For a large one, only the hot keys are broadcast: those with more
    than ``1 / MAX_HOT_KEYS`` of the rows, of which there are fewer than ``MAX_HOT_KEYS``. Only rows with
    the remaining keys are shuffled. Each key counts ``width`` times towards both limits, so they also
    bound the broadcast size of a table with array columns.
    """
    rows_per_entry = F.col(count_col) / width
    n_entries, total_rows, max_rows_per_entry = lookup_df.agg(
        F.zeroifnull(F.sum(F.lit(width))), F.sum(count_col), F.max(rows_per_entry)
    ).first()
    if n_entries <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(lookup_df), key, "left").drop(count_col)
    is_hot = rows_per_entry > total_rows / MAX_HOT_KEYS
    hot_df = F.broadcast(lookup_df.filter(is_hot))
    cold_df = lookup_df.filter(~is_hot).hint("merge")
    if max_rows_per_entry <= total_rows / MAX_HOT_KEYS:
        return rows.join(cold_df, key, "left").drop(count_col)
    return (
        rows.join(hot_df, key)
        .unionByName(rows.join(hot_df, key, "left_anti").join(cold_df, key, "left"))
        .drop(count_col)
    )
