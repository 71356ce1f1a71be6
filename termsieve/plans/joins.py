"""Join helpers that broadcast only DataFrames known to be small and avoid shuffling hot keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000

# Maximum Bloom filter size in 64-bit words. Each key sets a few bits within a single word.
MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if a narrow DataFrame of at most ``n_rows`` rows is small, else a sort-merge join."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def semi_join_keys(
    rows: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``, a single-column DataFrame of at most ``n_keys`` rows.

    If there are too many keys to broadcast, rows are prefiltered with a Bloom filter before the shuffle.
    """
    if n_keys > MAX_BROADCAST_ROWS:
        rows, _ = split_by_bloom_filter(rows, key, keys, n_keys)
    return _join_keys(rows, key, keys, n_keys, "left_semi")


def anti_join_keys(
    rows: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> DataFrame:
    """Return the rows that :func:`semi_join_keys` excludes. Rows rejected by the Bloom filter are not shuffled."""
    if n_keys <= MAX_BROADCAST_ROWS:
        return _join_keys(rows, key, keys, n_keys, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, key, keys, n_keys)
    return unmatched.union(_join_keys(candidates, key, keys, n_keys, "left_anti"))


def _join_keys(
    rows: DataFrame, key: Column, keys: DataFrame, n_keys: int, how: str
) -> DataFrame:
    key_col = unique_column_name(rows, "key")
    return rows.join(
        broadcast_if_small(keys.toDF(key_col), n_keys), key == F.col(key_col), how
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter built from ``keys``."""
    n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")

    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(n_words))

    def bit_mask(value: Column) -> Column:
        positions = (
            F.pmod(F.hash(value, F.lit(seed)), F.lit(64))
            for seed in range(_BITS_PER_KEY)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        )
        return reduce(lambda left, right: left.bitwiseOR(right), masks)

    build_key = keys[0]
    key = key.cast(keys.schema[0].dataType)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index(build_key).alias(word_col)).agg(
            F.bit_or(bit_mask(build_key)).alias(bits_col)
        )
    )
    might_contain = (
        key.isNotNull()
        & (word_index(key) == F.col(word_col))
        & (F.col(bits_col).bitwiseOR(bit_mask(key)) == F.col(bits_col))
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def join_skewed_totals(
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    total_col: str,
    n_hot_keys: int,
    grand_total: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Join each row to its key's ``total_col``, for two large materialized tables with skewed join keys.

    Returns the hot-key rows and the remaining rows. A key's total must be at least its row count.
    A key is hot if it accounts for over ``1 / n_hot_keys`` of the grand total, so fewer than
    ``n_hot_keys`` totals are broadcast. Hot keys use a broadcast join; only the remaining rows are shuffled.
    Pass ``grand_total``, if known, to avoid an extra scan of ``totals``.
    """
    if grand_total is None:
        grand_total = totals.agg(F.zeroifnull(F.sum(total_col))).first()[0]
    is_hot = F.col(total_col) > grand_total / n_hot_keys
    hot_totals = F.broadcast(totals.filter(is_hot))
    # A left join lets both outputs reuse one broadcast. An anti join would need a second, keys-only broadcast.
    cold_rows = (
        rows.join(hot_totals, list(keys), "left")
        .filter(F.col(total_col).isNull())
        .drop(total_col)
    )
    return rows.join(hot_totals, list(keys)), cold_rows.join(
        totals.filter(~is_hot), list(keys)
    )
