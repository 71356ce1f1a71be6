"""Top-k selection and row numbering without sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsieve.plans.scratch import materialize

_NUM_SALT_BUCKETS = 256
_MAX_MERGED_ROWS = 5_000_000

# monotonically_increasing_id stores the row's position within its partition in this many
# low bits, and the partition ID in the upper bits.
_POSITION_BITS = 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    A partial top-k reduces each group before its rows are shuffled to one task. Spark does this
    automatically for a small ``k``; for a larger ``k``, groups are split by salting.
    """

    def take_top_k(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    conf = df.sparkSession.conf
    if not group_cols:
        # A single task merges the top k rows of every partition, so cap the partition count.
        if k * int(conf.get("spark.sql.shuffle.partitions")) > _MAX_MERGED_ROWS:
            df = df.repartition(_NUM_SALT_BUCKETS)
        return take_top_k(df.orderBy(*order).limit(k))
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_k(
            df, *group_cols, F.pmod(F.hash(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
    return take_top_k(df, *group_cols)


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, assigned by ``order``.

    Range partitions are sorted and numbered in parallel; only their row counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    return sorted_df.withColumn(
        output_col,
        F.lit(list(offsets))[partition_id] + F.col(output_col) % 2**_POSITION_BITS,
    )
