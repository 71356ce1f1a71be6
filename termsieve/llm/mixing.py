"""Upsample and downsample documents to give each source its share of a word budget, entirely in Spark SQL."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.columns import WORD, digest, text_or_empty
from termsieve.llm.joins import skew_aware_left_join
from termsieve.plans.joins import unique_column_name
from termsieve.plans.ordering import add_row_numbers
from termsieve.plans.scratch import materialize_to_parquet

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` of zero or more to a table with one row for each ``source`` and its ``source_size``."""


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name; the key ``None`` matches the null source."""
    _validate_weights([*weights.values(), default])
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = add_row_numbers(sources_df, [F.asc_nulls_last("source")], "turn")
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return numbered_df.withColumn("weight", weight).drop("turn")

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and none below zero")


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines how many copies of each document to emit.

    A source's sampling rate is its target divided by its size. Each of its documents gets ``floor(rate)``
    copies, plus one if a seeded hash of its id and text falls below the fractional part of the rate,
    so sampling is deterministic.

    A null or blank text has size 0, and long texts are not truncated. The null source is treated like
    any other. A source with no words or zero weight has rate 0. Duplicate rows are all counted and get
    the same number of copies; the id may be null. Empty input returns empty results.
    """

    sizes: DataFrame
    sources: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weighting: Weighting,
        budget: float = 1.0,
        max_repeats: int = 3,
        seeds: Sequence[int] = range(32),
    ) -> "Mix":
        """Allocate ``budget`` times the corpus word count across sources by weight.

        Each target is capped at ``max_repeats`` times the source's size; the excess is redistributed to
        the other sources. Each source uses the seed in ``seeds`` whose sampled word count is closest to
        its target, which matters for small sources with a few long documents.
        """
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
        sizes_df = materialize_to_parquet(
            docs.select(
                "doc_id",
                "source",
                word_count.alias("size"),
                _row_hash().alias("ticket"),
            )
        )
        sizes_df = sizes_df.withColumn("key", digest("source"))
        totals_df = sizes_df.groupBy("key", "source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
        rates_df = _with_sampling_rates(
            materialize_to_parquet(weighting(materialize_to_parquet(totals_df))),
            budget,
            max_repeats,
        )
        return cls(
            sizes_df,
            materialize_to_parquet(
                rates_df.join(_select_best_seeds(sizes_df, rates_df, seeds), "key")
            ),
        )

    def allocation(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, source, rate, copies`` for every row, including unsampled rows."""
        joined_df = skew_aware_left_join(self.sizes, self.sources.drop("source"), "key")
        copies = _sample_copy_count(F.col("ticket"), F.col("rate"), F.col("seed"))
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "source",
            "rate",
            copies.alias("copies"),
        )

    def emit(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, numbered from 1 in ``copy``, replacing any existing column with that name."""
        key_col, sampling_col, count_col = (
            unique_column_name(docs, name) for name in ("key", "draw", "n_rows")
        )
        sampling_params_df = self.sources.select(
            "key", F.struct("rate", "seed"), "n_rows"
        ).toDF(key_col, sampling_col, count_col)
        joined_df = skew_aware_left_join(
            docs.withColumn(key_col, digest("source")),
            sampling_params_df,
            key_col,
            count_col,
        )
        joined_df = joined_df.withColumn(
            sampling_col,
            _sample_copy_count(
                _row_hash(), F.col(sampling_col)["rate"], F.col(sampling_col)["seed"]
            ),
        )
        sampled_df = joined_df.filter(F.col(sampling_col) > 0)
        return sampled_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.col(sampling_col).cast("int")))
        ).drop(key_col, sampling_col)


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _sample_copy_count(row_hash: Column, rate: Column, seed: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(row_hash, seed.cast("bigint")), 11) / 2.0**53
    )
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("bigint")


def _with_sampling_rates(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` and ``rate``, raising the words per unit of weight until capped sources' excess is redistributed."""
    weight = F.col("weight")
    max_target = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_target
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_target).otherwise(0.0)
        )
        n_capped, next_words_per_weight = sources_df.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped <= prev_n_capped or next_words_per_weight is None:
            break
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped
    rate = F.when(
        F.col("source_size") > 0,
        F.least(
            weight * words_per_weight / F.col("source_size"), F.lit(float(max_repeats))
        ),
    )
    return sources_df.withColumns(
        {
            "target": F.least(weight * words_per_weight, max_target),
            "rate": rate.otherwise(0.0),
        }
    )


def _select_best_seeds(
    sizes_df: DataFrame, rates_df: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: int) -> Column:
        sampled_words = F.sum(
            F.col("size")
            * _sample_copy_count(F.col("ticket"), F.col("rate"), F.lit(seed))
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(seed).cast("bigint").alias("seed"),
        )

    joined_df = skew_aware_left_join(
        sizes_df, rates_df.select("key", "target", "rate", "n_rows"), "key"
    )
    best_seed = F.array_min(F.array(*map(evaluate_seed, seeds)))["seed"]
    return (
        joined_df.groupBy("key", "target").agg(best_seed.alias("seed")).drop("target")
    )
