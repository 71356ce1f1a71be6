"""Fast approximate corpus statistics that avoid shuffling terms."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.plans.scratch import materialize

# 2^15 registers give a relative standard error of 0.6%.
_LOG_REGISTERS = 15

# A frequent-items sketch that tracks m terms overcounts by at most
# _OVERCOUNT * total_tokens / m, and never undercounts.
_OVERCOUNT = 3.5 * 0.75

# Sketches are merged in this many groups first, so that no single task receives all of them.
_MERGE_GROUPS = 512


def estimate_distinct_terms(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Estimate distinct terms per category and overall with HyperLogLog. Review and token counts are exact."""
    category_stats = materialize(
        reviews.select(
            "category", F.posexplode_outer(tokenizer.tokens()).alias("position", "term")
        )
        .groupBy("category")
        .agg(
            F.count_if(F.zeroifnull("position") == 0).alias("n_docs"),
            F.count("term").alias("n_tokens"),
            F.hll_sketch_agg("term", _LOG_REGISTERS).alias("sketch"),
        )
    )
    corpus_estimate = category_stats.select(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    estimates = {
        "distinct_terms": F.hll_sketch_estimate("sketch"),
        "corpus_distinct_terms": corpus_estimate,
    }
    return category_stats.withColumns(estimates).drop("sketch")


def estimate_frequent_terms(
    reviews: DataFrame, tokenizer: Tokenizer, one_in: int = 5000
) -> DataFrame:
    """Return ``(term, est_count, total_tokens)`` for every term with a relative frequency above ``1 / one_in``.

    Memory usage depends only on ``one_in``. Counts are overestimated by less than half the
    threshold, so terms below half the threshold are never reported.
    """
    max_items_tracked = F.lit(math.ceil(2 * one_in * _OVERCOUNT))
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    sketch = (
        reviews.select(F.explode(tokenizer.words()).alias("term"))
        .filter(~tokenizer.is_stopword("term"))
        .withColumn("group", merge_group)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("term"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
        # A global aggregate would create a sketch for each empty partition, which Spark cannot merge.
        .groupBy(F.lit(True).alias("everything"))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("n_tokens").alias("total_tokens"),
        )
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    estimates = sketch.select(
        F.inline(candidates).alias("term", "est_count"), "total_tokens"
    )
    return estimates.filter(F.col("est_count") > F.col("total_tokens") / one_in)


def estimate_length_quantiles(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate per-category percentiles of tokens per review, with relative rank error at most ``1 / accuracy``."""
    lengths = reviews.select("category", F.size(tokenizer.tokens()).alias("length"))
    quantiles = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], accuracy
    )
    return lengths.groupBy("category").agg(
        F.count("*").alias("n_docs"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
        F.max("length").alias("max_length"),
    )
