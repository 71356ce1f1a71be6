"""Rank the most discriminative terms in each category by the chi-square score of term presence.

The corpus is scanned and tokenized once to produce document counts per category and term.
All other results, including category sizes, are derived from those counts.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsieve.functions.statistics import (
    contingency_cells,
    presence_chi2,
    contingency_determinant,
    chi2_sort_key,
    safe_divide,
)
from termsieve.functions.text import ANY_TERM, Tokenizer
from termsieve.operators.corpus import is_rankable
from termsieve.plans.joins import (
    join_skewed_totals,
    broadcast_if_small,
    unique_column_name,
)
from termsieve.plans.ordering import add_row_numbers, top_k_per_group
from termsieve.plans.scratch import setting, materialize_to_parquet

TOP_TERMS = 75

# Up to this many categories, category sizes are broadcast and term totals are computed with
# a window. Above it, both use skew-aware joins that handle hot keys separately.
FEW_CATEGORIES = 10_000
HOT_KEYS = 500_000

_POSITIONS_PER_ROW = 10_000
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def presence_counts(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    within: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count the reviews containing each term: ``(*within, category, term, n_docs)``.

    The ``ANY_TERM`` row counts all reviews in a category. A ``weight`` of -1
    retracts a review's counts.
    """
    group_cols = [*within, "category"]
    terms = F.array_append(F.array_distinct(tokenizer.words()), ANY_TERM)
    weight = F.lit(1) if weight is None else weight
    return (
        reviews.select(
            *group_cols, weight.alias("weight"), F.explode(terms).alias("term")
        )
        .filter(~tokenizer.is_stopword("term"))
        .groupBy(*group_cols, "term")
        .agg(F.sum("weight").alias("n_docs"))
    )


def count_terms(counts: DataFrame) -> DataFrame:
    """Sum presence counts over categories: ``(term, term_docs, n_categories)``."""
    return (
        counts.filter(F.col("term") != ANY_TERM)
        .groupBy("term")
        .agg(F.sum("n_docs").alias("term_docs"), F.count("*").alias("n_categories"))
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


class TermRanking:
    """Term scores and rankings over presence counts, which should be materialized as they are read repeatedly.

    Each group of the ``within`` columns is treated as a separate corpus. If the ``ANY_TERM`` rows
    are stored in a separate partition, pass its partition filter as ``is_size``.
    """

    def __init__(
        self,
        counts: DataFrame,
        within: Sequence[str] = (),
        is_size: Column | None = None,
    ):
        self.within = list(within)
        self._keys = [*within, "category"]
        is_size = F.col("term") == ANY_TERM if is_size is None else is_size
        self.pairs = counts.filter(~is_size).select(*self._keys, "term", "n_docs")
        self.sizes = counts.filter(is_size).select(
            *self._keys, F.col("n_docs").alias("category_docs")
        )
        totals = self.sizes.agg(F.count("*"), F.zeroifnull(F.sum("category_docs")))
        self.n_categories, self.n_docs = totals.first()

    @classmethod
    def of(
        cls, reviews: DataFrame, tokenizer: Tokenizer, within: Sequence[str] = ()
    ) -> "TermRanking":
        """Build a ranking from the rankable reviews, storing category sizes separately for partition pruning."""
        counts = presence_counts(reviews.filter(is_rankable()), tokenizer, within)
        is_size_col = unique_column_name(counts, "is_size")
        # Allow more concurrent writers than the two a task needs, so Spark skips the sort before writing.
        with setting(reviews.sparkSession, _OPEN_FILES, "3"):
            counts = materialize_to_parquet(
                counts.withColumn(is_size_col, F.col("term") == ANY_TERM),
                partition_by=[is_size_col],
            )
        return cls(counts, within, F.col(is_size_col))

    def pairs_with_sizes(self) -> DataFrame:
        """Return the counts per category and term, joined with the category size."""
        return _union(self._with_sizes(self.pairs))

    def scores(self) -> DataFrame:
        """Return the 2x2 contingency table and chi-square score of each observed category-term pair."""
        return _union(self._margins()).select(
            *self._keys, "term", *contingency_cells(), presence_chi2().alias("chi2")
        )

    def top_terms(self, k: int = TOP_TERMS) -> DataFrame:
        """Return the top ``k`` terms per category by score, breaking ties by code point.

        The score is unsigned, so a term that is unusually rare in a category can rank high.
        """
        top_k = _union(self._best(df, self._keys, k) for df in self._margins())
        return top_k.select(*self._keys, "term_rank", "term", "chi2")

    def signed_top_terms(self, k: int = TOP_TERMS) -> DataFrame:
        """Return the ``k`` most over-represented and ``k`` most under-represented terms per category.

        Terms that never occur in the category are also candidates.
        """
        if self.within:
            raise ValueError("a signed ranking takes one corpus at a time")
        determinant = contingency_determinant()
        candidates = (
            _union(self._margins())
            .unionByName(self._commonest_absent_terms(k))
            .filter(determinant != 0)
            .withColumn("direction", F.when(determinant > 0, "over").otherwise("under"))
        )
        group_cols = ["category", "direction"]
        return self._best(candidates, group_cols, k).select(
            *group_cols, "term_rank", "term", "n_docs", "chi2"
        )

    @staticmethod
    def _best(margins: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
        with_sort_key = margins.withColumn("key", chi2_sort_key())
        order = [F.desc("key.whole"), F.desc("key.digits"), F.desc("key.tail"), "term"]
        return top_k_per_group(
            with_sort_key, group_cols, order, k, "term_rank"
        ).withColumn("chi2", presence_chi2())

    def _margins(self) -> list[DataFrame]:
        """Return the category-term pairs with their marginal totals, as DataFrames with disjoint categories."""
        term_keys = [*self.within, "term"]
        if self.n_categories <= FEW_CATEGORIES:
            pairs = self.pairs.withColumn(
                "term_docs", F.sum("n_docs").over(Window.partitionBy(*term_keys))
            )
        else:
            term_totals = materialize_to_parquet(
                self.pairs.groupBy(*term_keys).agg(F.sum("n_docs").alias("term_docs"))
            )
            pairs = _union(
                join_skewed_totals(
                    self.pairs, term_totals, term_keys, "term_docs", HOT_KEYS
                )
            )
        if not self.within:
            return [
                df.withColumn("corpus_docs", F.lit(self.n_docs))
                for df in self._with_sizes(pairs)
            ]
        corpus_sizes = self.sizes.groupBy(*self.within).agg(
            F.sum("category_docs").alias("corpus_docs")
        )
        return self._with_sizes(
            pairs.join(broadcast_if_small(corpus_sizes, self.n_categories), self.within)
        )

    def _with_sizes(self, pairs: DataFrame) -> list[DataFrame]:
        if self.n_categories <= FEW_CATEGORIES:
            return [pairs.join(F.broadcast(self.sizes), self._keys)]
        return list(
            join_skewed_totals(
                pairs, self.sizes, self._keys, "category_docs", HOT_KEYS, self.n_docs
            )
        )

    def _commonest_absent_terms(self, k: int) -> DataFrame:
        """Return marginal totals for at least the top ``k`` terms absent from each category.

        An absent term's score increases with its document frequency. A category with p terms
        lacks at least k of the p + k most frequent terms, so only those are considered. This keeps
        the cost linear in the number of pairs and avoids a category-by-vocabulary cross join.
        """
        ranked_terms = add_row_numbers(
            count_terms(self.pairs), [F.desc("term_docs"), "term"], "position"
        )
        last_positions = self.pairs.groupBy("category").agg(
            (F.count("*") + k - 1).alias("last")
        )
        chunk_starts = F.sequence(F.lit(0), "last", F.lit(_POSITIONS_PER_ROW))
        positions = F.sequence(
            "start", F.least("last", F.col("start") + _POSITIONS_PER_ROW - 1)
        )
        n_partitions = int(
            self.pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            last_positions.join(self.sizes, "category", "right")
            .fillna({"last": k - 1})
            .withColumn("start", F.explode(chunk_starts))
            .repartition(n_partitions, "category", "start")
            .withColumn("position", F.explode(positions))
            # Spark cannot estimate the size after explode, so force a sort-merge join to prevent a broadcast.
            .hint("merge")
            .join(ranked_terms, "position")
            .join(self.pairs, ["category", "term"], "left_anti")
            .select("category", "term", "term_docs", "category_docs")
            .withColumns({"n_docs": F.lit(0), "corpus_docs": F.lit(self.n_docs)})
        )


def compare_with_sample(
    reviews: DataFrame, tokenizer: Tokenizer, is_sampled: Column, k: int = TOP_TERMS
) -> DataFrame:
    """Count how many of each category's top terms are recovered by ranking only the sampled reviews.

    Both rankings are computed from a single pass over the texts.
    """
    counts = materialize_to_parquet(
        presence_counts(
            reviews.filter(is_rankable()).withColumn("sampled", is_sampled),
            tokenizer,
            ["sampled"],
        )
    )
    full_counts = counts.groupBy("category", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.lit(False).alias("sampled")
    )
    ranking = TermRanking(
        full_counts.unionByName(counts.filter("sampled")), ["sampled"]
    )

    sizes = ranking.sizes.groupBy("category").agg(
        F.expr("sum(if(sampled, 0, category_docs)) AS n_docs"),
        F.expr("sum(if(sampled, category_docs, 0)) AS n_sampled"),
    )
    grouped_terms = ranking.top_terms(k).groupBy("category", "term")
    overlap = (
        grouped_terms.agg(
            F.bool_or(~F.col("sampled")).alias("in_whole"),
            F.bool_or("sampled").alias("in_sample"),
        )
        .filter("in_whole")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_top_terms"), F.count_if("in_sample").alias("n_found")
        )
    )
    agreement = sizes.join(overlap, "category", "left").fillna(0)
    return agreement.withColumn(
        "found_share", safe_divide(F.col("n_found"), F.col("n_top_terms"))
    )


def with_previous_rank(top_terms: DataFrame, period_col: str) -> DataFrame:
    """Add each term's rank in its category for the previous period (the integer ``period_col`` minus one)."""
    window = Window.partitionBy("category", "term").orderBy(period_col)
    in_previous_period = F.lag(period_col).over(window) == F.col(period_col) - 1
    return top_terms.withColumn(
        "previous_rank", F.when(in_previous_period, F.lag("term_rank").over(window))
    )
