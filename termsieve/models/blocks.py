"""Training vectors cached across the cluster for iterative jobs."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.models import kernels
from termsieve.models.features import CountedReviews
from termsieve.models.training_sets import TrainingSet
from termsieve.operators.selection import NO_FOLD
from termsieve.plans.scratch import cached, materialize

# Bounds on the non-zero entries per partition: enough to justify the task overhead, and about 128 MB at most.
MIN_ENTRIES = 60_000
MAX_ENTRIES = 8_000_000

# With this many non-zeros from one training set, a partition's compute cost outweighs sending its sums for all sets.
AMPLE_ENTRIES = 500_000

# Maximum number of weights broadcast per pass, across all training sets. Larger workloads take several passes.
MAX_WEIGHTS = 4_000_000

# Partial sums are collected directly to the driver only if they are few and small. Otherwise the executors
# tree-aggregate them to one per training set, with each tree node reading a bounded number of bytes.
MAX_FETCHED_SUMS = 16
MAX_FETCHED_BYTES = 32 * 2**20
MAX_MERGED_BYTES = 256 * 2**20


@dataclass(frozen=True)
class TrainingBlocks:
    """The reviews of several training sets, split into ``n_shards`` shards. Sets are identified by index."""

    rows: DataFrame
    recipes: Broadcast
    training_sets: Sequence[TrainingSet]
    n_shards: int

    def moments(self) -> list[np.ndarray]:
        """Return each training set's feature sums, followed by the sums of squares."""
        sums = self._add_up(
            kernels.moments, dict.fromkeys(range(len(self.training_sets)), [None])
        )
        feature_counts = [
            len(training_set.features.terms) for training_set in self.training_sets
        ]
        return [
            sums[set_no][0] if set_no in sums else np.zeros(2 * n_features)
            for set_no, n_features in enumerate(feature_counts)
        ]

    def gram_products(self, probes: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Multiply each training set's probe row vectors, if any, by the Gram matrix of its features."""
        return self._add_up(kernels.gram_products, probes)

    def hinge_sums(
        self, trials_by_set: Sequence[Sequence[tuple]]
    ) -> dict[int, np.ndarray]:
        """Return one row of :func:`kernels.hinge_sums` per trial for each training set that has trials.

        Duplicate trials, such as a category's first trial under each penalty, are evaluated only once.
        """
        unique_trials, inverse_indices = {}, {}
        for set_no, trials in enumerate(trials_by_set):
            unique_trials[set_no], inverse_indices[set_no] = _deduplicate_trials(trials)
        return {
            set_no: sums[inverse_indices[set_no]]
            for set_no, sums in self._add_up(kernels.hinge_sums, unique_trials).items()
        }

    def _add_up(
        self, kernel: Callable, requests: Mapping[int, Sequence]
    ) -> dict[int, np.ndarray]:
        """Sum ``kernel`` over all blocks, returning one row per request for each training set."""
        results_by_set = {}
        for batch in self._turns(requests):
            for set_no, sums in self._one_pass(kernel, batch):
                results_by_set.setdefault(set_no, []).append(
                    sums.reshape(len(batch[set_no]), -1)
                )
        return {set_no: np.vstack(rows) for set_no, rows in results_by_set.items()}

    def _width(self, set_no: int) -> int:
        return len(self.training_sets[set_no].features.terms) + 1

    def _turns(self, requests: Mapping[int, Sequence]) -> Iterator[dict[int, list]]:
        batch, n_weights = {}, 0
        for set_no, request in (
            (set_no, request)
            for set_no, set_requests in requests.items()
            for request in set_requests
        ):
            if batch and n_weights + self._width(set_no) > MAX_WEIGHTS:
                yield batch
                batch, n_weights = {}, 0
            batch.setdefault(set_no, []).append(request)
            n_weights += self._width(set_no)
        if batch:
            yield batch

    def _one_pass(
        self, kernel: Callable, requests: Mapping[int, Any]
    ) -> list[tuple[int, np.ndarray]]:
        # Upper bound on the size of each sum: two doubles per weight, plus a few extra.
        sum_bytes = [
            16 * len(set_requests) * (self._width(set_no) + 2)
            for set_no, set_requests in requests.items()
        ]
        fan_in = max(MAX_MERGED_BYTES // max(sum_bytes), 2)
        n_partitions = self.n_shards
        requests_bc = self.rows.sparkSession.sparkContext.broadcast(requests)
        try:
            sums_df = self.rows.mapInArrow(
                partial(kernels.measure_blocks, kernel, self.recipes, requests_bc),
                kernels.SUMS,
            )
            can_collect = (
                n_partitions <= MAX_FETCHED_SUMS
                and n_partitions * sum(sum_bytes) <= MAX_FETCHED_BYTES
            )
            while n_partitions > 1 and not can_collect:
                n_partitions = math.ceil(n_partitions / fan_in)
                sums_df = _partition_by_training_set(
                    sums_df, list(requests), n_partitions
                ).mapInArrow(kernels.merge_sums, kernels.SUMS)
            return list(
                kernels.read_sums(kernels.merge_sums(sums_df.toArrow().to_batches()))
            )
        finally:
            requests_bc.destroy()


@contextmanager
def cached_blocks(
    counted: CountedReviews, training_sets: Sequence[TrainingSet]
) -> Iterator[TrainingBlocks]:
    """Pack the reviews into blocks once for all training sets, and cache them for the duration of the context.

    A single training set is stored as precomputed feature vectors. Multiple sets share the term
    counts, and each task applies a set's folds and IDF. The cache is backed by a checkpoint, so
    recovering from a lost executor requires a re-read but no re-tokenization.
    """
    for training_set in training_sets:
        training_set.check_trainable()
    spark = counted.rows.sparkSession
    categories = sorted(
        {
            category
            for training_set in training_sets
            for category in training_set.category_sizes
        }
    )
    block_specs_bc = spark.sparkContext.broadcast(
        [
            _build_block_spec(training_set, counted, categories)
            for training_set in training_sets
        ]
    )
    uses_folds = any(training_set.left_out != NO_FOLD for training_set in training_sets)
    reviews_df = counted.rows.select(
        "category", F.col("fold") if uses_folds else F.lit(0).alias("fold"), "counts"
    )
    n_shards = choose_num_shards(spark, training_sets)
    # Sort so that most blocks in a large shard hold a single category, which makes them cheaper to evaluate.
    shards_df = reviews_df.repartition(n_shards).sortWithinPartitions("category")
    packed_df = shards_df.mapInArrow(
        partial(kernels.pack_blocks, categories, block_specs_bc), "block binary"
    )

    # With fewer shards than cores, several tasks read the same shard, each for one group of training sets.
    n_groups = min(
        math.ceil(spark.sparkContext.defaultParallelism / n_shards), len(training_sets)
    )
    set_groups = [[] for _ in range(n_groups)]
    for set_no in sorted(
        range(len(training_sets)), key=lambda i: -training_sets[i].n_entries
    ):
        min(
            set_groups,
            key=lambda group: sum(training_sets[i].n_entries + 1 for i in group),
        ).append(set_no)
    with cached(materialize(packed_df)) as blocks_df:
        blocks_df = reduce(
            DataFrame.union,
            (blocks_df.withColumn("set_nos", F.lit(group)) for group in set_groups),
        )
        yield TrainingBlocks(blocks_df, block_specs_bc, training_sets, n_shards)
    block_specs_bc.destroy()


def _deduplicate_trials(trials: Sequence[tuple]) -> tuple[list[tuple], list[int]]:
    """Return the unique trials and the index of each input trial in that list."""
    keys = [
        (label, width, slopes.tobytes(), weights.tobytes())
        for label, width, slopes, weights in trials
    ]
    unique_trials = dict(zip(keys, trials))
    index_by_key = {key: index for index, key in enumerate(unique_trials)}
    return list(unique_trials.values()), [index_by_key[key] for key in keys]


def _build_block_spec(
    training_set: TrainingSet, counted: CountedReviews, categories: Sequence[str]
) -> kernels.BlockSpec:
    label_by_category = {
        category: label for label, category in enumerate(training_set.categories)
    }
    label_lookup = np.array(
        [label_by_category.get(category, -1) for category in categories], np.int32
    )
    held_out_folds = range(
        training_set.left_out,
        2**31 if training_set.onwards else training_set.left_out + 1,
    )
    return (
        held_out_folds,
        label_lookup,
        np.array(training_set.features.idf),
        counted.weighting(training_set.features),
    )


def choose_num_shards(
    spark: SparkSession,
    training_sets: Sequence[TrainingSet],
    min_entries: int = MIN_ENTRIES,
) -> int:
    """Return the number of review partitions needed to fully use the cluster across all training sets.

    For a large corpus this is a multiple of the core count, so that no task waits for a shard
    cached on another executor and no pass ends with idle cores.
    """
    entry_counts = [training_set.n_entries for training_set in training_sets]
    n_cores = spark.sparkContext.defaultParallelism
    if max(entry_counts) >= n_cores * AMPLE_ENTRIES:
        return n_cores * math.ceil(max(entry_counts) / (n_cores * MAX_ENTRIES))
    entries_per_core = sum(entry_counts) / n_cores
    return max(
        round(max(entry_counts) / min(max(entries_per_core, min_entries), MAX_ENTRIES)),
        1,
    )


def _partition_by_training_set(
    sums_df: DataFrame, set_nos: list[int], n_partitions: int
) -> DataFrame:
    """Repartition the partial sums so that each training set has ``n_partitions`` dedicated partitions."""
    first_partition_id = (
        F.array_position(F.lit(set_nos), F.col("set_no")) - 1
    ) * n_partitions
    keyed_df = sums_df.withColumn(
        "part", (first_partition_id + F.spark_partition_id() % n_partitions).cast("int")
    )
    return keyed_df.repartitionById(len(set_nos) * n_partitions, "part").drop("part")
