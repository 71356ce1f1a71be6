"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the lower-order model, down to a uniform
distribution over the vocabulary plus one unknown token. The weight depends on the context count,
bucketed by powers of two. To learn the weights, some training documents are held out of the counts,
and expectation-maximisation fits the weights to that held-out set.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.columns import text_or_empty
from termsieve.llm.ngram_counts import TokenBlock, CountedCorpus
from termsieve.plans.scratch import materialize_to_parquet

N_BUCKETS = 64

_BINS_PER_DOUBLING = 16
_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-9
_TOKENS_PER_BATCH = 2**16
_SCORES_SCHEMA = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


@dataclass(frozen=True)
class InterpolatedModel:
    """Corpus n-gram counts with interpolation weights per order and context-count bucket."""

    corpus: CountedCorpus
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, trains: Column, order: int = 3, held_out_percent: int = 10
    ) -> "InterpolatedModel":
        """Fit on the rows where ``trains`` is true, and prepare all rows for scoring.

        The held-out set is selected by text hash, so that duplicates cannot leak across the split.
        Once the weights are fitted, scoring uses counts that include the held-out set.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        trains = trains.eqNullSafe(True)
        is_held_out = trains & (
            F.pmod(F.xxhash64(text_or_empty()), F.lit(100)) < held_out_percent
        )
        split_df = docs.select(
            F.col("doc_id").cast("bigint"), "text", trains, is_held_out
        )
        corpus = CountedCorpus.of(
            split_df.toDF("doc_id", "text", "trains", "deleted"), order
        )
        return cls(
            corpus,
            _fit_interpolation_weights(
                materialize_to_parquet(_count_held_out_ngrams(corpus, order)),
                order,
                corpus.n_words,
            ),
        )

    def scores(self) -> DataFrame:
        """Return ``doc_id, trains, n_tokens, n_known, unigram_score, score`` for every row.

        Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended.
        ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability
        of the whole text, and ``unigram_score`` is the same under an add-one unigram model.

        A null or blank text has only the end token. Without training rows every score is 0. Duplicate
        rows are all counted and scored, the id may be null and other columns are ignored. Empty
        input returns an empty result.
        """
        weights = self.weights
        train_totals = self.corpus.train
        vocab_size = self.corpus.n_words

        def score_block(block_row: pa.Table, lookup_results: pa.Table) -> pa.Table:
            block, metrics = TokenBlock(block_row), {}
            probs = np.full(len(block.tokens), 1 / (vocab_size + 1))
            counts_by_order = block.counts(
                lookup_results, "counts", train_totals.n_tokens, train_totals.n_docs
            )
            for bucket_weights in weights:
                counts, context_counts = next(counts_by_order)
                _interpolate(probs, bucket_weights, counts, context_counts)
                del context_counts
                if not metrics:
                    smoothed_total = train_totals.n_tokens + vocab_size + 1
                    metrics["n_known"] = np.add.reduceat(
                        counts > 0, block.starts, dtype=np.int64
                    )
                    metrics["unigram_score"] = np.add.reduceat(
                        np.log10((counts + 1) / smoothed_total), block.starts
                    )
            metrics["score"] = np.add.reduceat(np.log10(probs, out=probs), block.starts)
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "trains": block.trains,
                    "n_tokens": block.lengths,
                    **metrics,
                }
            )

        return _apply_per_block(
            self.corpus.blocks,
            self.corpus.replies.drop("kept_counts"),
            score_block,
            _SCORES_SCHEMA,
        )


def _interpolate(
    probs: np.ndarray,
    bucket_weights: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
) -> None:
    """Interpolate one order's estimates into the lower-order ``probs`` in place, batching to avoid full-block copies."""
    for start in range(0, len(probs), _TOKENS_PER_BATCH):
        batch = slice(start, start + _TOKENS_PER_BATCH)
        weight = bucket_weights[_bucketize_counts(context_counts[batch])]
        probs[batch] = (
            weight * counts[batch] / np.maximum(context_counts[batch], 1)
            + (1 - weight) * probs[batch]
        )


def _bucketize_counts(context_counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count, which is 0 for an unseen context."""
    return np.frexp(context_counts)[1]


def _apply_per_block(
    blocks_df: DataFrame,
    lookup_results_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        blocks_df.groupBy("block")
        .cogroup(lookup_results_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


def _count_held_out_ngrams(corpus: CountedCorpus, order: int) -> DataFrame:
    """Return n-gram frequencies (``times``) per held-out block, with buckets and estimates from the retained counts."""
    retained_totals = corpus.kept

    def compute_ngram_stats(block_row: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block = TokenBlock(block_row)
        highest_order_keys = [keys for _, keys in zip(range(order), block.ngrams())][-1]
        _, first_indices, frequencies = np.unique(
            highest_order_keys, return_index=True, return_counts=True
        )
        columns = {"times": frequencies}
        for n, (counts, context_counts) in enumerate(
            block.counts(
                lookup_results,
                "kept_counts",
                retained_totals.n_tokens,
                retained_totals.n_docs,
            )
        ):
            columns[f"bucket_{n}"] = _bucketize_counts(context_counts[first_indices])
            columns[f"estimate_{n}"] = (
                counts[first_indices] / np.maximum(context_counts[first_indices], 1)
            ).astype(np.float32)
        return pa.table(columns)

    schema = ", ".join(
        ["times bigint", *(f"bucket_{n} int, estimate_{n} float" for n in range(order))]
    )
    lookup_results_df = corpus.replies.filter(F.length("kept_counts") > 0).drop(
        "counts"
    )
    return _apply_per_block(
        corpus.blocks.filter("deleted"), lookup_results_df, compute_ngram_stats, schema
    )


def _fit_interpolation_weights(
    ngrams_df: DataFrame, order: int, vocab_size: int
) -> np.ndarray:
    """Fit the weights one order at a time, starting with unigrams. An empty bucket inherits the previous bucket's weight.

    An n-gram's responsibility depends only on the ratio of its estimate to the lower-order model's, so
    one pass aggregates the ratios into a fine-grained histogram of bounded size, and EM iterates on that.
    """
    weights = np.zeros((order, N_BUCKETS))
    lower_order_prob = F.lit(1 / (vocab_size + 1))
    for n in range(order):
        bucket = F.col(f"bucket_{n}")
        estimate = F.col(f"estimate_{n}")
        log_ratio = (
            F.rint(F.log2(estimate / lower_order_prob) * _BINS_PER_DOUBLING)
            / _BINS_PER_DOUBLING
        )
        histogram_df = ngrams_df.groupBy(bucket, F.zeroifnull(F.pow(2, log_ratio))).agg(
            F.sum("times")
        )
        buckets, ratios, frequencies = (
            np.array(sorted(histogram_df.collect())).reshape(-1, 3).T
        )
        weight = 0.5
        for bucket_index in range(1, N_BUCKETS):
            if (in_bucket := buckets == bucket_index).any():
                weight = fit_mixture_weight(ratios[in_bucket], frequencies[in_bucket])
            weights[n, bucket_index] = weight
        bucket_weight = F.lit(weights[n])[bucket]
        lower_order_prob = (
            bucket_weight * estimate + (1 - bucket_weight) * lower_order_prob
        )
    return weights


def fit_mixture_weight(ratios: np.ndarray, frequencies: np.ndarray) -> float:
    """Estimate the weight of the first of two models by expectation-maximisation, given event likelihood ratios.

    A pseudo-count of one for each model keeps the weight away from 0 and 1.
    """
    weight = 0.5
    for _ in range(_MAX_ITERATIONS):
        responsibility = weight * ratios / (weight * ratios + 1 - weight)
        prev_weight = weight
        weight = (frequencies @ responsibility + 1) / (frequencies.sum() + 2)
        if abs(weight - prev_weight) < _TOLERANCE:
            break
    return weight
