"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only
the normal equations, which are summed across partitions. Their size is independent of the row count.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.arrays import (
    Words,
    build_byte_mask,
    map_texts,
    positions_in_segments,
    segment_sums,
    to_utf8_buffer,
)
from termsieve.llm.calibration import Isotonic
from termsieve.plans.scratch import materialize_to_parquet

# Byte classes whose frequencies are used as statistics: uppercase, digits, sentence terminators, separators, symbols.
_BYTE_CLASS_MASKS = [
    build_byte_mask(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".!?",
        ",;:",
        "#$%&*+<=>@[\\]^_{|}~",
    )
]
N_STATISTICS = 10 + len(_BYTE_CLASS_MASKS)

_PENALTIES = 10.0 ** np.arange(-3, 2)
_ROWS_PER_PARTITION = 1_000_000
_BINS_PER_UNIT = 1_000


def text_statistics(text: Column | str = "text") -> Column:
    """Return an array of length, word shape, repetition and character class statistics for the full text.

    Null is treated as an empty string, for which all statistics are 0.
    """
    return map_texts(_compute_statistics, text, "array<double>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    words = Words.of(pc.ascii_lower(texts))
    lines = Words.of(pc.replace_substring(texts, " ", ""), build_byte_mask(b"\n "))
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / n_words

    def duplicate_ngram_ratio(tokens: Words, n: int) -> np.ndarray:
        n_ngrams = np.maximum(tokens.counts - n + 1, 1)
        return (
            1
            - np.maximum([len(ngrams) for ngrams in tokens.shingle_sets(n)], 1)
            / n_ngrams
        )

    ratios = [
        mean_per_word(words.lengths <= 3),
        mean_per_word(words.lengths >= 15),
        mean_per_word(
            (words.hashes == np.roll(words.hashes, 1))
            & (positions_in_segments(words.counts) > 0)
        ),
        *(duplicate_ngram_ratio(words, n) for n in (1, 2, 5)),
        duplicate_ngram_ratio(lines, 1),
        np.minimum(lines.counts / n_words, 1),
        *(
            np.add.reduceat(mask.take(data), offsets[:-1], dtype=np.int32)
            / np.diff(offsets)
            for mask in _BYTE_CLASS_MASKS
        ),
    ]
    columns = [
        np.log1p(words.counts),
        np.log1p(mean_per_word(words.lengths)),
        *np.sqrt(ratios),
    ]
    return pa.array(list(np.column_stack(columns)))


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel over standardised statistics, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        """Sample features for per-statistic kernel widths ``bandwidth * stddevs``. Constant statistics are ignored."""
        rng = np.random.default_rng(seed)
        scales = np.divide(
            1, bandwidth * stddevs, out=np.zeros(len(stddevs)), where=stddevs > 1e-9
        )
        frequencies = rng.normal(size=(len(stddevs), n_features)) * scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = (
            pc.list_flatten(statistics).to_numpy().reshape(-1, len(self.frequencies))
        )
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Isotonic

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_features: int = 400,
        bandwidth: float = 4.0,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the ``statistics`` (see :func:`text_statistics`) of all rows whose ``label`` is 0 or 1.

        The ridge penalty is chosen by generalised cross-validation. Calibration uses leave-one-out
        scores, which ridge regression gives in closed form. Rows are not deduplicated.
        With a single class, every score equals its label; with no rows, every score is 0.5.
        """
        label = F.col("label").cast("double")
        examples = materialize_to_parquet(
            examples.filter(label.isin(0, 1))
            .select("statistics", label)
            .toDF("statistics", "label")
        )
        stddev_exprs = (
            F.zeroifnull(F.stddev_pop(F.col("statistics")[i]))
            for i in range(N_STATISTICS)
        )
        n_rows, *stddevs = examples.agg(F.count("*"), *stddev_exprs).first()
        features = FourierFeatures.draw(
            np.array(stddevs).round(9), n_features, bandwidth, seed
        )

        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        examples = examples.coalesce(max(n_rows // _ROWS_PER_PARTITION, n_cores))
        gram_inverse, weights = _solve_ridge(
            _normal_equations(examples, features), n_rows
        )

        @F.arrow_udf("double")
        def leave_one_out_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
            design = features(statistics)
            leverage = ((design @ gram_inverse) * design).sum(axis=1)
            return pa.array(
                np.clip(
                    (design @ weights - leverage * labels.to_numpy()) / (1 - leverage),
                    -1,
                    2,
                )
            )

        scored = examples.withColumn(
            "bin", F.rint(leave_one_out_score("statistics", "label") * _BINS_PER_UNIT)
        )
        bins = scored.groupBy(F.col("bin") / _BINS_PER_UNIT).agg(
            F.count("*"), F.sum("label")
        )
        return cls(features, weights, Isotonic.fit(bins.collect()))

    def score(self, docs: DataFrame, statistics: Column | None = None) -> DataFrame:
        """Add ``score``, the probability of label 1, replacing any existing column with that name.

        Uses precomputed ``statistics`` if given, and otherwise only the full ``text``. Null is scored as an
        empty string, identical texts get identical scores, and empty input produces empty output.
        """
        features = self.features
        weights = self.weights
        calibration = self.calibration

        @F.arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            # Round off floating-point differences that depend on the row's position in its batch.
            return pa.array(calibration((features(batch) @ weights).round(6)))

        return docs.withColumn(
            "score",
            predict_probability(
                text_statistics() if statistics is None else statistics
            ),
        )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the Gram matrix of the features, augmented with the label as the last column."""
    size = len(features.phases) + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.ravel()[flat_indices]}
        )

    sums = (
        examples.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((size, size))
    upper.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return upper + np.triu(upper, 1).T


def _solve_ridge(gram: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse of the regularised Gram matrix and the weights, for the penalty with the lowest GCV error."""
    eigvals, eigvecs = np.linalg.eigh(gram[:-1, :-1])
    moments = eigvecs.T @ gram[:-1, -1]

    def gcv_error(penalty: float) -> float:
        rss = (
            gram[-1, -1]
            - (moments**2 * (eigvals + 2 * penalty) / (eigvals + penalty) ** 2).sum()
        )
        return rss / max(n_rows - (eigvals / (eigvals + penalty)).sum(), 1e-9) ** 2

    gram_inverse = eigvecs / (eigvals + min(_PENALTIES, key=gcv_error)) @ eigvecs.T
    return gram_inverse, gram_inverse @ gram[:-1, -1]
