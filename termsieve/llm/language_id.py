"""Identify the languages of a document with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each text is split into short segments, which are assumed to be monolingual and scored by byte n-grams.
Expectation-maximisation estimates the language proportions, and a language is added to the document's
set only if it improves the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.llm.arrays import (
    sizes_to_offsets,
    map_texts,
    positions_in_segments,
    segment_sums,
    iter_slices,
    to_utf8_buffer,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_SEGMENT_BYTES = 32
_ITERATIONS = 8

# Weight of the cross-language average when smoothing each language's n-gram distribution.
_SMOOTHING = 0.02

# Penalty per additional language, scaled by the logarithm of the number of segments.
_PENALTY = 3.0

# Preserve lowercase ASCII letters and non-ASCII bytes; map every other byte to a space.
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b >= 128 or ord("a") <= b <= ord("z") else _SPACE for b in range(256)],
    np.uint8,
)

_MIXTURE = (
    "struct<score: double, languages: array<struct<lang: string, share: double>>>"
)


@dataclass(frozen=True)
class LanguageMixture:
    """Per-language log-likelihoods of hashed n-gram buckets, relative to the cross-language average."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageMixture":
        """Fit on all rows with a non-null ``lang``. Raise ``ValueError`` for more than ``MAX_LANGUAGES`` languages."""
        labelled_df = (
            docs.select("lang", "text")
            .toDF("lang", "text")
            .filter(F.col("lang").isNotNull())
        )
        languages_df = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1)
        languages = tuple(sorted(row.lang for row in languages_df.collect()))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"a model can hold {MAX_LANGUAGES} languages at most")

        partial_counts_df = labelled_df.mapInArrow(
            _count_ngrams, "lang string, bucket bigint, n bigint"
        )
        lang_index = (
            F.array_position(
                F.lit(list(languages)).cast("array<string>"), F.col("lang")
            )
            - 1
        )
        totals = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .select(lang_index, "bucket", "n")
            .toArrow()
        )
        counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.float32)
        counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()

        lang_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        mean_probs = lang_probs.sum(axis=0) / max(len(languages), 1)
        ratio = np.divide(
            lang_probs, mean_probs, out=np.ones_like(lang_probs), where=mean_probs > 0
        )
        # Each byte is counted once per n-gram order, so normalize by the number of orders.
        return cls(
            languages, np.log((1 - _SMOOTHING) * ratio + _SMOOTHING) / len(_ORDERS)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``languages``, replacing existing columns with those names.

        ``languages`` lists the selected languages as ``(lang, share)``, sorted by descending share, then name.
        ``lang_pred`` is the top language, and ``score`` is its share times the probability that its part of
        the text is in that language. Predictions depend only on the full ``text``, so identical texts get
        identical results. Texts that are null or have no letters get ``und``, 0 and an empty list, as do
        all texts if the model has no languages. Empty input returns an empty result.
        """
        if self.languages:
            languages = self.languages
            log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(
                self.log_likelihoods
            )
            mixture = map_texts(
                lambda texts: _infer_languages(
                    texts, languages, log_likelihoods_bc.value
                ),
                "text",
                _MIXTURE,
            )
        else:
            mixture = F.lit(None).cast(_MIXTURE)
        mixture = F.when(F.col("text").rlike(r"\p{L}"), mixture)
        return docs.withColumns(
            {
                "lang_pred": F.coalesce(
                    mixture["languages"][0]["lang"], F.lit(UNDETERMINED)
                ),
                "score": F.coalesce(mixture["score"], F.lit(0.0)),
                "languages": F.coalesce(mixture["languages"], F.array()),
            }
        )


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each order's n-gram hash bucket at every byte of the normalized texts, and the padded text sizes."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    data = _LETTERS_ONLY.take(data)
    is_letter = data != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    sizes = segment_sums(keep_mask, offsets)
    # Pad with spaces so that n-grams do not cross text boundaries.
    padded = np.insert(data[keep_mask], np.repeat(sizes_to_offsets(sizes), 3), _SPACE)
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
    hashed = (
        (four_grams & (256**order - 1)) * 0x9E3779B1 >> (32 - _BUCKET_BITS)
        for order in _ORDERS
    )
    return [buckets.astype(np.intp) for buckets in hashed], sizes + 3


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            lang_counts = counts.setdefault(lang, np.zeros(2**_BUCKET_BITS, np.int64))
            for row_slice in iter_slices(texts):
                for buckets in _ngram_buckets(texts[row_slice])[0]:
                    lang_counts += np.bincount(buckets, minlength=len(lang_counts))
    for lang, lang_counts in counts.items():
        nonzero_buckets = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": lang_counts[nonzero_buckets],
            }
        )


class _SegmentLikelihoods:
    """Segment likelihoods for a batch of texts, with one row per language."""

    def __init__(self, texts: pa.Array, log_likelihoods: np.ndarray):
        buckets, sizes = _ngram_buckets(texts)
        self.counts = -(-sizes // _SEGMENT_BYTES)
        starts = (
            np.repeat(sizes_to_offsets(sizes)[:-1], self.counts)
            + positions_in_segments(self.counts) * _SEGMENT_BYTES
        )
        self._firsts = sizes_to_offsets(self.counts)[:-1]
        log_scores = np.array(
            [
                np.add.reduceat(sum(map(row.take, buckets)), starts)
                for row in log_likelihoods
            ],
            np.float64,
        )
        self._logs = log_scores - log_scores.max(axis=0)
        self._likelihoods = np.exp(self._logs) + 1e-200

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._firsts, axis=-1)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self._likelihoods * np.repeat(shares, self.counts, axis=1)

    def proportions(self, allowed_mask: np.ndarray) -> np.ndarray:
        """Estimate each text's mixture proportions over its allowed languages by expectation-maximisation."""
        shares = allowed_mask / allowed_mask.sum(axis=0)
        for _ in range(_ITERATIONS if shares.max(axis=0).min() < 1 else 0):
            joint = self._joint(shares)
            shares = self._per_text(joint / joint.sum(axis=0)) / self.counts
        return shares

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self._per_text(np.log(self._joint(shares).sum(axis=0)))

    def certainty(self, shares: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each text's main language, given the segments assigned to it."""
        is_main = np.arange(len(shares))[:, None] == shares.argmax(axis=0)
        responsibilities = self._joint(shares * is_main).sum(axis=0) / self._joint(
            shares
        ).sum(axis=0)
        log_scores = self._per_text(self._logs * responsibilities)
        odds = np.exp(log_scores - log_scores.max(axis=0))
        return (odds * is_main).sum(axis=0) / odds.sum(axis=0)


def _infer_languages(
    texts: pa.Array, languages: tuple[str, ...], log_likelihoods: np.ndarray
) -> pa.Array:
    """Greedily add languages, ranked by their share of the full mixture, while the penalised log-likelihood improves."""
    segments = _SegmentLikelihoods(texts, log_likelihoods)
    full_shares = segments.proportions(np.ones((len(languages), len(texts))))
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    best_shares = full_shares
    prev_objective = np.full(len(texts), -np.inf)
    is_improving = np.ones(len(texts), bool)
    for n_languages in range(1, len(languages) + 1):
        shares = segments.proportions(ranks < n_languages)
        objective = segments.log_likelihood(shares) - n_languages * _PENALTY * np.log1p(
            segments.counts
        )
        is_improving &= objective > prev_objective
        if not is_improving.any():
            break
        best_shares = np.where(is_improving, shares, best_shares)
        prev_objective = objective

    sort_indices = np.argsort(-best_shares.T, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(best_shares.T, sort_indices, axis=1)
    is_present = sorted_shares > 0
    names = pa.array(languages).take(sort_indices[is_present])
    entries = pa.StructArray.from_arrays(
        [names, sorted_shares[is_present]], ["lang", "share"]
    )
    language_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(is_present.sum(axis=1)), entries
    )
    score = np.minimum(sorted_shares[:, 0] * segments.certainty(best_shares), 1)
    return pa.StructArray.from_arrays([score, language_lists], ["score", "languages"])
