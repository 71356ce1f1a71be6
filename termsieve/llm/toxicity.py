"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

Each matched clause is evidence of toxicity, and a document's score is
``1 - exp(-(background + (the sum of its clauses' weights) ** sharpness))``. The grammar works without training.
Fitting on labels adds corpus-specific insults to the lexicon, rescales each pattern's weight, and selects the
sharpness: at 1, clauses are independent evidence; above 1, weak matches matter only in combination.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.clause_grammar import (
    PATTERNS,
    SEED_WORDS,
    STEM_LENGTHS,
    STEM_WILDCARD,
    ClauseMatcher,
    get_stems,
)
from termsieve.plans.joins import broadcast_if_small, unique_column_name
from termsieve.plans.scratch import materialize_to_parquet

THRESHOLD = 0.7

_BACKGROUND = 0.01

# A word or stem is learned only if it is e^10 times more likely to be abusive (meaning 95% of its
# occurrences are in toxic documents) than to be an ordinary word.
_MIN_LOG_ODDS = 10.0
_ABUSIVE_SHARE = 0.95
_MIN_PRECISION = 0.7

# An entry under a learned stem uses the stem's precision as its prior, with this pseudo-count of documents.
_FAMILY_DOCS = 20

# An entry's weight is the log-odds of its precision, divided by the log-odds of this maximum precision.
_SURE_PRECISION = 0.99

_SHARPNESSES = (1.0, 1.5, 2.0, 3.0, 4.0)

# Strength of the prior on the grammar's default weights, as a pseudo-count of labelled documents.
_PRIOR_DOCS = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of abusive words and stems, a scale factor per pattern, and a background weight for every text."""

    abuse: Mapping[str, float] = field(default_factory=dict)
    factors: tuple[float, ...] = (1.0,) * len(PATTERNS)
    background: float = _BACKGROUND
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_rows: int = 40_000,
        max_entries: int = 50_000,
    ) -> "ToxicityModel":
        """Fit the model on the documents whose ``toxic`` label in ``labels_df`` is 0 or 1.

        At most ``max_rows`` documents are sampled by a hash of ``doc_id``, and at most ``max_entries``
        words and stems are learned. Duplicate ids or texts count once and are treated as toxic if
        any of their labels is toxic. Without labels, the grammar keeps its defaults.
        """
        valid_labels_df = labels_df.filter(
            F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).alias("toxic")
        )
        sampled_labels_df = broadcast_if_small(
            _sample_by_hash(doc_labels_df, max_rows), max_rows
        )
        labelled_df = docs_df.select("doc_id", "text").join(sampled_labels_df, "doc_id")
        examples_df = materialize_to_parquet(
            labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        abuse_lexicon = _learn_abuse_lexicon(examples_df, max_entries)
        weight_counts_df = (
            examples_df.select(
                "toxic", compute_pattern_weights(abuse_lexicon).alias("weights")
            )
            .groupBy("toxic", "weights")
            .count()
        )
        posterior = _Posterior(sorted(weight_counts_df.collect()))
        fits = [
            (posterior.best_factors(sharpness), sharpness) for sharpness in _SHARPNESSES
        ]
        best_factors, sharpness = max(fits, key=lambda fit: posterior.log_density(*fit))
        *factors, background_factor = best_factors.tolist()
        return cls(
            abuse_lexicon, tuple(factors), background_factor * _BACKGROUND, sharpness
        )

    def probability(self) -> Column:
        scaled_weights = F.zip_with(
            compute_pattern_weights(self.abuse),
            F.lit(np.array(self.factors)),
            lambda x, y: x * y,
        )
        evidence = F.aggregate(scaled_weights, F.lit(0.0), lambda acc, x: acc + x)
        return -F.expm1(-(self.background + evidence**self.sharpness))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

        The score depends only on ``text``, so identical texts get identical scores. Null, empty and
        unmatched texts get the background score. Empty input gives an empty result.
        """
        return docs_df.withColumn("score", self.probability())

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns."""
        score_col = unique_column_name(docs_df, "score")
        return (
            docs_df.withColumn(score_col, self.probability())
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def compute_pattern_weights(abuse_lexicon: Mapping[str, float]) -> Column:
    """Return the total weight of the matching clauses in ``text`` for each of ``PATTERNS``."""

    @F.arrow_udf("array<double>")
    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(abuse_lexicon)
        for texts in batches:
            weights = np.zeros((len(texts), len(PATTERNS)))
            for row, text in zip(weights, texts):
                for pattern, weight in matcher.clauses(text.as_py() or ""):
                    row[PATTERNS.index(pattern)] += weight
            yield pa.array(list(weights), pa.list_(pa.float64()))

    return match_clauses("text")


def _sample_by_hash(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hashes, prefiltering so the final merge reads about twice that."""
    normalised_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    fraction = (2 * max_rows + 100) / max(labels_df.count(), 1)
    return (
        labels_df.filter(normalised_hash < fraction)
        .orderBy(normalised_hash, "doc_id")
        .limit(max_rows)
    )


def _learn_abuse_lexicon(examples_df: DataFrame, max_entries: int) -> dict[str, float]:
    """Learn weights for seed insults, words and stems that predict toxicity, and all observed words with those stems.

    Each clean occurrence lowers an entry's weight, so a benign word that shares a stem with insults stays benign.
    """
    tokenized_df = examples_df.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    )
    bigrams = F.inline(F.arrays_zip("words", F.array_prepend("words", ""))).alias(
        "word", "before"
    )
    toxic_words_df = (
        tokenized_df.filter("toxic")
        .select(F.xxhash64("text").alias("example"), "words")
        .select("example", bigrams)
    )
    clean_words_df = tokenized_df.filter(~F.col("toxic")).select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    word_counts_df = materialize_to_parquet(
        _word_counts(toxic_words_df, clean_words_df)
    )

    text_bytes = F.octet_length("text")
    toxic_bytes, total_bytes = examples_df.agg(
        F.sum(F.when(F.col("toxic"), text_bytes)), F.sum(text_bytes)
    ).first()
    base_rate = min(((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 1), _ABUSIVE_SHARE)
    toxic_log_ratio = math.log(_ABUSIVE_SHARE / base_rate)
    clean_log_ratio = math.log((1 - base_rate) / (1 - _ABUSIVE_SHARE))
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")

    def predicts_toxicity(n_independent: Column) -> Column:
        is_precise = n_toxic + 1 >= _MIN_PRECISION * (n_toxic + n_clean + 1)
        return is_precise & (
            n_independent * toxic_log_ratio - n_clean * clean_log_ratio >= _MIN_LOG_ODDS
        )

    is_benign = n_clean * clean_log_ratio - n_toxic * toxic_log_ratio >= _MIN_LOG_ODDS
    stems_df = _stem_counts(word_counts_df.filter(~is_benign), toxic_words_df)
    # Several words with the same stem in one document are more evidence than one word, but less than several documents.
    stems_df = materialize_to_parquet(
        stems_df.filter(
            predicts_toxicity(F.sqrt(n_toxic * F.least("n_toxic", "n_docs")))
        )
    )
    related_words_df = (
        _explode_stems(word_counts_df)
        .join(stems_df, "stem", "semi")
        .select("word", F.lit(True).alias("related"))
        .distinct()
    )
    is_seed = F.col("word").isin(SEED_WORDS["abuse"].split())
    selected_words_df = word_counts_df.join(related_words_df, "word", "left").filter(
        is_seed | F.col("related") | predicts_toxicity(n_toxic)
    )
    lexicon_df = selected_words_df.drop("related").union(stems_df.drop("n_docs"))
    return _compute_lexicon_weights(
        lexicon_df.orderBy(is_seed.desc(), (n_toxic + n_clean).desc(), "word")
        .limit(max_entries)
        .collect()
    )


def _word_counts(toxic_words_df: DataFrame, clean_words_df: DataFrame) -> DataFrame:
    """Return document frequencies ``word, n_toxic, n_clean``, excluding words with a non-abuse role in the grammar.

    Rare words in a heavily duplicated toxic document also appear only in toxic documents. Since they always
    follow the same word, each word's ``n_toxic`` is capped at its number of distinct preceding words.
    """
    toxic_counts_df = toxic_words_df.groupBy("word").agg(
        F.least(*map(F.count_distinct, ("example", "before"))).alias("n_toxic")
    )
    clean_counts_df = clean_words_df.groupBy("word").agg(F.count("*").alias("n_clean"))
    non_abuse_words = " ".join(
        words for role, words in SEED_WORDS.items() if role != "abuse"
    ).split()
    return (
        toxic_counts_df.join(clean_counts_df, "word", "full")
        .filter(~F.col("word").isin(non_abuse_words))
        .fillna(0)
    )


def _stem_counts(word_counts_df: DataFrame, toxic_words_df: DataFrame) -> DataFrame:
    """Return ``stem, n_toxic, n_clean, n_docs``: each stem's summed word counts and toxic document frequency.

    The longer stem or word with the highest toxic count is excluded, so "pathetic" does not mark "path" as abusive.
    """
    count_cols = ("n_toxic", "n_clean")
    has_longer_stem = F.length("stem") <= max(STEM_LENGTHS)
    branch = F.when(has_longer_stem, F.left("word", F.length("stem"))).otherwise(
        F.col("word")
    )
    branch_counts_df = (
        _explode_stems(word_counts_df)
        .groupBy("stem", branch)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    sums_excluding_top = (
        (F.sum(name) - F.max(F.struct(*count_cols))[name]).alias(name)
        for name in count_cols
    )
    doc_counts_df = (
        _explode_stems(toxic_words_df)
        .groupBy("stem")
        .agg(F.count_distinct("example").alias("n_docs"))
    )
    return (
        branch_counts_df.groupBy("stem")
        .agg(*sums_excluding_top)
        .join(doc_counts_df, "stem")
    )


def _explode_stems(words_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per ``stem``."""
    stems = (
        F.when(
            F.length("word") >= n,
            F.concat(F.left("word", F.lit(n)), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    )
    return words_df.withColumn("stem", F.explode(F.array(*stems))).filter(
        F.col("stem").isNotNull()
    )


def _compute_lexicon_weights(lexicon: list[tuple[str, int, int]]) -> dict[str, float]:
    """Compute each entry's weight in [0, 1] from its toxic and clean counts, smoothed with a prior precision."""
    seeds = SEED_WORDS["abuse"].split()
    precisions = {}
    for entry, n_toxic, n_clean in sorted(
        lexicon, key=lambda row: (not row[0].endswith(STEM_WILDCARD), len(row[0]))
    ):
        stem_priors = (
            (precisions[stem], _FAMILY_DOCS)
            for stem in get_stems(entry)
            if stem in precisions
        )
        prior_precision, pseudo_count = (
            (1.0, 1) if entry in seeds else next(stem_priors, (0.5, 1))
        )
        precisions[entry] = (n_toxic + pseudo_count * prior_precision) / (
            n_toxic + n_clean + pseudo_count
        )
    clipped = np.clip([_SURE_PRECISION, *precisions.values()], 0.5, _SURE_PRECISION)
    log_odds = np.log(clipped / (1 - clipped))
    return dict(zip(precisions, (log_odds[1:] / log_odds[0]).tolist()))


class _Posterior:
    """Posterior over the pattern factors and the background factor (last element), under gamma priors with mode 1."""

    def __init__(self, weight_counts: list[tuple[bool, list[float], int]]):
        self._toxic = np.array([is_toxic for is_toxic, _, _ in weight_counts], bool)
        self._weights = np.array([row for _, row, _ in weight_counts]).reshape(
            len(weight_counts), len(PATTERNS)
        )
        self._times = np.array([count for _, _, count in weight_counts], float)

    def log_density(self, factors: np.ndarray, sharpness: float) -> float:
        hazards = (
            factors[-1] * _BACKGROUND + (self._weights @ factors[:-1]) ** sharpness
        )
        log_likelihood = self._times @ np.where(
            self._toxic, np.log(-np.expm1(-hazards)), -hazards
        )
        return log_likelihood + _PRIOR_DOCS * (np.log(factors) - factors).sum()

    def best_factors(self, sharpness: float) -> np.ndarray:
        """Estimate the MAP factors by coordinate ascent with bisection. Factors with no observations stay at 1."""
        factors = np.ones(len(PATTERNS) + 1)
        for k in np.tile(
            np.flatnonzero([*self._weights.any(axis=0), len(self._times)]), 8
        ):
            low, high = 1e-6, 1e3
            for _ in range(24):
                factors[k] = np.sqrt(low * high)
                low, high = (
                    (factors[k], high)
                    if self._slope(factors, sharpness, k) > 0
                    else (low, factors[k])
                )
        return factors

    def _slope(self, factors: np.ndarray, sharpness: float, k: int) -> float:
        evidence = self._weights @ factors[:-1]
        hazards = np.minimum(factors[-1] * _BACKGROUND + evidence**sharpness, 500)
        hazard_grad = (
            sharpness * evidence ** (sharpness - 1) * self._weights[:, k]
            if k < len(PATTERNS)
            else _BACKGROUND
        )
        log_likelihood_grad = self._times @ (
            np.where(self._toxic, 1 / np.expm1(hazards), -1) * hazard_grad
        )
        return log_likelihood_grad + _PRIOR_DOCS * (1 / factors[k] - 1)
