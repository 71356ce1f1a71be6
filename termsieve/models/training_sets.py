"""Fit classifier features for multiple folds and feature budgets at once."""

import hashlib
import json
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.statistics import inverse_document_frequency
from termsieve.functions.text import ANY_TERM, Tokenizer
from termsieve.models.features import FeatureModel
from termsieve.operators.corpus import collect_category_sizes, is_rankable
from termsieve.operators.ranking import (
    TOP_TERMS,
    TermRanking,
    count_terms,
    presence_counts,
)
from termsieve.operators.selection import BUDGET, NO_FOLD, fit_features
from termsieve.operators.vocabulary import VocabularyLimits
from termsieve.plans.concurrency import run_concurrently
from termsieve.plans.joins import broadcast_if_small
from termsieve.plans.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

# Model size is capped because the entire classifier is sent to every scoring task.
MAX_MODEL_WEIGHTS = 20_000_000
_TOO_MANY_WEIGHTS = "categories times features must not exceed {:,}"


@dataclass(frozen=True)
class TrainingSet:
    """Fitted features and statistics for all reviews outside the held-out fold ``left_out``.

    If ``onwards`` is true, all later folds are held out too. ``n_entries`` is the number of non-zero
    vector entries. If ``n_targets`` is set, an SVM is trained for only that many of the largest categories.
    """

    features: FeatureModel
    category_sizes: Mapping[str, int]
    n_entries: int
    left_out: int = NO_FOLD
    onwards: bool = False
    n_targets: int | None = None

    def check_trainable(self) -> None:
        if self.n_weights > MAX_MODEL_WEIGHTS:
            raise ValueError(_TOO_MANY_WEIGHTS.format(MAX_MODEL_WEIGHTS))
        if not self.category_sizes:
            log.warning("there are no labelled reviews to train on")

    @property
    def categories(self) -> tuple[str, ...]:
        """Categories sorted by descending frequency, then by code point. A category's index is its label."""
        return tuple(
            sorted(
                self.category_sizes, key=lambda name: (-self.category_sizes[name], name)
            )
        )

    @property
    def targets(self) -> tuple[str, ...]:
        return self.categories[: self.n_targets]

    @property
    def n_docs(self) -> int:
        return sum(self.category_sizes.values())

    @property
    def n_weights(self) -> int:
        return len(self.targets) * (len(self.features.terms) + 1)


def select_training_sets(
    train: DataFrame,
    tokenizer: Tokenizer,
    budgets: Sequence[int] = (BUDGET,),
    held_out_folds: Sequence[int] = (NO_FOLD,),
    limits: VocabularyLimits = VocabularyLimits(),
    exclude_later_folds: bool = False,
) -> dict[tuple[int, int], TrainingSet]:
    """Fit vocabulary, IDF and feature selection for each ``(budget, held-out fold)`` in one pass over the texts.

    Holding out folds requires a ``fold`` column in ``train``. With ``exclude_later_folds``, all folds
    after the held-out one are excluded too.
    """
    feature_stats, sizes = fit_features(
        train, tokenizer, limits, held_out_folds, exclude_later_folds
    )
    columns = ["left_out", "selection_rank", "feature_index", "term", "doc_freq", "idf"]
    selected = feature_stats.filter(F.col("selection_rank") <= max(budgets)).select(
        *columns
    )
    actions = selected.collect, partial(
        collect_category_sizes, sizes, "left_out", len(held_out_folds)
    )
    selected, sizes = run_concurrently(train.sparkSession, actions)
    training_sets = {}
    for fold in held_out_folds:
        ranked = sorted(
            (row for row in selected if row.left_out == fold),
            key=lambda row: row.selection_rank,
        )
        for budget in budgets:
            features = FeatureModel.from_rows(tokenizer, ranked[:budget])
            n_entries = sum(row.doc_freq for row in ranked[:budget])
            training_sets[budget, fold] = TrainingSet(
                features, sizes[fold], n_entries, fold, exclude_later_folds
            )
    return training_sets


def select_training_set(
    train: DataFrame,
    tokenizer: Tokenizer,
    budget: int = BUDGET,
    limits: VocabularyLimits = VocabularyLimits(),
) -> TrainingSet:
    """Select the ``budget`` TF-IDF features of a labelled corpus most strongly associated with the category."""
    return select_training_sets(train, tokenizer, [budget], limits=limits)[
        budget, NO_FOLD
    ]


def dictionary_training_set(
    train: DataFrame, tokenizer: Tokenizer, k: int = TOP_TERMS
) -> TrainingSet:
    """Build a training set whose features are the union of each category's top ``k`` terms."""
    counts = materialize_to_parquet(
        presence_counts(
            train.withColumn("rankable", is_rankable()), tokenizer, ["rankable"]
        )
    )
    sizes = sum(
        collect_category_sizes(
            counts.filter(F.col("term") == ANY_TERM), "rankable", 2
        ).values(),
        Counter(),
    )
    top_terms = TermRanking(counts.filter("rankable")).top_terms(k).select("term")
    term_counts = count_terms(
        counts.join(broadcast_if_small(top_terms, len(sizes) * k), "term", "left_semi")
    )
    idf = inverse_document_frequency(F.col("term_docs"), F.lit(sum(sizes.values())))
    max_terms = min(MAX_MODEL_WEIGHTS // max(len(sizes), 1), len(sizes) * k)
    rows = (
        term_counts.select("term", "term_docs", idf.alias("idf"))
        .orderBy("term")
        .take(max_terms + 1)
    )
    if len(rows) > max_terms:
        raise ValueError(_TOO_MANY_WEIGHTS.format(MAX_MODEL_WEIGHTS))
    features = FeatureModel(
        tokenizer, tuple(row.term for row in rows), tuple(row.idf for row in rows)
    )
    return TrainingSet(features, sizes, sum(row.term_docs for row in rows))


def fingerprint(training_sets: Mapping[tuple[int, int], TrainingSet]) -> str:
    """Return a SHA-256 digest of the tokenizer, features and category sizes of every training set."""
    payload = [
        (key, ts.features.to_dict(), ts.category_sizes)
        for key, ts in sorted(training_sets.items())
    ]
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()
