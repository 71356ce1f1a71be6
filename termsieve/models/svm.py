"""Train one-vs-rest linear SVMs for all categories, hyperparameter settings and folds in shared passes.

``OneVsRest(LinearSVC)`` under a ``CrossValidator`` scans the data separately for each
category, setting, fold and iteration: hundreds of thousands of Spark jobs for the default
grid. Here one job per iteration evaluates every active model, so a whole grid takes at
most ``max_iter + 4`` jobs. Only weights and their gradients leave the executors.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from termsieve.functions.text import Tokenizer
from termsieve.models.blocks import TrainingBlocks, cached_blocks
from termsieve.models.classifier import LinearClassifier
from termsieve.models.features import CountedReviews
from termsieve.models.hinge import HingeOptimizer
from termsieve.models.scaling import FeatureScaler, fit_scalers
from termsieve.models.training_sets import TrainingSet, select_training_set
from termsieve.operators.corpus import is_labelled
from termsieve.operators.selection import BUDGET
from termsieve.operators.vocabulary import VocabularyLimits

log = logging.getLogger(__name__)

# Stop early once no category's objective can improve by more than this fraction of the largest improvement so far.
TOLERANCE = 0.01

# Each weight needs a few dozen doubles of optimizer state. Above this limit, penalties are trained in batches.
MAX_WEIGHTS_IN_TRAINING = 4_000_000

Penalty = tuple[float, bool]


@dataclass(frozen=True)
class SvmSetting:
    """Hyperparameters matching MLlib's ``LinearSVC``. One iteration is one pass over the feature vectors."""

    reg_param: float = 0.01
    standardization: bool = True
    max_iter: int = 100

    def __post_init__(self) -> None:
        if self.reg_param <= 0 or self.max_iter < 0:
            raise ValueError(
                "reg_param must be positive, and max_iter must not be negative"
            )

    @property
    def penalty(self) -> Penalty:
        """Regularization key. Settings that share it follow the same optimization path and are trained together."""
        return self.reg_param, self.standardization


@dataclass(frozen=True, eq=False)
class TrainedSvm(LinearClassifier):
    """A linear classifier with its training summary.

    ``history`` holds each category's lowest objective value after every iteration, and ``moments``
    holds the sums and sums of squares of the features.
    """

    history: tuple[tuple[float, ...], ...]
    moments: np.ndarray


class _OneVsRest:
    """Manages the per-category binary optimizers for one training set and penalty."""

    def __init__(
        self,
        training_set: TrainingSet,
        scaler: FeatureScaler,
        penalty: Penalty,
        tolerance: float,
    ):
        self._training_set = training_set
        self._scaling = scaler
        self._tolerance = tolerance
        self._searches = [
            HingeOptimizer(
                label,
                training_set.category_sizes[category] / scaler.n_docs,
                scaler,
                *penalty,
            )
            for label, category in enumerate(training_set.targets)
        ]
        self.active = list(self._searches)

    def update(self, hinge_sums: Iterator[np.ndarray]) -> None:
        """Update each active optimizer with the next item of ``hinge_sums`` and deactivate those that converged."""
        for optimizer in self.active:
            optimizer.update(next(hinge_sums) / self._scaling.n_docs)
        # Small categories have little room to improve, so they keep training as long as any other category does.
        gap_threshold = self._tolerance * max(
            optimizer.gain for optimizer in self._searches
        )
        if all(optimizer.gap <= gap_threshold for optimizer in self._searches):
            self.active = []
        self.active = [
            optimizer
            for optimizer in self.active
            if optimizer.gap > self._tolerance * optimizer.gain
        ]

    def classifier(self) -> TrainedSvm:
        return TrainedSvm(
            self._training_set.features,
            self._training_set.targets,
            np.array([optimizer.best_weights for optimizer in self._searches]),
            tuple(tuple(optimizer.history) for optimizer in self._searches),
            self._scaling.moments,
        )


def train_svms(
    counted_reviews: CountedReviews,
    training_sets: Sequence[TrainingSet],
    settings: Sequence[SvmSetting],
    tolerance: float = TOLERANCE,
) -> Iterator[dict[SvmSetting, list[TrainedSvm]]]:
    """Yield settings as they finish training, each mapped to one classifier per training set."""
    n_weights = sum(training_set.n_weights for training_set in training_sets)
    batch_size = max(MAX_WEIGHTS_IN_TRAINING // max(n_weights, 1), 1)
    penalties = list(dict.fromkeys(setting.penalty for setting in settings))
    with cached_blocks(counted_reviews, training_sets) as blocks:
        set_scalers = list(zip(training_sets, fit_scalers(blocks)))
        for start in range(0, len(penalties), batch_size):
            trainers = {
                penalty: [
                    _OneVsRest(training_set, scaler, penalty, tolerance)
                    for training_set, scaler in set_scalers
                ]
                for penalty in penalties[start : start + batch_size]
            }
            yield from _run_training_loop(
                blocks,
                trainers,
                [setting for setting in settings if setting.penalty in trainers],
            )


def _run_training_loop(
    blocks: TrainingBlocks,
    trainers: Mapping[Penalty, Sequence[_OneVsRest]],
    pending: Sequence[SvmSetting],
) -> Iterator[dict[SvmSetting, list[TrainedSvm]]]:
    """Iterate until every pending setting has converged or reached its ``max_iter``."""
    iteration = 0
    while pending:
        active_trainers = [
            trainers[penalty] for penalty in {setting.penalty for setting in pending}
        ]
        _step(blocks, list(zip(*active_trainers)))
        finished = {
            setting: [trainer.classifier() for trainer in trainers[setting.penalty]]
            for setting in pending
            if iteration == setting.max_iter
            or not any(trainer.active for trainer in trainers[setting.penalty])
        }
        if finished:
            log.info("finished %s after %d iterations", list(finished), iteration)
            yield finished
        pending = [setting for setting in pending if setting not in finished]
        iteration += 1


def _step(
    blocks: TrainingBlocks, trainers_by_set: Sequence[Sequence[_OneVsRest]]
) -> None:
    """Run one optimization step for all training sets in a single pass over the blocks."""
    trials = [
        [opt.trial() for trainer in trainers for opt in trainer.active]
        for trainers in trainers_by_set
    ]
    for set_idx, hinge_sums in blocks.hinge_sums(trials).items():
        sums_iter = iter(hinge_sums)
        for trainer in trainers_by_set[set_idx]:
            trainer.update(sums_iter)


def fit_svms(
    train: DataFrame,
    training_sets: Sequence[TrainingSet],
    settings: Sequence[SvmSetting],
    tolerance: float = TOLERANCE,
) -> dict[SvmSetting, list[TrainedSvm]]:
    """Train a classifier per setting and training set. ``train`` must hold the reviews the sets were fitted on."""
    counted_reviews = CountedReviews.of(
        train, [training_set.features for training_set in training_sets]
    )
    classifiers = {}
    for finished in train_svms(counted_reviews, training_sets, settings, tolerance):
        classifiers.update(finished)
    return classifiers


def fit_svm(
    train: DataFrame, training_set: TrainingSet, setting: SvmSetting = SvmSetting()
) -> TrainedSvm:
    """Train a single classifier."""
    return fit_svms(train, [training_set], [setting])[setting][0]


def fit_text_svm(
    train: DataFrame,
    tokenizer: Tokenizer,
    setting: SvmSetting = SvmSetting(),
    budget: int = BUDGET,
    limits: VocabularyLimits = VocabularyLimits(),
) -> TrainedSvm:
    """Train a classifier end to end: filtering, vocabulary, IDF, feature selection, L2 normalization and SVM."""
    train = train.filter(is_labelled())
    return fit_svm(
        train, select_training_set(train, tokenizer, budget, limits), setting
    )
