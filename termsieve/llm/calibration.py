"""Isotonic calibration: fit a non-decreasing mapping from scores to probabilities on labelled data."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Isotonic:
    """A piecewise linear function through ``(scores, chances)``, constant outside the fitted range."""

    scores: tuple[float, ...]
    chances: tuple[float, ...]

    @classmethod
    def fit(cls, bins: Iterable[tuple[float, float, float]]) -> "Isotonic":
        """Fit ``(score, n_rows, n_positive)`` bins by pooling adjacent violators (PAVA). With no bins, predict 0.5."""
        pools: list[tuple[float, float, float, float]] = []
        for high, n_rows, n_positive in sorted(bins):
            low = high
            while pools and (
                pools[-1][1] == low
                or pools[-1][3] * n_rows >= n_positive * pools[-1][2]
            ):
                low, _, prev_n_rows, prev_n_positive = pools.pop()
                n_rows, n_positive = n_rows + prev_n_rows, n_positive + prev_n_positive
            pools.append((low, high, n_rows, n_positive))
        points = {
            score: n_positive / n_rows
            for *bounds, n_rows, n_positive in pools
            for score in bounds
        } or {0.0: 0.5}
        return cls(tuple(points), tuple(points.values()))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)

    def threshold(self, probability: float) -> float:
        """Return the lowest score that reaches ``probability``: ``inf`` if none does, ``-inf`` if all do."""
        upper_index = int(np.searchsorted(self.chances, probability))
        if upper_index in (0, len(self.chances)):
            return np.inf if upper_index else -np.inf
        segment = slice(upper_index - 1, upper_index + 1)
        return float(
            np.interp(probability, self.chances[segment], self.scores[segment])
        )
