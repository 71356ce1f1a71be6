"""Gradient-boosted trees over integer features, with inference as a Spark SQL expression.

The trees are oblivious: all nodes at a level share the same split. Evaluating a tree takes a few
comparisons and one lookup in an array of leaf values, so no Python runs on the executors.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from termsieve.functions.binding import let

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """An oblivious decision tree. At each level, ``feature > threshold`` gives the next bit of the leaf index."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        bits = rows[:, self.features] > self.cuts
        return np.array(self.leaves)[bits @ (1 << np.arange(len(self.cuts)))[::-1]]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        n_rows: np.ndarray,
        n_positive: np.ndarray,
        n_trees: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Fit by Newton boosting with logistic loss, on distinct rows of small non-negative features and their counts."""
        trees, margins = [], np.zeros(len(rows))
        for _ in range(n_trees if len(rows) else 0):
            probs = 1 / (1 + np.exp(-margins))
            trees.append(
                _fit_tree(
                    rows,
                    n_positive - n_rows * probs,
                    n_rows * probs * (1 - probs),
                    depth,
                    rate,
                )
            )
            margins += trees[-1](rows)
        return cls(tuple(trees))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return sum((tree(rows) for tree in self.trees), np.zeros(len(rows)))

    def margin(self, features: Column) -> Column:
        """Compute the same log-odds as :meth:`margins` for an array column of features."""
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )

        def evaluate_tree(tree: Column, row: Column) -> Column:
            bits = F.zip_with(
                tree["features"],
                tree["cuts"],
                lambda feature, threshold: (row[feature] > threshold).cast("int"),
            )
            return tree["leaves"][
                F.aggregate(bits, F.lit(0), lambda acc, bit: 2 * acc + bit)
            ]

        return let(
            features,
            lambda row: F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + evaluate_tree(tree, row)
            ),
        )


def _fit_tree(
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    n_features = rows.shape[1]
    n_values = rows.max() + 1
    features = []
    thresholds = []
    leaf_ids = np.zeros(len(rows), np.int64)
    for level in range(depth):
        shape = (2**level, n_features, n_values)
        bin_ids = np.ravel_multi_index(
            (leaf_ids[:, None], np.arange(n_features), rows), shape
        ).ravel()
        cum_residuals, cum_hessians = (
            np.bincount(bin_ids, np.repeat(values, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        left_gain = cum_residuals**2 / (cum_hessians + _LEAF_PENALTY)
        right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
            cum_hessians[..., -1:] - cum_hessians + _LEAF_PENALTY
        )
        feature, threshold = divmod(
            int((left_gain + right_gain).sum(axis=0).argmax()), int(n_values)
        )
        features.append(feature)
        thresholds.append(threshold)
        leaf_ids = 2 * leaf_ids + (rows[:, feature] > threshold)
    leaf_values = np.bincount(leaf_ids, residuals, 2**depth) / (
        np.bincount(leaf_ids, hessians, 2**depth) + _LEAF_PENALTY
    )
    return Tree(features, thresholds, (rate * leaf_values).tolist())
