"""Tests for the sparse training kernels: correctness against dense matrices and computational cost."""

import numpy as np
import pytest

from termsieve.models import kernels


def random_block(n_rows, n_terms):
    """Return a random block with one of three folds held out, and its vectors as a dense matrix."""
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (n_rows, n_terms)) * (
        rng.random((n_rows, n_terms)) < rng.random((n_rows, 1))
    )
    categories = rng.integers(0, 5, n_rows)
    folds = np.arange(n_rows) % 3
    idf = rng.random(n_terms) * 3
    reviews = (
        categories,
        folds,
        np.count_nonzero(counts, axis=1),
        counts.nonzero()[1],
        counts[counts > 0],
    )
    block = kernels._build_block(
        reviews, (range(1), np.arange(5), idf, (np.arange(n_terms), idf))
    )
    dense = counts[folds > 0] * idf
    return block, dense / np.maximum(
        np.linalg.norm(dense, axis=1, keepdims=True), 1e-30
    )


def random_trials(labels, n_terms):
    rng = np.random.default_rng(1)
    return [
        (label, rng.uniform(0.1, 1), rng.random(2), rng.normal(size=n_terms + 1))
        for label in labels
    ]


@pytest.mark.parametrize("n_rows, n_terms", [(900, 40), (1, 5), (9, 0)])
def test_hinge_sums_match_dense_reference(n_rows, n_terms):
    block, dense = random_block(n_rows, n_terms)
    trials = random_trials([3, 0, 0, -1, 1, 7, 0] * 15, n_terms)
    for (label, width, base_slopes, weights), sums in zip(
        trials, kernels.hinge_sums(block, trials), strict=True
    ):
        is_positive = block[0] == label
        margin_violations = 1 - np.where(is_positive, 1, -1) * (
            dense @ weights[:-1] + weights[-1]
        )
        row_base_slopes = base_slopes[is_positive.astype(int)]
        slopes = np.clip(row_base_slopes + margin_violations / width, 0, 1)
        class_slopes = np.array([slopes * ~is_positive, slopes * is_positive])
        losses = (
            np.maximum(margin_violations, 0).sum(),
            slopes @ margin_violations,
            ((slopes - row_base_slopes) ** 2).sum(),
        )
        assert sums == pytest.approx(
            [*losses, *class_slopes.sum(axis=1), *(class_slopes @ dense).ravel()],
            abs=2e-3,
        )


def test_matrix_products_use_one_column_per_model(monkeypatch):
    original_product, widths = kernels._product, []
    monkeypatch.setattr(
        kernels,
        "_product",
        lambda rows, dense: widths.append(dense.shape[1])
        or original_product(rows, dense),
    )
    kernels.hinge_sums(random_block(90, 8)[0], random_trials(range(5), 8))
    assert widths == [5, 5]


def test_matrix_strips_share_one_buffer_and_match_dense_matrix():
    (_, vectors, transposed, scales), dense = random_block(900, 40)
    for strips, expected in (vectors, dense / scales), (transposed, (dense / scales).T):
        assert len(strips) > 1 and all(
            values.base is strips[0][2].base is not None for *_, values in strips
        )
        actual = np.zeros(expected.shape)
        for rows, columns, values in strips:
            np.add.at(actual, (rows[:, None], columns), values)
        assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("label", [0, 4])
def test_single_category_block_skips_positive_row_pass(monkeypatch, label):
    (labels, *matrices), dense = random_block(90, 8)
    trials = [(target, 1.0, np.array([0.5, 0.5]), np.zeros(9)) for target in (0, 1, 0)]
    monkeypatch.delattr(kernels, "_own_sums")
    for (target, *_), sums in zip(
        trials, kernels.hinge_sums((np.full_like(labels, label), *matrices), trials)
    ):
        class_mask = np.array([target != label, target == label])
        assert sums[3:] == pytest.approx(
            [
                *class_mask * len(labels),
                *np.outer(class_mask, dense.sum(axis=0)).ravel(),
            ],
            abs=1e-4,
        )
