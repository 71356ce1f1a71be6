"""Feature standardization for SVM optimization: centre features and scale them to unit variance."""

import numpy as np

from termsieve.models.blocks import TrainingBlocks

# Maximum number of principal components, and of block power iterations used to estimate them.
_N_COMPONENTS = 8
_POWER_ITERATIONS = 2

# Components with variance below this threshold need no preconditioning.
_DOMINANT_VARIANCE = 10.0


class FeatureScaler:
    """Converts between the standardized and the original feature space.

    The last element of each vector is the intercept. Constant features always get weight 0.
    ``axes`` holds the dominant principal components of the standardized features, if any.
    """

    def __init__(self, n_docs: int, moments: np.ndarray):
        self.n_docs, self.moments = n_docs, moments
        sums, sums_of_squares = moments.reshape(2, -1)
        self.mean = sums / max(n_docs, 1)
        variance = np.maximum(sums_of_squares - sums * self.mean, 0) / max(
            n_docs - 1, 1
        )
        self.factor = np.divide(
            1, np.sqrt(variance), out=np.zeros_like(variance), where=variance > 0
        )
        self.axes = np.zeros((0, len(self.mean) + 1))
        self.axis_variances = np.zeros(0)

    def raw_weights(self, scaled_weights: np.ndarray) -> np.ndarray:
        weights = scaled_weights[:-1] * self.factor
        return np.append(weights, scaled_weights[-1] - weights @ self.mean)

    def pulls(self, hinge_sums: np.ndarray) -> np.ndarray:
        """Return the sums of standardized vectors, weighted by loss slope, for the negative and positive class."""
        slope_sums = hinge_sums[3:5, None]
        weighted_sums = hinge_sums[5:].reshape(2, -1)
        return np.hstack(
            [(weighted_sums - slope_sums * self.mean) * self.factor, slope_sums]
        )


def fit_scalers(blocks: TrainingBlocks) -> list[FeatureScaler]:
    """Fit a scaler for each training set in two or three passes over the data.

    Hundreds of features become highly correlated when many reviews duplicate a long text or share a
    language. Without preconditioning along these principal components, the optimizer converges very slowly.
    """
    scalers = [
        FeatureScaler(dataset.n_docs, moments)
        for dataset, moments in zip(blocks.training_sets, blocks.moments())
    ]
    bases = {
        set_idx: _initial_basis(scaler)
        for set_idx, scaler in enumerate(scalers)
        if scaler.factor.any()
    }
    for _ in range(_POWER_ITERATIONS):
        scaled_bases = {
            set_idx: axes * scalers[set_idx].factor for set_idx, axes in bases.items()
        }
        bases = {}
        for set_idx, products in blocks.gram_products(scaled_bases).items():
            scaler = scalers[set_idx]
            covariances = products / scaler.n_docs - np.outer(
                scaled_bases[set_idx] @ scaler.mean, scaler.mean
            )
            _, variances, axes = np.linalg.svd(
                covariances * scaler.factor, full_matrices=False
            )
            is_dominant = variances > _DOMINANT_VARIANCE
            scaler.axes, scaler.axis_variances = (
                np.pad(axes[is_dominant], [(0, 0), (0, 1)]),
                variances[is_dominant],
            )
            if is_dominant.any():
                bases[set_idx] = axes
    return scalers


def _initial_basis(scaler: FeatureScaler) -> np.ndarray:
    """Return orthonormal row vectors to initialize the power iteration.

    The first row is aligned with the scaled mean, which points towards any large cluster of duplicates.
    """
    random_vectors = np.random.default_rng(0).standard_normal(
        (len(scaler.mean), _N_COMPONENTS - 1)
    )
    return np.linalg.qr(np.column_stack([scaler.mean * scaler.factor, random_vectors]))[
        0
    ].T
