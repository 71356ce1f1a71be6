"""Driver-side optimizer for one binary SVM, using loss and gradient sums computed by Spark.

The objective matches MLlib's ``LinearSVC``: the mean hinge loss plus an L2 penalty.
L-BFGS runs on a smoothed hinge loss, reducing the smoothing as it converges. Each trial
also yields a dual lower bound on the minimum, which bounds the remaining error.
"""

from collections import deque

import numpy as np

from termsieve.models.scaling import FeatureScaler

_INITIAL_SMOOTHING_WIDTH = 0.5
_SMOOTHING_DECAY = 0.35
_HISTORY_SIZE = 10
_BLEND_FACTORS = (1.0, 0.5, 0.2)
_SUFFICIENT_DECREASE = 1e-4


class HingeOptimizer:
    """L-BFGS hinge loss optimizer. Alternate :meth:`trial` and :meth:`update` until :attr:`gap` is small enough."""

    def __init__(
        self,
        label: int,
        positive_rate: float,
        scaler: FeatureScaler,
        reg_param: float,
        standardization: bool,
    ):
        self._label, self._scaling = label, scaler
        penalty_scale = np.where(
            standardization | (scaler.factor == 0), 1, scaler.factor
        )
        self._penalty = np.append(reg_param * penalty_scale**2, 0)
        self._axis_penalty = scaler.axes**2 @ self._penalty

        # Start from the best intercept-only model, where the majority class lies on the
        # hinge point. Choose its subgradient there to balance the minority class.
        class_ratio = min(positive_rate, 1 - positive_rate) / max(
            positive_rate, 1 - positive_rate
        )
        self._resting_slopes = np.array(
            [0.5, class_ratio] if positive_rate > 0.5 else [class_ratio, 0.5]
        )
        self._point = np.append(
            np.zeros_like(scaler.mean), 1 if positive_rate > 0.5 else -1
        )
        self._step = np.zeros_like(self._point)
        self._value, self._gradient = np.inf, np.zeros_like(self._point)
        self._width = _INITIAL_SMOOTHING_WIDTH
        self._curvature = 1 / _INITIAL_SMOOTHING_WIDTH
        self._memory = deque(maxlen=_HISTORY_SIZE)

        self.best_weights = scaler.raw_weights(self._point)
        self.history: list[float] = []
        self.lower_bound, self._best_pulls = 0.0, None

    @property
    def gap(self) -> float:
        """The duality gap: an upper bound on how far the best objective is above the minimum."""
        return self.history[-1] - self.lower_bound

    @property
    def gain(self) -> float:
        """The improvement in the objective over the best intercept-only model."""
        return self.history[0] - self.history[-1]

    def trial(self) -> tuple:
        """Return the next trial to evaluate with :func:`~termsieve.models.kernels.hinge_sums`."""
        weights = self._scaling.raw_weights(self._point + self._step)
        return self._label, self._width, self._resting_slopes, weights

    def update(self, means: np.ndarray) -> None:
        """Update the optimizer state from the last trial's sums, divided by the number of reviews."""
        point = self._point + self._step
        hinge_loss, linear_term, smoothing_term = means[:3]
        negative_means, positive_means = weighted_means = self._scaling.pulls(means)
        penalty = self._penalty @ point**2 / 2
        smoothed_objective = linear_term - self._width * smoothing_term / 2 + penalty
        gradient = negative_means - positive_means + self._penalty * point
        self._record(point, hinge_loss + penalty)
        self._raise_lower_bound(weighted_means)
        self._remember(self._step, gradient - self._gradient)

        expected_change = self._gradient @ self._step
        if smoothed_objective > self._value + _SUFFICIENT_DECREASE * expected_change:
            # The Armijo condition failed, so backtrack using quadratic interpolation.
            self._step = self._step * np.clip(
                -expected_change
                / (2 * (smoothed_objective - self._value - expected_change)),
                0.1,
                0.5,
            )
            return
        self._point, self._value, self._gradient = point, smoothed_objective, gradient
        remaining_gain = (gradient[:-1] ** 2 / self._penalty[:-1]).sum() / 2 + abs(
            gradient[-1]
        ) * self._width
        if remaining_gain < hinge_loss - linear_term:
            # The smoothing error exceeds the remaining gain, so re-evaluate this point with less smoothing.
            self._width *= _SMOOTHING_DECAY
            self._step, self._value = np.zeros_like(point), np.inf
        else:
            self._step = self._descent()

    def _record(self, point: np.ndarray, objective: float) -> None:
        best_objective = self.history[-1] if self.history else np.inf
        if objective < best_objective:
            self.best_weights = self._scaling.raw_weights(point)
        self.history.append(float(min(objective, best_objective)))

    def _raise_lower_bound(self, weighted_means: np.ndarray) -> None:
        """Tighten the dual bound using the new slopes, both alone and interpolated with the best so far."""
        best_means = weighted_means if self._best_pulls is None else self._best_pulls
        for candidate in (
            best_means + factor * (weighted_means - best_means)
            for factor in _BLEND_FACTORS
        ):
            bound = self._dual_objective(*candidate)
            if bound > self.lower_bound:
                self.lower_bound, self._best_pulls = bound, candidate

    def _dual_objective(
        self, negative_means: np.ndarray, positive_means: np.ndarray
    ) -> float:
        """Evaluate the dual objective, scaling both classes' slopes down to equal mass to make them feasible."""
        mass = min(negative_means[-1], positive_means[-1])
        if mass <= 0:
            return 0.0
        squared_distance = (
            (positive_means / positive_means[-1] - negative_means / negative_means[-1])[
                :-1
            ]
            ** 2
            / self._penalty[:-1]
        ).sum()
        if mass * squared_distance > 2:
            mass = 2 / squared_distance
        return 2 * mass - mass**2 * squared_distance / 2

    def _remember(self, step: np.ndarray, grad_delta: np.ndarray) -> None:
        if step @ grad_delta > 1e-20:
            self._memory.append((step, grad_delta, step @ grad_delta))
            loss_grad_delta = grad_delta - self._penalty * step
            damped_squared_norm = loss_grad_delta @ self._damp(
                loss_grad_delta, self._scaling.axis_variances
            )
            self._curvature = max(
                damped_squared_norm / (step @ grad_delta), self._curvature / 10
            )

    def _damp(self, vector: np.ndarray, divisors: np.ndarray) -> np.ndarray:
        """Divide the vector's component along each principal axis by the corresponding divisor."""
        axes = self._scaling.axes
        return (
            vector - ((axes @ vector) * (1 - 1 / divisors)) @ axes
            if len(axes)
            else vector
        )

    def _precondition(self, direction: np.ndarray) -> np.ndarray:
        """Apply the inverse of an approximate Hessian: the penalty plus loss curvature, which grows with variance."""
        sqrt_diagonal = np.sqrt(self._curvature + self._penalty)
        axis_curvatures = (
            self._curvature * self._scaling.axis_variances + self._axis_penalty
        )
        return (
            self._damp(
                direction / sqrt_diagonal,
                axis_curvatures / (self._curvature + self._axis_penalty),
            )
            / sqrt_diagonal
        )

    def _descent(self) -> np.ndarray:
        """Compute the descent direction with the L-BFGS two-loop recursion."""
        direction, alphas = -self._gradient, []
        for step, grad_delta, dot_product in reversed(self._memory):
            alphas.append(step @ direction / dot_product)
            direction = direction - alphas[-1] * grad_delta
        direction = self._precondition(direction)
        for step, grad_delta, dot_product in self._memory:
            direction = (
                direction + (alphas.pop() - grad_delta @ direction / dot_product) * step
            )
        return direction
