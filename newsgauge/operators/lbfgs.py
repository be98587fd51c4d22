"""L-BFGS (Liu and Nocedal, 1989) with an ask-and-tell interface.

The caller evaluates the objective, so many optimizers can share each pass over the training data.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 25
_MAX_LOWER_BOUNDS = 10
_SUFFICIENT_DECREASE = 1e-4
# The iterate is considered stable once the root mean square of the next step is at most this.
_STEP_TOLERANCE = 2e-4
# Relative differences below this may be floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-14

# Multiplies a vector by an estimate of the inverse Hessian.
Preconditioner = Callable[[np.ndarray], np.ndarray]


class Lbfgs:
    """Minimizes a positive convex function and certifies a bound on the optimality gap.

    Evaluate the objective at ``trial`` and call ``advance`` until ``converged`` or ``stalled``.
    ``point`` and ``value`` hold the best result so far, and ``lower_bound`` the tightest bound.
    """

    def __init__(self, start: np.ndarray, tolerance: float):
        self.point = self.trial = start
        self.value = np.inf
        self._tolerance = tolerance
        self.lower_bound = 0.0
        self._is_settled = False
        self._idle_steps = 0
        self._gradient: np.ndarray | None = None
        self._moves: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_HISTORY_SIZE
        )

    @property
    def excess(self) -> float:
        """An upper bound on the relative optimality gap, ``(value - minimum) / minimum``."""
        if self.lower_bound <= 0:
            return np.inf
        return max(self.value / self.lower_bound - 1, _ROUNDING_TOLERANCE)

    @property
    def is_proven(self) -> bool:
        """Whether the relative optimality gap is guaranteed to be within the tolerance."""
        return bool(self.excess <= self._tolerance)

    @property
    def stalled(self) -> bool:
        """Whether rounding error prevents further progress on the value and its lower bound."""
        return self._idle_steps >= _HISTORY_SIZE

    @property
    def converged(self) -> bool:
        """Whether the optimality gap is within tolerance and the iterate is stable or stalled."""
        return self.is_proven and (self._is_settled or self.stalled)

    def change_function(self, lower_bound: float = 0.0) -> None:
        """Warm-start on a similar objective, keeping the current iterate and curvature history."""
        if self.converged:
            self.trial = self.point
        self.value, self.lower_bound, self._gradient = np.inf, lower_bound, None
        self._idle_steps = 0

    def advance(
        self,
        value: float,
        gradient: np.ndarray,
        precondition: Preconditioner,
        lower_bound: float | None = None,
    ) -> None:
        """Record the value and gradient at ``trial``, and compute the next trial point.

        ``lower_bound`` must not exceed the true minimum. The default is valid for an objective
        that includes the L2 penalty ``||x||^2 / 2``.
        """
        if lower_bound is None:
            lower_bound = value - _dot(gradient, gradient) / 2
        improvement = max(self.value - value, lower_bound - self.lower_bound)
        self._idle_steps = (
            0 if improvement > _ROUNDING_TOLERANCE * value else self._idle_steps + 1
        )
        self.lower_bound = max(self.lower_bound, lower_bound)

        if self._gradient is not None:
            delta_x = self.trial - self.point
            delta_grad = gradient - self._gradient
            predicted_change = _dot(self._gradient, delta_x)
            # Rounding in sums over many rows can hide a small decrease, but a negative
            # directional derivative still guarantees one.
            overshot = _dot(gradient, delta_x) > 0
            if (
                overshot
                and value > self.value + _SUFFICIENT_DECREASE * predicted_change
            ):
                interpolated_step = predicted_change / (
                    2 * (self.value + predicted_change - value)
                )
                self.trial = self.point + np.clip(interpolated_step, 0.1, 0.5) * delta_x
                return
            if (curvature := _dot(delta_x, delta_grad)) > 0:
                self._moves.append((delta_x, delta_grad, curvature))

        self.point, self.value, self._gradient = self.trial, value, gradient
        step = self._step(precondition)
        self.trial = self.point - step
        self._is_settled = _dot(step, step) <= len(step) * _STEP_TOLERANCE**2

    def _step(self, precondition: Preconditioner) -> np.ndarray:
        if not self._moves:
            step = precondition(self._gradient)
            return step * self.value / max(self.value, _dot(self._gradient, step))

        step, alphas = self._gradient.copy(), []
        for delta_x, delta_grad, curvature in reversed(self._moves):
            alphas.append(_dot(delta_x, step) / curvature)
            step -= alphas[-1] * delta_grad
        _, delta_grad, curvature = self._moves[-1]
        step = (
            precondition(step) * curvature / _dot(delta_grad, precondition(delta_grad))
        )
        for delta_x, delta_grad, curvature in self._moves:
            step += (alphas.pop() - _dot(delta_grad, step) / curvature) * delta_x
        return step


class QuadraticBounds:
    """Lower bounds on a convex function plus the L2 penalty ``||x||^2 / 2``.

    Each gradient defines a quadratic lower bound, and any convex combination of these is also a
    lower bound (Drusvyatskiy, Fazel and Roy, 2018). Optimal quadratic averaging certifies
    convergence sooner than any single bound.
    """

    def __init__(self):
        self._centres: deque[np.ndarray] = deque(maxlen=_MAX_LOWER_BOUNDS)
        self._floors: deque[float] = deque(maxlen=_MAX_LOWER_BOUNDS)
        self._distances = np.zeros((0, 0))

    def add(self, point: np.ndarray, value: float, gradient: np.ndarray) -> float:
        """Record an evaluation of the objective and return a lower bound on its minimum."""
        self._centres.append(point - gradient)
        self._floors.append(value - _dot(gradient, gradient) / 2)
        offsets = (centre - self._centres[-1] for centre in self._centres)
        self._distances = np.pad(
            self._distances[1 - _MAX_LOWER_BOUNDS :, 1 - _MAX_LOWER_BOUNDS :], (0, 1)
        )
        self._distances[-1] = self._distances[:, -1] = [
            _dot(offset, offset) for offset in offsets
        ]

        minima = np.array(self._floors)
        sq_distances = self._distances
        while len(minima) > 1:
            kkt_matrix = np.pad(sq_distances / 2, (0, 1), constant_values=1)
            kkt_matrix[-1, -1] = 0
            rhs = np.append(minima.max() - minima, 1)
            weights = np.linalg.lstsq(kkt_matrix, rhs, rcond=None)[0][:-1]
            if weights.min() > 0:
                weights /= weights.sum()
                return max(
                    weights @ minima + weights @ sq_distances @ weights / 4,
                    *self._floors,
                )
            is_active = np.arange(len(minima)) != weights.argmin()
            minima = minima[is_active]
            sq_distances = sq_distances[np.ix_(is_active, is_active)]
        return max(self._floors)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid BLAS: its threading overhead exceeds the cost of a dot product of this size.
    return float(np.einsum("i,i", left, right))
