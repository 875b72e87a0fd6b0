"""Limited-memory BFGS for smooth convex functions. Memory and time per iteration are linear in the dimension."""

from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np

_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


class CurvatureHistory:
    """The most recent (step, gradient change) pairs, used to approximate the inverse Hessian."""

    def __init__(self, history_size: int = 20) -> None:
        self._pairs: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)

    def record(self, step: np.ndarray, gradient_change: np.ndarray) -> None:
        """Store a step and its gradient change if they satisfy the curvature condition."""
        if step @ gradient_change > 0:
            self._pairs.append((step, gradient_change))

    def direction(
        self, gradient: np.ndarray, precondition: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Compute the quasi-Newton search direction. ``precondition`` applies the initial inverse Hessian estimate."""
        direction, alphas = -gradient, []
        for step, gradient_change in reversed(self._pairs):
            alphas.append(step @ direction / (step @ gradient_change))
            direction = direction - alphas[-1] * gradient_change
        direction = precondition(direction)
        if self._pairs:
            step, gradient_change = self._pairs[-1]
            direction *= (
                step
                @ gradient_change
                / (gradient_change @ precondition(gradient_change))
            )
        for (step, gradient_change), alpha in zip(self._pairs, reversed(alphas)):
            direction += (
                alpha - gradient_change @ direction / (step @ gradient_change)
            ) * step
        return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize ``objective``, which returns ``(value, gradient)``, until the relative decrease is within ``tolerance``."""
    x, history = x0, CurvatureHistory()
    value, gradient = objective(x)
    for _ in range(max_iterations):
        precondition = partial(np.multiply, 1 / (1 + np.linalg.norm(gradient)))
        direction = history.direction(gradient, precondition)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                return x
        history.record(step_size * direction, new_gradient - gradient)
        x = x + step_size * direction
        decrease = value - new_value
        value = new_value
        gradient = new_gradient
        if decrease <= tolerance * abs(value):
            break
    return x
