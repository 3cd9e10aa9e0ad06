"""L-BFGS optimiser for the smooth convex losses of small models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8
TOLERANCE = 1e-7


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run up to `max_iter` L-BFGS iterations with backtracking line search. `objective` returns (loss, gradient)."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -_dot(step, gradient) <= TOLERANCE * max(loss, TOLERANCE):
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * _dot(step, gradient):
            step /= 2
        if _dot(step, grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        x, (loss, gradient) = x + step, trial
    return x


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction
