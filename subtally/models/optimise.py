"""Numerical optimisation for fitting models that MLlib does not provide."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Approximate relative floating-point error of a sum over many rows.
NUMERICAL_TOLERANCE = 1e-12


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS.

    Starts from ``params`` and stops when no gradient component exceeds ``tolerance`` in absolute
    value, or after ``max_steps`` iterations.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=30)
    for _ in range(max_steps):
        if np.abs(gradient).max(initial=0) <= tolerance:
            break
        step = _newton_step(gradient, history)
        max_loss = loss + NUMERICAL_TOLERANCE * (1 + abs(loss))
        while (
            not (trial := objective(params + step))[0]
            <= max_loss + 1e-4 * gradient @ step
        ):
            step = step / 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step = (
            step
            + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
            * param_delta
        )
    return step
