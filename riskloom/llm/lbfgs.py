"""Limited-memory BFGS (L-BFGS) for objectives where each evaluation runs a Spark job."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4

# Check convergence over this many steps, since a single step may make little progress by chance.
_CONVERGENCE_WINDOW = 3


def minimize(
    objective: Objective, params: np.ndarray, tolerance: float, max_evaluations: int
) -> np.ndarray:
    """Minimize ``objective`` from ``params`` until the relative loss decrease over three steps is within ``tolerance``.

    ``objective`` returns the loss and its gradient. Raises ``ArithmeticError`` if the optimizer does not converge
    within ``max_evaluations``.
    """
    loss, gradient = objective(params)
    losses = [loss]
    history = deque(maxlen=_HISTORY_SIZE)
    step = -gradient / max(np.linalg.norm(gradient), 1.0)
    for _ in range(max_evaluations):
        new_loss, new_gradient = objective(params + step)
        if not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
        if len(losses) > _CONVERGENCE_WINDOW and losses[
            -1 - _CONVERGENCE_WINDOW
        ] - loss <= tolerance * abs(loss):
            return params
        step = -_apply_inverse_hessian(history, gradient)
    raise ArithmeticError(f"no convergence in {max_evaluations} evaluations")


def _apply_inverse_hessian(
    history: deque[tuple[np.ndarray, np.ndarray]], gradient: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
