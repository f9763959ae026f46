"""L-BFGS with MLlib's settings, for loss functions where each evaluation is a Spark job.

The optimizer is a generator that yields points and is sent their loss and gradient, so several runs can share a job.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator
from typing import NamedTuple

import numpy as np

LossAndGradient = tuple[float, np.ndarray]

_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
_SUFFICIENT_DECREASE = 1e-4
_WOLFE_CURVATURE = 0.9


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize_lbfgs(
    point: np.ndarray, max_iter: int, tolerance: float
) -> Generator[np.ndarray, LossAndGradient, np.ndarray]:
    """Return the point reached after ``max_iter`` steps, stopping early on convergence or line search failure."""
    loss, gradient = yield point
    min_improvement = tolerance * abs(loss)
    losses = deque([math.inf], _LOSS_HISTORY_SIZE)
    history = deque(maxlen=_HISTORY_SIZE)
    n_steps = 0
    while n_steps < max_iter and max(losses) - loss > min_improvement:
        grad_norm = math.sqrt(_dot(gradient, gradient))
        if grad_norm <= max(tolerance * abs(loss), 1e-8):
            break
        direction = _search_direction(history, gradient)
        start = _LineSearchTrial(0.0, loss, _dot(gradient, direction), gradient)
        accepted = yield from _line_search(
            point, direction, start, 1.0 if n_steps else 1 / grad_norm
        )
        if accepted is None:
            if not history:
                break
            history.clear()
            continue
        step = accepted.length * direction
        grad_delta = accepted.gradient - gradient
        history.append(
            (
                step.astype(np.float32),
                grad_delta.astype(np.float32),
                _dot(step, grad_delta),
            )
        )
        point = point + step
        loss = accepted.loss
        gradient = accepted.gradient
        n_steps = n_steps + 1
        losses.append(loss)
    return point


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike ``@`` on doubles, this starts no threads that would compete with other fits."""
    return float(np.einsum("i,i", left, right))


def _search_direction(
    history: deque[tuple[np.ndarray, np.ndarray, float]], gradient: np.ndarray
) -> np.ndarray:
    """Compute the descent direction from past steps and gradient deltas using the L-BFGS two-loop recursion."""
    direction = -gradient.astype(np.float32)
    alphas = []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    if history:
        _, grad_delta, curvature = history[-1]
        direction *= curvature / (grad_delta @ grad_delta)
    for (step, grad_delta, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - grad_delta @ direction / curvature) * step
    return direction.astype(np.float64)


def _line_search(
    point: np.ndarray, direction: np.ndarray, start: _LineSearchTrial, step_size: float
) -> Generator[np.ndarray, LossAndGradient, _LineSearchTrial | None]:
    """Bracket and zoom to find a step that satisfies the strong Wolfe conditions. Return ``None`` on failure."""
    best = start
    bracket_end = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left and start.slope < 0:
        trials_left -= 1
        loss, gradient = yield point + step_size * direction
        if not math.isfinite(loss):
            step_size /= 2
            continue
        trial = _LineSearchTrial(step_size, loss, _dot(gradient, direction), gradient)
        was_bracketed = bracket_end is not None
        if (
            loss > start.loss + _SUFFICIENT_DECREASE * step_size * start.slope
            or loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _WOLFE_CURVATURE * abs(start.slope):
            return trial
        else:
            best, bracket_end = trial, (
                best if trial.slope * (step_size - best.length) >= 0 else bracket_end
            )
        if bracket_end is None:
            step_size *= 1.5
        else:
            step_size = _cubic_minimum(
                *sorted((best, bracket_end), key=lambda endpoint: endpoint.length)
            )
            trials_left = trials_left if was_bracketed else _MAX_LINE_SEARCH_TRIALS
    return None


def _cubic_minimum(lower: _LineSearchTrial, upper: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolating two trials, clamped to the middle 80% of their interval."""
    span = np.float64(upper.length - lower.length)
    with np.errstate(all="ignore"):
        d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / span
        d2 = np.sqrt(d1 * d1 - lower.slope * upper.slope)
        fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return float(
        upper.length - span * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
    )
