"""Minimisation of a smooth convex loss with optional L1 regularisation."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-7


def minimize(
    objective: Objective, size: int, l1: np.ndarray | float = 0.0, iterations: int = 200
) -> np.ndarray:
    """Return the weights that minimise `objective` plus an L1 penalty of strength `l1`.

    `objective` returns the loss and its gradient. Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao, ICML 2007):
    a penalised weight never crosses zero within a step, so uninformative weights end up exactly zero.
    """
    weights = np.zeros(size)
    is_penalised = np.broadcast_to(l1, size) > 0
    loss, gradient = objective(weights)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        pseudo_gradient = np.where(
            weights == 0,
            gradient - np.clip(gradient, -l1, l1),
            gradient + l1 * np.sign(weights),
        )
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        orthant = np.where(weights == 0, -np.sign(pseudo_gradient), np.sign(weights))
        for step_size in 0.5 ** np.arange(30):
            trial = weights + step_size * direction
            trial[is_penalised & (np.sign(trial) != orthant)] = 0
            trial_loss, trial_gradient = objective(trial)
            trial_loss += np.sum(l1 * np.abs(trial))
            if trial_loss < loss + 1e-4 * min(pseudo_gradient @ (trial - weights), 0):
                break
        else:
            return weights
        if loss - trial_loss < _CONVERGENCE_TOLERANCE * abs(loss):
            return trial
        if (trial - weights) @ (trial_gradient - gradient) > 0:
            history.append((trial - weights, trial_gradient - gradient))
        weights = trial
        loss = trial_loss
        gradient = trial_gradient
    return weights


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector
