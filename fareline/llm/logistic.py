"""Logistic regression with counterfactual logit pairing (Garg et al., 2019) on a sparse in-memory sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 12
_MAX_STEPS = 400
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_paired_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    feature_deltas: SparseMatrix,
    scales: np.ndarray,
    pairing_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept that minimise log loss plus `pairing_weight` times the squared logit difference for
    each row of `feature_deltas` (counterfactual features minus original features).

    Each weight has a normal prior with its standard deviation given by `scales`. A pseudocount of 0.5 per class keeps
    the intercept finite if a class is missing.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        standardised, intercept = params[:-1], params[-1]
        logits = features.times(standardised * scales) + intercept
        logit_deltas = feature_deltas.times(standardised * scales)
        residuals = sigmoid(logits) - labels
        loss = (
            (np.logaddexp(0, logits) - labels * logits).sum()
            + np.logaddexp(0, intercept)
            - intercept / 2
        )
        weight_gradient = (
            features.transposed_times(residuals)
            + 2 * pairing_weight * feature_deltas.transposed_times(logit_deltas)
        ) * scales
        gradient = np.append(
            weight_gradient + standardised, residuals.sum() + sigmoid(intercept) - 0.5
        )
        return (
            loss
            + pairing_weight * np.square(logit_deltas).sum()
            + np.square(standardised).sum() / 2,
            gradient,
        )

    best_params = _minimise(objective, np.zeros(len(scales) + 1))
    return best_params[:-1] * scales, float(best_params[-1])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` must be strictly convex and return (loss, gradient)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
