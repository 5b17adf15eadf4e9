"""Cumulative-link regression for graded ratings (McCullagh, 1980).

A single weight vector maps each row to a score s. Ordered thresholds give the grade probabilities:
``P(grade >= grades[k]) = sigmoid(s - thresholds[k - 1])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import counts_to_offsets

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix stored as non-zero ``values``, their ``columns``, and per-row ``counts``."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            np.append(entries, 0), counts_to_offsets(self.counts)[:-1]
        )
        return np.where(self.counts > 0, sums, 0)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.columns] * self.values)

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns in ``column_mask`` and reindex them from 0."""
        entry_mask = column_mask[self.columns]
        reindexed = np.cumsum(column_mask)[self.columns[entry_mask]] - 1
        return SparseRows(reindexed, self.values[entry_mask], self.row_sums(entry_mask))


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model with ascending training ``grades`` and a threshold between adjacent grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def tail_probability(self, scores: np.ndarray, grade: float) -> np.ndarray:
        """Return the probability of ``grade`` or higher."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return sigmoid(scores - bounds[self.grades.searchsorted(grade)])

    def expected_grade(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability-weighted mean grade, or NaN if the model has no grades."""
        lowest = self.grades[0] if len(self.grades) else np.nan
        return lowest + sigmoid(scores[:, None] - self.thresholds) @ np.diff(
            self.grades
        )


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, feature_mask: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit by maximum likelihood with an L2 ``penalty``; weights outside ``feature_mask`` are 0."""
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(len(feature_mask))
    if len(grades) < 2:
        return OrdinalModel(weights, grades, np.zeros(0))
    feature_mask = feature_mask & (
        np.bincount(features.columns, minlength=len(feature_mask)) > 0
    )
    features, n_coefs = features.only(feature_mask), int(feature_mask.sum())

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[:n_coefs]
        bounds = np.concatenate([[-np.inf], params[n_coefs:], [np.inf]])
        gaps = np.diff(bounds)
        if (gaps <= 0).any():
            return np.inf, params
        scores = features.times(coefs)
        # A row's likelihood is sigmoid(-lower) * sigmoid(-upper) * gap_factor.
        lower = bounds[levels] - scores
        upper = scores - bounds[levels + 1]
        gap_factor = -np.expm1(-gaps)[levels]
        loss = (
            np.logaddexp(0, lower) + np.logaddexp(0, upper) - np.log(gap_factor)
        ).sum()

        lower_grad, upper_grad = (
            sigmoid(logit) + 1 / gap_factor - 1 for logit in (lower, upper)
        )
        entry_grad = (
            np.repeat(upper_grad - lower_grad, features.counts) * features.values
        )
        coef_grad = np.bincount(features.columns, entry_grad, n_coefs) + penalty * coefs
        threshold_grad = (
            np.bincount(levels, lower_grad)[1:] - np.bincount(levels, upper_grad)[:-1]
        )
        return loss + penalty * coefs @ coefs / 2, np.concatenate(
            [coef_grad, threshold_grad]
        )

    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_params = np.concatenate([np.zeros(n_coefs), np.log(cdf / (1 - cdf))])
    fitted_params = _minimize(loss_and_gradient, initial_params)
    weights[feature_mask] = fitted_params[:n_coefs]
    return OrdinalModel(weights, grades, fitted_params[n_coefs:])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize a convex loss by L-BFGS with backtracking until the decrease is within tolerance."""
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _quasi_newton_step(gradient, history)
        while (
            not (trial := loss_and_gradient(params + step))[0]
            <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1):
            return params
        if step @ grad_delta > 0:
            history.append((step, grad_delta))


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
