"""Per-block computation of the logistic regression loss, gradient and Hessian.

The shared terms are the intercept, the numeric features and the frequent categorical levels. For
each training cell, `dense` holds the intercept and numeric values, and `slots` holds each
categorical level's index among the shared terms, or 0 if the level is rare. Cells with the same
rare level of one selected categorical feature share a zero-based `group` ID and are in the same
block; all other cells have a negative `group`. `offsets` holds, for each regression, the log-odds
contribution of rare levels from the remaining categorical features.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

from comeback.models.blocks import as_matrix

_MATMUL_BATCH_LEVELS = 4096
_MAX_LEVEL_STEPS = 200
_LEVEL_TOLERANCE = 1e-7


class ConvergenceError(ValueError):
    """Raised when a fit does not converge within its iteration limit."""


@dataclass(frozen=True)
class RegressionProblem:
    """A regression's index in `offsets`, its features, and its L2 penalties on the summed loss."""

    number: int
    dense: list[int]
    texts: list[int]
    dense_penalty: float
    level_penalty: float
    max_steps: int


class DesignBlock:
    """A design matrix block at fixed shared weights, with its group weights optimized."""

    def __init__(
        self,
        block: pa.Table,
        problem: RegressionProblem,
        weights: np.ndarray,
        group_feature: int | None,
    ):
        dense = as_matrix(block["dense"])[problem.dense]
        slots = as_matrix(block["slots"])[problem.texts]
        self._slots = np.r_[np.broadcast_to(np.c_[problem.dense], dense.shape), slots]
        self._values = np.r_[dense, slots > 0]
        self._size = len(weights)
        self._counts = np.stack(
            [block[name].to_numpy() for name in ("n_negative", "n_positive")]
        )
        self._margins = (weights[self._slots] * self._values).sum(axis=0)
        self._margins += as_matrix(block["offsets"])[problem.number]

        groups = block["group"].to_numpy()
        self._penalty = problem.level_penalty
        self._grouped = np.flatnonzero((groups >= 0) & (group_feature in problem.texts))
        self.groups, self._group_of = np.unique(
            groups[self._grouped], return_inverse=True
        )
        self.group_weights = self._best_group_weights()
        self._margins[self._grouped] += self.group_weights[self._group_of]

    def expansion(self) -> np.ndarray:
        """Return the upper-triangular Hessian, a gradient row and a loss row, stacked vertically.

        The group weights are re-optimized whenever the shared weights change, so they are
        eliminated from the Hessian via the Schur complement. A Newton step on the shared terms is
        therefore equivalent to a step on all terms.
        """
        residual, variance = _loss_derivatives(self._margins, self._counts)
        hessian = np.zeros(self._size**2)
        for i, j in combinations_with_replacement(range(len(self._slots)), 2):
            flat_indices = self._slots[i] * self._size + self._slots[j]
            np.add.at(
                hessian, flat_indices, variance * self._values[i] * self._values[j]
            )
        hessian = hessian.reshape(self._size, -1)
        self._eliminate_groups(hessian, variance[self._grouped])
        gradient = np.bincount(
            self._slots.ravel(), (residual * self._values).ravel(), self._size
        )
        loss = (self._counts * np.logaddexp(0, [self._margins, -self._margins])).sum()
        loss += self._penalty * (self.group_weights**2).sum() / 2
        return np.r_[np.triu(hessian), [gradient], loss * np.eye(1, self._size)]

    def _best_group_weights(self) -> np.ndarray:
        """Solve for all group weights with a vectorized trust-region Newton method.

        When a group's step changes sign, its trust radius shrinks to half the previous step.
        """
        margins = self._margins[self._grouped]
        counts = self._counts[:, self._grouped]
        expected_counts = counts.sum(axis=0) * _class_probabilities(margins)
        smoothed_counts = (
            self._per_group(values) + 10 * self._penalty
            for values in (*counts, *expected_counts)
        )
        log_neg, log_pos, log_expected_neg, log_expected_pos = map(
            np.log, smoothed_counts
        )
        weights = (log_pos - log_expected_pos) - (log_neg - log_expected_neg)
        step = np.zeros_like(weights)
        trust_radius = np.ones_like(weights)
        for _ in range(_MAX_LEVEL_STEPS):
            gradient, hessian = map(
                self._per_group,
                _loss_derivatives(margins + weights[self._group_of], counts),
            )
            newton_step = -(gradient + self._penalty * weights) / (
                hessian + self._penalty
            )
            trust_radius = np.where(
                newton_step * step < 0, np.abs(step) / 2, trust_radius * 1.5
            )
            step = np.clip(newton_step, -trust_radius, trust_radius)
            weights += step
            if (np.abs(newton_step) < _LEVEL_TOLERANCE).all():
                return weights
        raise ConvergenceError(
            f"A rare level's weight did not settle in {_MAX_LEVEL_STEPS} steps"
        )

    def _eliminate_groups(self, hessian: np.ndarray, variance: np.ndarray) -> None:
        scale = (
            variance
            / np.sqrt(self._per_group(variance) + self._penalty)[self._group_of]
        )
        for start in range(0, len(self.groups), _MATMUL_BATCH_LEVELS):
            batch = slice(
                *np.searchsorted(self._group_of, [start, start + _MATMUL_BATCH_LEVELS])
            )
            cell_indices = self._grouped[batch]
            row_indices = self._group_of[batch] - start
            slots = self._slots[:, cell_indices]
            is_active = np.bincount(slots.ravel(), minlength=self._size) > 0
            n_active = is_active.sum()
            values = self._values[:, cell_indices] * scale[batch]
            flat_indices = row_indices * n_active + (np.cumsum(is_active) - 1)[slots]
            coupling = np.bincount(
                flat_indices.ravel(), values.ravel(), (row_indices[-1] + 1) * n_active
            )
            coupling = coupling.reshape(-1, n_active)
            hessian[np.ix_(is_active, is_active)] -= coupling.T @ coupling

    def _per_group(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._group_of, values, len(self.groups))


def _class_probabilities(margins: np.ndarray) -> np.ndarray:
    """Return the probabilities of labels 0 and 1, avoiding `1 - p`, which can round to 0."""
    smaller_odds = np.exp(-np.abs(margins))
    return np.where([margins < 0, margins >= 0], 1, smaller_odds) / (1 + smaller_odds)


def _loss_derivatives(
    margins: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each cell's loss with respect to its log-odds."""
    p_neg, p_pos = _class_probabilities(margins)
    return (
        counts[0] * p_pos - counts[1] * p_neg,
        (counts[0] + counts[1]) * p_pos * p_neg,
    )
