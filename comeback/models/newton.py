"""Newton's method for logistic regressions that share their training cells.

Rare categorical levels make the problem so ill-conditioned that MLlib's L-BFGS needs hundreds of
passes over the data. Newton needs about ten, and jointly fitted regressions share each pass.

Tasks solve for the rare levels and eliminate them (see `design`). Only the linear system of the
shared terms is sent to the driver. The options fix its size, so the method is the same for any
amount of data.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from comeback.models.blocks import ArrowBlocks
from comeback.models.design import DesignBlock, ConvergenceError, RegressionProblem

# Convergence tolerance: the allowed gap to the optimal loss, per row.
TOLERANCE = 1e-10

# Maximum change in any weight per step, which keeps single-class levels from overshooting.
_MAX_STEP = 5.0
# Keeps the Hessian invertible although each feature's levels are collinear with the intercept.
_DAMPING = 1e-9


class FitResult(NamedTuple):
    """The shared weights of one regression and their penalized total log loss."""

    weights: np.ndarray
    objective: float


class _NewtonState:
    """Optimizer state for one regression. Halves any step that increases the objective."""

    def __init__(self, problem: RegressionProblem, start: np.ndarray, tolerance: float):
        self.problem = problem
        self.fit = FitResult(start, np.inf)
        self.is_done = False
        self._step = np.zeros_like(start)
        self._steps_left = problem.max_steps
        self._tolerance = tolerance
        self._penalties = np.full(len(start), problem.level_penalty)
        self._penalties[problem.dense] = problem.dense_penalty
        self._penalties[0] = 0

    @property
    def trial(self) -> np.ndarray:
        return self.fit.weights + self._step

    def advance(self, expansion: np.ndarray) -> None:
        """Choose the next step from the summed `DesignBlock.expansion` evaluated at `trial`."""
        weights = self.trial
        upper_hessian = expansion[:-2]
        loss_gradient = expansion[-2]
        loss = expansion[-1, 0]
        objective = loss + self._penalties @ weights**2 / 2
        if objective > self.fit.objective + self._tolerance:
            self._step /= 2
        else:
            gradient = loss_gradient + self._penalties * weights
            direction = self._direction(upper_hessian, gradient)
            expected_decrease = -gradient @ direction / 2
            self.fit = FitResult(weights, objective)
            self._step = direction / max(np.abs(direction).max() / _MAX_STEP, 1)
            if expected_decrease < self._tolerance:
                self.fit, self.is_done = (
                    FitResult(self.trial, objective - expected_decrease),
                    True,
                )
        self._steps_left -= 1
        if not (self.is_done or self._steps_left):
            raise ConvergenceError(
                f"The logistic regression has not converged in {self.problem.max_steps} passes;"
                " raise max_iterations or l2_reg"
            )

    def _direction(self, upper_hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        # Add curvature to terms with oversized updates, so clipping does not shrink the whole step.
        diagonal = np.maximum(
            np.diag(upper_hessian) + self._penalties, 2 * np.abs(gradient) / _MAX_STEP
        )
        hessian = upper_hessian + upper_hessian.T
        np.fill_diagonal(hessian, np.where(diagonal > 0, diagonal * (1 + _DAMPING), 1))
        return np.linalg.solve(hessian, -gradient)


def minimize(
    blocks: ArrowBlocks,
    n_rows: int,
    text: int | None,
    problems: Sequence[RegressionProblem],
    initial_weights: Sequence[np.ndarray],
) -> list[FitResult]:
    """Fit the shared terms and the rare levels of the categorical feature at index `text`.

    Raises `ConvergenceError` if a regression does not converge within its step limit.
    """
    states = [
        _NewtonState(*pair, TOLERANCE * n_rows)
        for pair in zip(problems, initial_weights, strict=True)
    ]
    n_weights = len(initial_weights[0])
    while active := [state for state in states if not state.is_done]:
        trials = [(state.problem, state.trial) for state in active]
        expansions = blocks.sum(
            partial(_compute_taylor_expansions, trials, text),
            (len(trials), n_weights + 2, n_weights),
        )
        for state, expansion in zip(active, expansions, strict=True):
            state.advance(expansion)
    return [state.fit for state in states]


def _compute_taylor_expansions(
    trials: Sequence[tuple[RegressionProblem, np.ndarray]],
    text: int | None,
    block: pa.Table,
) -> np.ndarray:
    return np.stack([DesignBlock(block, *trial, text).expansion() for trial in trials])
