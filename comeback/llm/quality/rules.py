"""A RuleFit classifier: a sparse set of weighted if-then rules (Friedman and Popescu, 2008).

A forest of shallow trees generates candidate rules, one per path from a root. L1-regularized
(lasso) logistic regression then selects a small subset. The model is a plain column expression.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_MAX_NEWTON_STEPS = 1000
_MAX_COORDINATE_STEPS = 500
_TOLERANCE = 1e-10


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds for a row are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            f"if({_rule_to_sql(rule)}, {weight!r}D, 0D)" for rule, weight in self.rules
        )
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")

    def to_json(self) -> str:
        """Serialize the ensemble to JSON for storage or inspection."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize an ensemble from the output of `to_json`."""
        payload = json.loads(text)
        rules = (
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))


def fit_rules(
    sample_df: DataFrame,
    n_trees: int = 24,
    depth: int = 3,
    lasso: float = 0.001,
    seed: int = 1,
) -> RuleEnsemble:
    """Fit an ensemble on a bounded sample with a 0/1 `label`; all other columns are features.

    The sample, a few numbers per row, is collected to the driver. Rules are not standardized, so
    the penalty is relatively stronger on rules that cover fewer rows. Unless both classes are
    present, the model has no rules and predicts the smoothed rate of label 1.
    """
    # Trees sample rows by position, so sort to make the result independent of input partitioning.
    table = sample_df.toArrow().sort_by(
        [(name, "ascending") for name in sample_df.columns]
    )
    columns = {name: table[name].to_numpy() for name in sample_df.columns}
    labels = columns.pop("label")
    rng = np.random.default_rng(seed)
    candidates = set()
    for _ in range(n_trees):
        row_indices = np.flatnonzero(rng.random(len(labels)) < 2 / 3)
        candidates.update(
            _generate_tree_rules(columns, labels, row_indices, depth, {}, rng)
        )
    if not candidates:
        return RuleEnsemble(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        )

    rules = sorted(candidates, key=lambda rule: (len(rule), rule))
    rule_masks = np.array([_rule_mask(rule, columns) for rule in rules])
    intercept, *weights = _fit_lasso_logistic(rule_masks.T, labels, lasso).tolist()
    weighted_rules = zip(rules, weights, strict=True)
    return RuleEnsemble(
        intercept, tuple((rule, weight) for rule, weight in weighted_rules if weight)
    )


def _generate_tree_rules(
    columns: Mapping[str, np.ndarray],
    labels: np.ndarray,
    row_indices: np.ndarray,
    depth: int,
    bounds: Mapping[tuple[str, bool], float],
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Grow a tree, sampling half the features per split, and yield each node's path as a rule."""
    if not depth or len(np.unique(labels[row_indices])) < 2:
        return
    names = rng.permutation(list(columns))[len(columns) // 2 :].tolist()
    gain, threshold, name = max(
        (*_find_best_split(columns[n][row_indices], labels[row_indices]), n)
        for n in names
    )
    for above in (False, True) if gain > 0 else ():
        child_bounds = {**bounds, (name, above): threshold}
        yield tuple(
            sorted(Condition(*key, value) for key, value in child_bounds.items())
        )
        child_indices = row_indices[(columns[name][row_indices] > threshold) == above]
        yield from _generate_tree_rules(
            columns, labels, child_indices, depth - 1, child_bounds, rng
        )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the best Gini gain and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values)
    n_left = np.arange(1, len(values))
    residual_sums = np.cumsum(labels[order] - labels.mean())[:-1]
    gains = (np.diff(values[order]) > 0) * residual_sums**2 / (n_left * n_left[::-1])
    best = gains.argmax()
    return float(gains[best]), float(values[order[best : best + 2]].mean())


def _rule_mask(
    rule: Sequence[Condition], columns: Mapping[str, np.ndarray]
) -> np.ndarray:
    return np.all(
        [(columns[name] > threshold) == above for name, above, threshold in rule],
        axis=0,
    )


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, lasso: float
) -> np.ndarray:
    """Fit the intercept and weights with Newton steps, each solved by greedy coordinate descent."""
    _, unique_indices, inverse = np.unique(
        np.packbits(rule_matrix, 1), True, True, axis=0
    )
    row_fractions, positive_fractions = (
        np.bincount(inverse, w) / len(labels) for w in (None, labels)
    )
    design = np.c_[np.ones(len(unique_indices)), rule_matrix[unique_indices]]
    weights = np.zeros(design.shape[1])
    penalties = np.r_[0, np.full(rule_matrix.shape[1], lasso)]
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (row_fractions * probs - positive_fractions)
        # Floor the variance to limit the step size where predictions are close to 0 or 1.
        hessian = (
            design.T * (row_fractions * np.maximum(probs * (1 - probs), 1e-3)) @ design
        )
        hessian_diag = np.diag(hessian)
        for n_updates in range(_MAX_COORDINATE_STEPS):
            unpenalized = weights - gradient / hessian_diag
            deltas = (
                np.sign(unpenalized)
                * np.maximum(np.abs(unpenalized) - penalties / hessian_diag, 0)
                - weights
            )
            best = (hessian_diag * deltas**2).argmax()
            if hessian_diag[best] * deltas[best] ** 2 < _TOLERANCE:
                break
            weights[best] += deltas[best]
            gradient += hessian[best] * deltas[best]
        if not n_updates:
            return weights
    raise RuntimeError(f"The rule weights did not settle in {_MAX_NEWTON_STEPS} steps")


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule)
