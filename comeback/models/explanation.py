"""Exact Shapley values of tree ensembles against a single baseline visit (Lundberg et al., 2020).

Enumerating all feature subsets would take 512 traversals per tree, but one is enough. Where a visit
and the baseline diverge, it follows both branches and records which of the two supplied the feature.
A leaf is then reached by exactly the subsets that contain all features taken from the visit and
none taken from the baseline.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode, struct

from comeback.models import imported
from comeback.models.blocks import as_matrix
from comeback.models.boosting import BoostedModel
from comeback.models.classifier import Classifier
from comeback.models.grove import Forest
from comeback.operators.features import FEATURES

# Upper bound on the floating-point error of effects that cancel in exact arithmetic.
_EPSILON = 1e-13
_RESULT_COLUMNS = ("base", "log_odds", *(f"effect_{name}" for name in FEATURES))


class _Split(NamedTuple):
    feature: str
    goes_left: Callable[[np.ndarray], np.ndarray]
    children: tuple[int, int]


# A tree is a root index and a function mapping a node index to its split or leaf value.
_Tree = tuple[int, Callable[[int], _Split | float]]


def compute_baseline_visit(df: DataFrame) -> DataFrame:
    """Return one row with each feature's mode (lowest value on ties, null if it has no values)."""

    def build_single_feature_struct(feature: str) -> str:
        fields = (f"IF({name == feature}, {name}, NULL) AS {name}" for name in FEATURES)
        return f"struct({', '.join(fields)})"

    values_df = df.selectExpr(
        f"inline(array({', '.join(map(build_single_feature_struct, FEATURES))}))"
    )
    mode_exprs = (
        f"min_by({name}, struct(-count, {name})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in FEATURES
    )
    return values_df.groupBy(*FEATURES).count().selectExpr(*mode_exprs)


def explain_imported(
    df: DataFrame, trees_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Return each row per imported `model`, with `base`, `log_odds` and an `effect_` per feature."""
    feature_struct = struct(*FEATURES)
    baseline = baseline_df.select(feature_struct).toArrow().column(0).to_pylist()

    def explain(
        models: Sequence[imported.TreeEnsemble], visits: pa.Array
    ) -> np.ndarray:
        batch = imported.FeatureBatch(
            pa.concat_arrays([visits, pa.array(baseline, visits.type)])
        )
        forests = (
            [(0, partial(_get_imported_node, batch, tree)) for tree in m.trees]
            for m in models
        )
        return np.array(
            [_compute_shapley_values(forest, len(visits)) for forest in forests]
        )

    groups = imported.iter_model_groups(trees_df, imported.TreeEnsemble)
    group_dfs = (
        _apply_explainer(
            df, list(g), feature_struct, partial(explain, list(g.values()))
        )
        for g in groups
    )
    return reduce(DataFrame.union, group_dfs)


def explain_boosted(
    df: DataFrame, name: str, model: Classifier, baseline_df: DataFrame
) -> DataFrame:
    """Like `explain_imported`, for a boosted model whose inputs are single features."""
    inputs = [*model.encoding.inputs.numbers, *model.encoding.inputs.texts]
    if not isinstance(model, BoostedModel) or not FEATURES.keys() >= set(inputs):
        raise ValueError(
            f"{name} is not a boosted-tree model of single first-visit features"
        )
    baseline_bins = model.with_bins(baseline_df).first()["_bins"]
    forests = model.groves
    learn_rate = model.learn_rate
    prior = model.encoding.prior_log_odds

    def explain(bin_lists: pa.Array) -> np.ndarray:
        bins = np.c_[as_matrix(bin_lists), baseline_bins]
        trees = [(0, lambda _: prior)]
        for forest in forests:
            get_node = partial(
                _get_forest_node, inputs, bins, forest, learn_rate / forest.n_trees
            )
            trees += [(root, get_node) for root in range(forest.n_trees)]
        return _compute_shapley_values(trees, len(bin_lists))[np.newaxis]

    return _apply_explainer(model.with_bins(df), [name], col("_bins"), explain).drop(
        "_bins"
    )


def _apply_explainer(
    df: DataFrame,
    model_names: list[str],
    features: Column,
    explain: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Run `explain` in an Arrow UDF. It must return an array indexed by (model, result, visit)."""
    width = len(model_names) * len(_RESULT_COLUMNS)

    @arrow_udf("array<double>")
    def explain_batch(visits: pa.Array) -> pa.Array:
        offsets = np.arange(len(visits) + 1, dtype=np.int32) * width
        results_by_visit = explain(visits).reshape(width, len(visits)).T
        return pa.ListArray.from_arrays(offsets, results_by_visit.ravel())

    exploded_models = posexplode(lit(model_names).cast("array<string>")).alias(
        "_place", "model"
    )
    result_exprs = (
        f"_results[{len(_RESULT_COLUMNS)} * _place + {i}] AS {r}"
        for i, r in enumerate(_RESULT_COLUMNS)
    )
    per_model_df = df.withColumn("_results", explain_batch(features)).select(
        "*", exploded_models
    )
    return per_model_df.selectExpr(
        "model", "* EXCEPT (model, _place, _results)", *result_exprs
    )


def _get_imported_node(
    batch: imported.FeatureBatch, nodes: Sequence, place: int
) -> _Split | float:
    node = nodes[place]
    if node["leaf"] is not None:
        return node["leaf"]
    goes_left = partial(imported.TreeEnsemble.goes_left, node, batch)
    return _Split(node["feature"], goes_left, (node["left_node"], node["right_node"]))


def _get_forest_node(
    inputs: Sequence[str], bins: np.ndarray, grove: Forest, scale: float, node: int
) -> _Split | float:
    left = grove.left[node]
    feature = grove.feature[node]
    if left == node:
        return scale * grove.value[node]
    feature_bins = bins[feature]
    return _Split(
        inputs[feature],
        lambda rows: feature_bins[rows] <= grove.cut[node],
        (left, left + 1),
    )


def _compute_shapley_values(trees: Iterable[_Tree], n_visits: int) -> np.ndarray:
    """Compute each visit's base value, log-odds and effects. The baseline is at index `n_visits`."""
    # Shapley weights: the fraction of orderings with a feature after `a` others and before `b` others.
    sizes = range(len(FEATURES) + 1)
    weights = np.array(
        [[1 / ((a + b + 1) * comb(a + b, a)) for b in sizes] for a in sizes]
    )
    results = np.zeros((len(_RESULT_COLUMNS), n_visits))
    for tree in trees:
        rows, visit_mask, baseline_mask, values = map(
            np.concatenate, zip(*_iter_leaf_paths(tree, n_visits), strict=True)
        )
        n_from_visit, n_from_baseline = (
            np.bitwise_count(mask).astype(int) for mask in (visit_mask, baseline_mask)
        )
        gains, losses = (
            values * weights[n_from_visit - 1, n_from_baseline],
            values * weights[n_from_visit, n_from_baseline - 1],
        )
        effects = (
            gains * (visit_mask >> i & 1) - losses * (baseline_mask >> i & 1)
            for i in range(len(FEATURES))
        )
        contributions = (
            values * (visit_mask == 0),
            values * (baseline_mask == 0),
            *effects,
        )
        results += [
            np.bincount(rows, contribution, n_visits) for contribution in contributions
        ]
    results[2:][np.abs(results[2:]) < _EPSILON] = 0
    return results


def _iter_leaf_paths(tree: _Tree, n_visits: int) -> Iterable[tuple[np.ndarray, ...]]:
    """Yield each leaf's row indexes, visit and baseline feature bitmasks, and leaf values."""
    (root, get_node), baseline_row = tree, np.array([n_visits])
    stack = [(root, np.r_[[np.arange(n_visits)], np.zeros((2, n_visits), int)])]
    while stack:
        node_index, paths = stack.pop()
        rows, visit_mask, baseline_mask = paths
        if not isinstance(node := get_node(node_index), _Split):
            yield rows, visit_mask, baseline_mask, np.full(len(rows), node)
        elif len(rows):
            bit = 1 << list(FEATURES).index(node.feature)
            baseline_goes_left = node.goes_left(baseline_row)[0]
            diverges = (node.goes_left(rows) != baseline_goes_left) & (
                baseline_mask & bit == 0
            )
            diverging_paths = paths.compress(diverges, axis=1)
            diverging_paths[1] |= bit
            baseline_mask[diverges] |= bit
            baseline_paths = paths.compress(~diverges | (visit_mask & bit == 0), axis=1)
            child_paths = (
                (baseline_paths, diverging_paths)
                if baseline_goes_left
                else (diverging_paths, baseline_paths)
            )
            stack += zip(node.children, child_paths, strict=True)
