"""Scoring of first visits with externally trained neural networks and tree ensembles.

Each model is fully validated before any visit is read. Its parameters are then broadcast, and each
task applies it to Arrow batches of features.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from math import isfinite
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
)

from comeback.functions.metrics import predicted_class
from comeback.functions.visits import VISIT_KEY
from comeback.operators.features import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from comeback.operators.joins import MAX_BROADCAST_BYTES, ROW_BYTES_EXPR

# Every task needs the entire model, so models larger than this are rejected.
MAX_MODEL_BYTES = 2**30

Record = Mapping[str, Any]


class InvalidModelError(ValueError):
    """Raised when an imported model fails validation."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise InvalidModelError(message)


def _is_finite_number(value: float | None) -> bool:
    return value is not None and isfinite(value)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


_ACTIVATIONS = {
    "relu": lambda values: np.maximum(values, 0),
    "tanh": np.tanh,
    "sigmoid": _sigmoid,
}


class FeatureBatch:
    """A batch of visit features. Numeric nulls are NaN, and categoricals are dictionary-encoded."""

    def __init__(self, features: pa.StructArray):
        self.size = len(features)
        self.values, self._codes = {}, {}
        for name in NUMERIC_FEATURES:
            self.values[name] = (
                features.field(name).to_numpy(zero_copy_only=False).astype(float)
            )
        for name in TEXT_FEATURES:
            encoded = pc.dictionary_encode(features.field(name), null_encoding="encode")
            self.values[name] = encoded.indices.to_numpy().astype(np.intp)
            self._codes[name] = {
                level: i for i, level in enumerate(encoded.dictionary.to_pylist())
            }

    def is_among(self, feature: str, texts: Sequence[str | None]) -> np.ndarray:
        """Return a mask over the feature's dictionary codes that is true for values in `texts`."""
        codes = self._codes[feature]
        mask = np.zeros(len(codes), bool)
        mask[[codes[level] for level in texts if level in codes]] = True
        return mask


class DenseNetwork:
    """A dense network that ends in one sigmoid unit."""

    def __init__(self, records: Sequence[Record]):
        _require(len(records) == 1, "it is listed more than once")
        self.inputs = records[0]["inputs"]
        _require(self.inputs and records[0]["layers"], "it has no inputs or no layers")
        for input_spec in self.inputs:
            self._check_input(input_spec)
        self.layers, width = [], len(self.inputs)
        for layer in records[0]["layers"]:
            self.layers.append(self._checked_layer(layer, width))
            width = len(layer["bias"])
        _require(
            width == 1 and self.layers[-1][0] == "sigmoid",
            "it must end in one sigmoid unit",
        )

    @staticmethod
    def _check_input(input_spec: Record) -> None:
        feature = input_spec["feature"]
        _require(feature in FEATURES, f"unknown feature {feature!r}")
        if feature in TEXT_FEATURES:
            _require(
                input_spec["level"] is not None, f"an input of {feature} has no level"
            )
        else:
            has_valid_scaling = (
                _is_finite_number(input_spec["center"])
                and (input_spec["spread"] or 0) > 0
            )
            _require(
                has_valid_scaling, f"{feature} needs a center and a positive spread"
            )

    @staticmethod
    def _checked_layer(layer: Record, width: int) -> tuple[str, np.ndarray, np.ndarray]:
        activation, bias, weights = (
            layer["activation"],
            layer["bias"],
            layer["weights"] or [],
        )
        _require(activation in _ACTIVATIONS, f"unknown activation {activation!r}")
        shapes_match = bias and [len(unit or []) for unit in weights] == [width] * len(
            bias
        )
        _require(
            shapes_match,
            f"the sizes of a layer do not match its bias or its {width} inputs",
        )
        weights, bias = np.array(weights, float), np.array(bias, float)
        _require(
            np.isfinite(weights).all() and np.isfinite(bias).all(),
            "a weight is missing",
        )
        return activation, weights, bias[:, np.newaxis]

    def probabilities(self, batch: FeatureBatch) -> np.ndarray:
        """Run a forward pass and return the predicted probability for each visit."""
        values = np.empty((len(self.inputs), batch.size))
        for index, input_spec in enumerate(self.inputs):
            raw = batch.values[input_spec["feature"]]
            if input_spec["feature"] in TEXT_FEATURES:
                values[index] = batch.is_among(
                    input_spec["feature"], [input_spec["level"]]
                )[raw]
            else:
                values[index] = np.where(
                    np.isnan(raw),
                    0,
                    (raw - input_spec["center"]) / input_spec["spread"],
                )
        for activation, weights, bias in self.layers:
            values = _ACTIVATIONS[activation](weights @ values + bias)
        return values[0]


class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds."""

    def __init__(self, records: Sequence[Record]):
        self.trees = []
        for record in sorted(records, key=lambda record: record["tree_id"]):
            self._check_tree(record["nodes"], f"tree {record['tree_id']}")
            self.trees.append(record["nodes"])

    @staticmethod
    def _check_tree(nodes: Sequence[Record], tree_name: str) -> None:
        stack, seen = [0], set()
        while stack:
            node_index = stack.pop()
            exists = (
                node_index is not None
                and 0 <= node_index < len(nodes or [])
                and nodes[node_index]
            )
            _require(exists, f"{tree_name} has a missing child or root")
            _require(
                node_index not in seen, f"{tree_name} reaches node {node_index} twice"
            )
            seen.add(node_index)
            node = nodes[node_index]
            if node["leaf"] is None:
                feature = node["feature"]
                _require(
                    feature in FEATURES, f"{tree_name} has unknown feature {feature!r}"
                )
                split_condition = node[
                    "levels" if feature in TEXT_FEATURES else "threshold"
                ]
                _require(
                    None not in (split_condition, node["null_left"]),
                    f"{tree_name} has an incomplete split",
                )
                stack += [node["left_node"], node["right_node"]]

    def probabilities(self, batch: FeatureBatch) -> np.ndarray:
        """Predict probabilities by traversing each tree once, partitioning the batch at each split."""
        log_odds = np.zeros(batch.size)
        for nodes in self.trees:
            stack = [(nodes[0], np.arange(batch.size))]
            while stack:
                node, rows = stack.pop()
                if node["leaf"] is not None:
                    log_odds[rows] += node["leaf"]
                elif len(rows):
                    left_mask = self.goes_left(node, batch, rows)
                    stack.append((nodes[node["left_node"]], rows.compress(left_mask)))
                    stack.append((nodes[node["right_node"]], rows.compress(~left_mask)))
        return _sigmoid(log_odds)

    @staticmethod
    def goes_left(node: Record, batch: FeatureBatch, rows: np.ndarray) -> np.ndarray:
        values = batch.values[node["feature"]][rows]
        if node["feature"] in TEXT_FEATURES:
            levels = [level for level in node["levels"] if level is not None]
            return batch.is_among(node["feature"], levels + [None] * node["null_left"])[
                values
            ]
        # Comparisons with NaN are false, so negating `>=` routes nulls to the left child.
        return (
            ~(values >= node["threshold"])
            if node["null_left"]
            else values < node["threshold"]
        )


def score_visits(
    visits_df: DataFrame,
    parameters_df: DataFrame,
    model_class: type[DenseNetwork | TreeEnsemble],
) -> DataFrame:
    """Return the maximum probability and its predicted class for each model and visit."""
    groups = iter_model_groups(parameters_df, model_class)
    scored_df = reduce(
        DataFrame.union, (_score_model_group(visits_df, models) for models in groups)
    )
    return scored_df.selectExpr("*", f"{predicted_class('prob')} AS predicted")


def iter_model_groups(
    parameters_df: DataFrame,
    build_model: Callable[[Sequence[Record]], DenseNetwork | TreeEnsemble],
) -> Iterator[dict[str, DenseNetwork | TreeEnsemble]]:
    """Yield validated models in groups small enough to broadcast (usually a single group)."""
    groups, group_bytes = [[]], 0
    for name, model_bytes in (
        parameters_df.groupBy("model").agg(expr(f"sum({ROW_BYTES_EXPR})")).collect()
    ):
        _require(
            model_bytes <= MAX_MODEL_BYTES,
            f"Model {name!r} is refused: it has {model_bytes} bytes",
        )
        if group_bytes and group_bytes + model_bytes > MAX_BROADCAST_BYTES:
            groups.append([])
            group_bytes = 0
        groups[-1].append(name)
        group_bytes += model_bytes
    for model_names in groups:
        records, models = defaultdict(list), {}
        for record in (
            parameters_df.filter(col("model").isin(model_names)).toArrow().to_pylist()
        ):
            records[record["model"]].append(record)
        for name in model_names:
            try:
                models[name] = build_model(records[name])
            except InvalidModelError as error:
                raise InvalidModelError(f"Model {name!r} is refused: {error}") from None
        yield models


def _score_model_group(
    visits_df: DataFrame, models: Mapping[str, DenseNetwork | TreeEnsemble]
) -> DataFrame:
    """Score visits with a group of models, which Spark broadcasts as part of the UDF closure."""

    @arrow_udf("array<double>")
    def predict_batch(features: pa.Array) -> pa.Array:
        batch = FeatureBatch(features)
        probs_by_model = np.array(
            [model.probabilities(batch) for model in models.values()], float
        )
        offsets = np.arange(batch.size + 1, dtype=np.int32) * len(probs_by_model)
        return pa.ListArray.from_arrays(offsets, probs_by_model.T.ravel())

    model_names = lit(list(models)).cast("array<string>")
    probs_by_name = map_from_arrays(model_names, predict_batch(struct(*FEATURES)))
    return (
        visits_df.select(*VISIT_KEY, explode(probs_by_name).alias("model", "prob"))
        .groupBy("model", *VISIT_KEY)
        .agg(expr("max(prob) AS prob"))
    )
