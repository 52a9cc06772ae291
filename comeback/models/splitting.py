"""Level-wise split finding for a group of trees, from histograms of the training cells.

Every task has a histogram for every node, so their total size grows with both the data and the
trees. Unless that total is small, histograms are aggregated on the executors and only each node's
split decision is collected.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comeback.models.blocks import Batches, ArrowBlocks
from comeback.models.grove import SplitRule, Splits
from comeback.sources.workspace import checkpoint

# Target number of partial histogram values per split-finding task.
VALUES_PER_TASK = 2_000_000

_NO_SPLIT = -1
_LEVEL_SCHEMA = """node BIGINT, sums BINARY, value DOUBLE, feature BIGINT, cut BIGINT,
            left_value DOUBLE, right_value DOUBLE, lighter_side BIGINT"""

# Computes a block's `Grove.histograms` for the roots or the lighter children of the last splits.
HistogramFn = Callable[[pa.Table], np.ndarray]
# The leaf value of each open node, and the splits for the nodes that are split.
SplitDecision = tuple[np.ndarray, Splits]


@dataclass
class DriverSplitSearch:
    """Collects histograms to the driver, saving a shuffle per level when there are few."""

    cells: ArrowBlocks
    rule: SplitRule
    n_features: int
    n_bins: int
    histograms: np.ndarray | None = None

    def decide(
        self, histogram_fn: HistogramFn, n_nodes: int, above: Splits | None
    ) -> SplitDecision:
        """Choose splits for the children of the previous splits `above`, or the roots if None."""
        sums = self.cells.sum(histogram_fn, (2, self.n_features, n_nodes, self.n_bins))
        self.histograms = (
            sums if above is None else above.child_histograms(self.histograms, sums)
        )
        return _choose_splits(self.rule, self.histograms, above)


@dataclass
class DistributedSplitSearch:
    """Shuffles histograms by node and checkpoints their sums for subtraction at the next level."""

    cells: ArrowBlocks
    rule: SplitRule
    n_features: int
    n_bins: int
    level: DataFrame | None = None

    def decide(
        self, histogram_fn: HistogramFn, n_nodes: int, above: Splits | None
    ) -> SplitDecision:
        """Choose splits for the children of the previous splits `above`, or the roots if None."""
        shape = (2, self.n_features, self.n_bins)
        keys = np.arange(n_nodes) if above is None else above.node
        partials_df = self.cells.task_sums(
            lambda block: np.moveaxis(histogram_fn(block), 2, 0), keys
        )
        partials_df = partials_df.selectExpr("key", "sums", "false AS is_parent")
        if above is not None:
            parents_df = self.level.filter(f"feature != {_NO_SPLIT}")
            partials_df = partials_df.union(
                parents_df.selectExpr("node", "sums", "true")
            )
        n_tasks = ceil(self.cells.n_tasks * n_nodes * prod(shape) / VALUES_PER_TASK)
        partitioned_df = partials_df.repartition(min(n_tasks, n_nodes), "key")
        splits_df = partitioned_df.mapInArrow(
            partial(_choose_partition_splits, self.rule, shape, above), _LEVEL_SCHEMA
        )
        self.level = checkpoint(splits_df)
        return _decision_from_table(self.level.drop("sums").toArrow())


def _choose_splits(
    rule: SplitRule, histograms: np.ndarray, above: Splits | None
) -> SplitDecision:
    values = rule.leaf_values(histograms[:, 0].sum(axis=2))
    return values, rule.best_splits(histograms, at_root=above is None)


def _choose_partition_splits(
    rule: SplitRule, shape: tuple[int, ...], above: Splits | None, batches: Batches
) -> Batches:
    """Yield a split decision row for each root in the partition, or each child of its parents."""
    node_sums = defaultdict(float)
    parent_sums = defaultdict(float)
    for batch in batches:
        for key, sums, is_parent in zip(*batch.to_pydict().values(), strict=True):
            (parent_sums if is_parent else node_sums)[key] += np.frombuffer(
                sums
            ).reshape(shape)
    if not (keys := sorted(node_sums)):
        return
    nodes, histograms = np.array(keys), np.stack(
        [node_sums[key] for key in keys], axis=2
    )
    if above is not None:
        split_indices = np.searchsorted(above.node, keys)
        parent_histograms = np.stack([parent_sums[key] for key in keys], axis=2)
        histograms = above.only(split_indices).child_histograms(
            parent_histograms, histograms
        )
        nodes = np.c_[2 * split_indices, 2 * split_indices + 1].ravel()
    values, splits = _choose_splits(rule, histograms, above)

    def scatter_to_nodes(split_values: np.ndarray) -> np.ndarray:
        node_values = np.full(len(nodes), _NO_SPLIT, split_values.dtype)
        node_values[splits.node] = split_values
        return node_values

    yield pa.record_batch(
        {
            "node": nodes,
            "sums": [sums.tobytes() for sums in np.moveaxis(histograms, 2, 0)],
            "value": values,
            "feature": scatter_to_nodes(splits.feature),
            "cut": scatter_to_nodes(splits.cut),
            "left_value": scatter_to_nodes(splits.child_values[:, 0]),
            "right_value": scatter_to_nodes(splits.child_values[:, 1]),
            "lighter_side": scatter_to_nodes(splits.lighter_child % 2),
        }
    )


def _decision_from_table(level: pa.Table) -> SplitDecision:
    level = level.sort_by("node")
    split_nodes = level.filter(level["feature"].to_numpy() != _NO_SPLIT).drop_columns(
        "value"
    )
    node, feature, cut, left, right, lighter_side = (
        column.to_numpy() for column in split_nodes.columns
    )
    lighter_child = 2 * np.arange(len(node)) + lighter_side
    return level["value"].to_numpy(), Splits(
        node, feature, cut, np.c_[left, right], lighter_child
    )
