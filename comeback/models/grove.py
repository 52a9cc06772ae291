"""The parallel trees of one boosting step, grown level by level from gradient histograms.

Split gains and leaf values follow Chen and Guestrin (KDD 2016). Features are encoded as small bin
indexes, and a split sends bins less than or equal to its cut point to the left child.
"""

from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np

# Bin indexes are stored as signed bytes.
MAX_BINS = 128

_EPSILON = 1e-9


class Splits(NamedTuple):
    """The split feature, cut point and child values for a subset of the open nodes.

    `lighter_child` is the index, among all children, of the sibling with the smaller Hessian sum.
    """

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child_values: np.ndarray
    lighter_child: np.ndarray

    def only(self, indexes: np.ndarray) -> Self:
        """Select the splits at `indexes`, reindexed as if their nodes were the only open ones."""
        node = np.arange(len(indexes))
        selected = type(self)(*(field[indexes] for field in self))
        return selected._replace(
            node=node, lighter_child=2 * node + selected.lighter_child % 2
        )

    def child_histograms(
        self, parent_hists: np.ndarray, lighter_hists: np.ndarray
    ) -> np.ndarray:
        """Return all child histograms, deriving each heavier child's by histogram subtraction."""
        child_hists = np.repeat(lighter_hists, 2, axis=2)
        child_hists[:, :, self.lighter_child ^ 1] = (
            parent_hists[:, :, self.node] - lighter_hists
        )
        return child_hists


@dataclass(frozen=True)
class SplitRule:
    """Regularization and clipping of leaf values, and the minimum requirements for a split."""

    l2_reg: float
    min_child_weight: float
    min_gain: float
    max_leaf_value: float

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Compute each node's optimal value from its gradient and Hessian along the first axis."""
        gradient, hessian = sums
        newton_step = -gradient / np.maximum(hessian + self.l2_reg, _EPSILON)
        return np.clip(newton_step, -self.max_leaf_value, self.max_leaf_value)

    def loss_removed(self, sums: np.ndarray) -> np.ndarray:
        """Compute the reduction in regularized loss when each node takes its optimal value."""
        (gradient, hessian), value = sums, self.leaf_values(sums)
        return -value * (gradient + (hessian + self.l2_reg) * value / 2)

    def best_splits(self, histograms: np.ndarray, at_root: bool) -> Splits:
        """Find each node's best split from `Forest.histograms`, omitting nodes with no valid one."""
        cumulative = histograms.cumsum(axis=3)
        totals = cumulative[:, 0, :, -1]
        min_hessian = np.minimum(
            cumulative[1], cumulative[1, :, :, -1:] - cumulative[1]
        )
        is_valid = (
            (histograms[1] > 0)
            & (min_hessian > 0)
            & (min_hessian >= self.min_child_weight)
        )
        feature, node, cut = np.nonzero(is_valid)
        left_sums = cumulative[:, feature, node, cut]
        child_sums = np.stack([left_sums, totals[:, node] - left_sums], axis=2)
        gain = (
            self.loss_removed(child_sums).sum(axis=1) - self.loss_removed(totals)[node]
        )

        # Compare gains as float32 so that rounding error from summation order does not break ties.
        gain_order = np.lexsort((-gain.astype(np.float32), node))
        best = gain_order[np.unique(node[gain_order], return_index=True)[1]]
        best = best[gain[best] > _EPSILON + (0 if at_root else self.min_gain)]
        best_sums = child_sums[:, best]
        lighter_child = 2 * np.arange(len(best)) + best_sums[1].argmin(axis=1)
        return Splits(
            node[best],
            feature[best],
            cut[best],
            self.leaf_values(best_sums),
            lighter_child,
        )


@dataclass(frozen=True)
class Forest:
    """Trees stored in shared node arrays in level order, with roots first and siblings adjacent.

    A leaf points to itself. The open nodes, from `first_open` onwards, form the deepest level.
    """

    n_trees: int
    depth: int
    first_open: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of_roots(cls, n_trees: int) -> Self:
        """Create a forest of single-leaf trees."""
        return cls(n_trees, 0, 0, **_make_leaves(0, np.zeros(n_trees)))

    @property
    def n_open(self) -> int:
        return len(self.left) - self.first_open

    def descend(self, bins: np.ndarray, tree: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in `tree`. `bins` has shape (n_features, n_rows)."""
        flat_bins = bins.ravel()
        offsets = self.feature * bins.shape[1]
        node = np.full_like(rows, tree)
        for _ in range(self.depth):
            node = self.left[node] + (flat_bins[offsets[node] + rows] > self.cut[node])
        return node

    def mean_value(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, averaged over the trees."""
        rows = np.arange(bins.shape[1])
        values = (
            self.value[self.descend(bins, tree, rows)] for tree in range(self.n_trees)
        )
        return sum(values) / self.n_trees

    def histograms(
        self,
        target_nodes: np.ndarray,
        bins: np.ndarray,
        n_bins: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> np.ndarray:
        """Sum the per-tree, per-row gradients and Hessians by feature, target node and bin.

        `target_nodes` indexes into the open nodes. Rows routed to other nodes are dropped.
        """
        sums = np.zeros((2, len(bins), len(target_nodes) * n_bins))
        leads_to_target = self._at_or_above(self.first_open + target_nodes)
        node_offsets = np.zeros_like(self.left)
        node_offsets[self.first_open + target_nodes] = (
            np.arange(len(target_nodes)) * n_bins
        )
        flat_bins = bins.ravel()
        feature_offsets = self.feature * bins.shape[1]
        for tree in np.flatnonzero(leads_to_target[: self.n_trees]):
            rows = np.flatnonzero(hessian[tree] > 0)
            node = np.full_like(rows, tree)
            for _ in range(self.depth):
                node = self.left[node] + (
                    flat_bins[feature_offsets[node] + rows] > self.cut[node]
                )
                if not (is_active := leads_to_target[node]).all():
                    rows = rows.compress(is_active)
                    node = node.compress(is_active)
            node_offset = node_offsets[node]
            values = gradient[tree][rows], hessian[tree][rows]
            for feature, feature_bins in enumerate(bins):
                hist_indexes = node_offset + feature_bins[rows]
                for total, value in zip(sums[:, feature], values, strict=True):
                    np.add.at(total, hist_indexes, value)
        return sums.reshape(2, len(bins), len(target_nodes), n_bins)

    def _at_or_above(self, targets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the target nodes and their ancestors."""
        nodes = np.arange(len(self.left))
        mask = np.isin(nodes, targets)
        parents = np.flatnonzero(self.left != nodes)
        for _ in range(self.depth):
            mask[parents] = mask[self.left[parents]] | mask[self.left[parents] + 1]
        return mask

    def deepened(self, open_values: np.ndarray, splits: Splits) -> Self:
        """Return a new forest with `splits` applied. The new children become the open nodes."""
        n_nodes = len(self.left)
        arrays = {
            name: np.concatenate([getattr(self, name), leaf_array])
            for name, leaf_array in _make_leaves(
                n_nodes, splits.child_values.ravel()
            ).items()
        }
        parents = self.first_open + splits.node
        arrays["value"][self.first_open : n_nodes] = open_values
        arrays["feature"][parents] = splits.feature
        arrays["cut"][parents] = splits.cut
        arrays["left"][parents] = n_nodes + 2 * np.arange(len(parents))
        return type(self)(
            self.n_trees, self.depth + (len(parents) > 0), n_nodes, **arrays
        )

    def to_plain(self) -> dict[str, Any]:
        """Serialize the forest to a dict of numbers and lists."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_plain(cls, data: dict[str, Any]) -> Self:
        """Deserialize a forest from the output of `to_plain`."""
        return cls(
            **{k: np.array(v) if isinstance(v, list) else v for k, v in data.items()}
        )


def _make_leaves(start: int, values: np.ndarray) -> dict[str, np.ndarray]:
    node_indexes = np.arange(start, start + len(values))
    return {
        "feature": np.zeros_like(node_indexes),
        "cut": np.full_like(node_indexes, MAX_BINS),
        "left": node_indexes,
        "value": values,
    }
