"""Gradient-boosted trees with L2 regularization and parallel trees, which MLlib lacks.

The training cells (pre-aggregated rows) are binned and re-aggregated. Each iteration then makes one
pass per depth level for all of its trees, in which tasks aggregate gradient histograms whose size
depends only on the options. Only the lighter of two sibling nodes is aggregated; the other is
derived by histogram subtraction. Cells are never shuffled by node, so unbalanced trees cause no
skew. Split finding is implemented in `splitting`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from comeback.functions import exprs
from comeback.functions.metrics import double_literal
from comeback.models.blocks import ArrowBlocks, as_matrix
from comeback.models.classifier import Classifier
from comeback.models.encoding import FeatureEncoding, TrainingSet
from comeback.models.grove import MAX_BINS, Forest, SplitRule
from comeback.models.splitting import DriverSplitSearch, DistributedSplitSearch

# Each tree uses two bits of a cell's 64-bit hash for resampling.
_MAX_PARALLEL_TREES = 32
# Limits the total histogram size per pass.
_MAX_LEAVES_PER_STEP = 2**16
# Knuth's multiplier for a 64-bit linear congruential generator.
_LCG_MULTIPLIER = 6_364_136_223_846_793_005


@dataclass(frozen=True)
class BoostingOptions:
    """Hyperparameters for gradient boosting.

    Each iteration adds the mean of `num_parallel_tree` trees, scaled by `learn_rate`. Training runs
    for at most `max_iterations`. From the second iteration on, it stops early once the relative
    improvement in training loss falls below `min_rel_progress`.

    `l2_reg` is the L2 penalty on leaf values. `max_leaf_value` clips them, because a Newton step
    overshoots when positive labels are rare; set it to infinity to disable clipping. A split
    requires a Hessian sum of at least `min_tree_child_weight` in each child and, below the root, a
    total loss reduction greater than `min_split_loss`. Each feature is discretized into at most
    `max_bins` bins. Bins of categorical features are at least `min_level_step` log-odds wide.
    """

    l2_reg: float = 1.0
    num_parallel_tree: int = 1
    max_tree_depth: int = 6
    max_iterations: int = 50
    min_rel_progress: float = 0.01
    learn_rate: float = 0.5
    max_leaf_value: float = 2.0
    min_tree_child_weight: float = 1.0
    min_split_loss: float = 4.0
    max_bins: int = 32
    min_level_step: float = 0.25
    seed: int = 42

    def __post_init__(self):
        for name in (
            "l2_reg",
            "min_rel_progress",
            "min_tree_child_weight",
            "min_split_loss",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        step_options = ("learn_rate", "max_leaf_value", "min_level_step")
        for name in ("max_tree_depth", "max_iterations", *step_options):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if not 3 <= self.max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must be from 3 to {MAX_BINS}")
        if not 1 <= self.num_parallel_tree <= _MAX_PARALLEL_TREES:
            raise ValueError(
                f"num_parallel_tree must be from 1 to {_MAX_PARALLEL_TREES}"
            )
        if self.num_parallel_tree * 2**self.max_tree_depth > _MAX_LEAVES_PER_STEP:
            raise ValueError(
                f"num_parallel_tree * 2 ** max_tree_depth must not exceed {_MAX_LEAVES_PER_STEP}"
            )


class Binning(NamedTuple):
    """Binning parameters for numeric and categorical features.

    `edges` holds the bin edges of each numeric feature. Categorical levels are binned by weight of
    evidence, in bins of width `level_step` centered on the `neutral` bin.
    """

    edges: list[list[float]]
    neutral: int
    level_step: float

    @classmethod
    def learn(cls, training: TrainingSet, options: BoostingOptions) -> Self:
        """Fit quantile edges for numeric features and a bin width that covers all levels.

        Quantiles are computed over cells, which gives good resolution in the sparse upper tails.
        """
        encoding = training.encoding
        neutral_bin = (options.max_bins - 1) // 2
        percentages = ", ".join(
            double_literal(i / options.max_bins) for i in range(1, options.max_bins)
        )
        numeric_cols = encoding.inputs.number_columns
        quantile_exprs = [
            f"percentile_approx({column}, array({percentages}), 1000)"
            for column in numeric_cols
        ]
        quantiles = (
            training.cells.selectExpr(*quantile_exprs).first() if quantile_exprs else []
        )
        max_abs_evidence = encoding.levels.selectExpr(
            f"max(abs({encoding.level_evidence()}))"
        ).first()[0]
        level_step = max(options.min_level_step, (max_abs_evidence or 0) / neutral_bin)
        return cls(
            [sorted(set(edges or [])) for edges in quantiles], neutral_bin, level_step
        )

    def apply(self, df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
        """Add `_bins`, the bin index of each feature. Unseen categories map to the neutral bin.

        Most rare levels also map to that bin, so they are left out of the lookup and its broadcast.
        """
        bin_offset_expr = (
            f"round({encoding.level_evidence()} / {double_literal(self.level_step)})"
        )
        bin_exprs = [
            *map(_bin_index, encoding.filled_numbers(), self.edges),
            *(
                f"coalesce({column}, {self.neutral}Y)"
                for column in encoding.inputs.value_columns
            ),
        ]
        pruned_encoding = replace(
            encoding, levels=encoding.levels.filter(f"{bin_offset_expr} != 0")
        )
        encoded_df = pruned_encoding.with_level_values(
            df, f"TINYINT({self.neutral} + {bin_offset_expr})"
        )
        return encoded_df.withColumn("_bins", expr(f"array({', '.join(bin_exprs)})"))


@dataclass(frozen=True)
class BoostedModel(Classifier):
    """An ensemble of forests whose outputs, scaled by `learn_rate`, add to the prior log-odds."""

    model_type: ClassVar[str] = "boosted_tree_classifier"
    encoding: FeatureEncoding
    binning: Binning
    learn_rate: float
    groves: list[Forest]
    log_loss: float

    @property
    def n_trees(self) -> int:
        return sum(forest.n_trees for forest in self.groves)

    @property
    def depth(self) -> int:
        return max(forest.depth for forest in self.groves)

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add `_bins`, the binned feature vector: numeric features first, then categorical."""
        inputs = self.encoding.inputs
        return inputs.discard(self.binning.apply(inputs.read(df), self.encoding))

    def log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        margin = self.encoding.prior_log_odds + self.learn_rate * _tree_values(
            self.groves
        )
        return self.with_bins(df).withColumn(output_col, margin).drop("_bins")

    def save(self, path: str) -> dict[str, Any]:
        forests = [forest.to_plain() for forest in self.groves]
        return vars(self) | {"encoding": self.encoding.save(path), "groves": forests}

    @classmethod
    def load(cls, spark: SparkSession, path: str, saved: Mapping[str, Any]) -> Self:
        encoding = FeatureEncoding.load(spark, path, saved["encoding"])
        forests = [Forest.from_plain(forest) for forest in saved["groves"]]
        binning = Binning(*saved["binning"])
        return cls(
            **{**saved, "encoding": encoding, "binning": binning, "groves": forests}
        )


def fit_boosted(training: TrainingSet, options: BoostingOptions) -> BoostedModel:
    """Fit boosted trees with logistic loss, checkpointing the margins after each iteration."""
    training.require_both_classes()
    encoding = training.encoding
    binning = Binning.learn(training, options)
    cells = ArrowBlocks.of(
        binning.apply(training.cells, encoding)
        .groupBy("_bins")
        .agg(*exprs("sum(n_positive) AS n_positive", "sum(n_negative) AS n_negative"))
        .selectExpr(
            "*",
            f"{double_literal(encoding.prior_log_odds)} AS margin",
            f"xxhash64({options.seed}, _bins) AS noise",
        )
    )
    forests, loss = [], np.inf
    while len(forests) < options.max_iterations:
        with cells:
            forests.append(_grow(cells, encoding.inputs.size, options))
            cells = cells.map(
                partial(_apply_boosting_step, forests[-1], options.learn_rate)
            )
        prev_loss = loss
        loss = float(cells.sum(_total_log_loss)) / encoding.n_rows
        if loss > (1 - options.min_rel_progress) * prev_loss:
            break
    return BoostedModel(encoding, binning, options.learn_rate, forests, loss)


def _bin_index(number: str, edges: Sequence[float]) -> str:
    when_clauses = " ".join(
        f"WHEN {number} <= {double_literal(e)} THEN {i}Y" for i, e in enumerate(edges)
    )
    return f"CASE {when_clauses} ELSE {len(edges)}Y END" if edges else "0Y"


def _tree_values(groves: Sequence[Forest]) -> Column:
    @arrow_udf("double")
    def tree_values(bin_lists: pa.Array) -> pa.Array:
        bins = as_matrix(bin_lists)
        return pa.array(sum(forest.mean_value(bins) for forest in groves))

    return tree_values("_bins")


def _grow(cells: ArrowBlocks, n_features: int, options: BoostingOptions) -> Forest:
    rule = SplitRule(
        options.l2_reg,
        options.min_tree_child_weight,
        options.min_split_loss,
        options.max_leaf_value,
    )
    max_histogram_nodes = options.num_parallel_tree * 2 ** max(
        options.max_tree_depth - 2, 0
    )
    fits_on_driver = cells.can_fetch(
        2 * n_features * max_histogram_nodes * options.max_bins
    )
    search_cls = DriverSplitSearch if fits_on_driver else DistributedSplitSearch
    search = search_cls(cells, rule, n_features, options.max_bins)

    forest = Forest.of_roots(options.num_parallel_tree)
    splits = None
    while forest.n_open and forest.depth < options.max_tree_depth:
        histogram_nodes = (
            np.arange(forest.n_open) if splits is None else splits.lighter_child
        )
        histogram_func = partial(
            _compute_histograms, forest, histogram_nodes, options.max_bins
        )
        values, splits = search.decide(histogram_func, len(histogram_nodes), splits)
        forest = forest.deepened(values, splits)
    return forest


def _apply_boosting_step(grove: Forest, learn_rate: float, cells: pa.Table) -> pa.Table:
    """Add the forest's scaled output to `margin` and advance `noise` for the next iteration."""
    margin = cells["margin"].to_numpy() + learn_rate * grove.mean_value(
        as_matrix(cells["_bins"])
    )
    rng_state = cells["noise"].to_numpy() * _LCG_MULTIPLIER
    noise = rng_state ^ (rng_state.view(np.uint64) >> 32).view(np.int64)
    base_table = cells.drop_columns(["margin", "noise"])
    return base_table.append_column("margin", [margin]).append_column("noise", [noise])


def _total_log_loss(cells: pa.Table) -> np.ndarray:
    margin = cells["margin"].to_numpy()
    positive_loss = cells["n_positive"].to_numpy() @ np.logaddexp(0, -margin)
    return positive_loss + cells["n_negative"].to_numpy() @ np.logaddexp(0, margin)


def _compute_histograms(
    grove: Forest, wanted: np.ndarray, n_bins: int, cells: pa.Table
) -> np.ndarray:
    counts = np.stack([cells["n_positive"].to_numpy(), cells["n_negative"].to_numpy()])
    positives, negatives = _bootstrap_counts(
        counts, cells["noise"].to_numpy(), grove.n_trees
    )
    probability = 1 / (1 + np.exp(-cells["margin"].to_numpy()))
    expected_positives = (positives + negatives) * probability
    gradient = expected_positives - positives
    hessian = expected_positives * (1 - probability)
    return grove.histograms(
        wanted, as_matrix(cells["_bins"]), n_bins, gradient, hessian
    )


def _bootstrap_counts(
    counts: np.ndarray, noise: np.ndarray, n_trees: int
) -> np.ndarray:
    """Resample the class counts for each parallel tree to decorrelate the trees.

    A count n becomes n + sqrt(n) or n - sqrt(n), matching the mean and variance of a bootstrap; a
    single row is either doubled or dropped. The sign is derived from the cell's hash, so a retried
    task draws the same sample.
    """
    counts = counts[:, np.newaxis, :]
    if n_trees == 1:
        return counts
    bits = (noise >> np.arange(2 * n_trees).reshape(2, n_trees, 1)) & 1
    return counts + np.sqrt(counts) * (2 * bits - 1)
