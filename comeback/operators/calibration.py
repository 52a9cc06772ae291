"""Probability calibration: reliability curves and isotonic regression for model scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr

from comeback.functions import exprs
from comeback.functions.metrics import double_literal
from comeback.operators.joins import lookup_join
from comeback.operators.ordering import with_range_slice, with_running_totals
from comeback.sources.workspace import checkpoint

_COUNT_EXPRS = ("count(*) AS n_rows", "count_if(label = 1) AS n_positive")
_SLICES_PER_MERGE = 64


def compute_reliability_curve(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute predicted and observed purchase rates per model and equal-width score bin."""
    edge_indicators = (
        f"IF(score >= {double_literal(edge / n_bins)}, 1, 0)"
        for edge in range(1, n_bins)
    )
    return predictions.groupBy(
        "model", expr(f"{' + '.join(['0L', *edge_indicators])} AS band")
    ).agg(
        *exprs(
            *_COUNT_EXPRS,
            "avg(score) AS mean_score",
            "avg(label) AS observed_rate",
            "avg(pow(score - label, 2)) AS squared_error",
        )
    )


def fit_isotonic(predictions: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model and return `calibrated` for each distinct score.

    Adjacent scores whose purchase rates violate monotonicity are pooled into blocks. Pooling is
    order-independent, so each range partition (slice) is pooled separately, and the few
    remaining blocks are merged in a tree reduction.
    """
    counts = predictions.groupBy("model", "score").agg(*exprs(*_COUNT_EXPRS))
    sliced_counts = checkpoint(with_range_slice(counts, ["model", "score"]))
    block_starts = _compute_isotonic_blocks(sliced_counts).selectExpr(
        "model",
        "explode(sequence(first_slice, last_slice)) AS slice",
        "score",
        "n_positive / n_rows AS rate",
    )
    # Block start rows have null counts, so they sort first and their rate is forward-filled.
    window_spec = "PARTITION BY model, slice ORDER BY score, n_rows NULLS FIRST"
    return (
        sliced_counts.unionByName(block_starts, allowMissingColumns=True)
        .selectExpr(
            *counts.columns, f"last(rate, true) OVER ({window_spec}) AS calibrated"
        )
        .filter("n_rows IS NOT NULL")
    )


def with_calibrated_score(scores: DataFrame, calibration_map: DataFrame) -> DataFrame:
    """Add `calibrated` to new scores using a `fit_isotonic` result; null for unfitted models.

    Each score maps to the nearest fitted score at or below it, falling back to the lowest one.
    To avoid a range join, new and fitted scores are sorted together and a running count
    identifies each score's step in the calibration function.
    """
    steps = calibration_map.groupBy("model", "calibrated").agg(
        expr("min(score) AS score")
    )
    points = (
        scores.select("model", "score")
        .unionByName(steps, allowMissingColumns=True)
        .groupBy("model", "score")
        .agg(*exprs("count(calibrated) AS steps", "max(calibrated) AS calibrated"))
    )
    indexed = with_running_totals(
        points, ["model"], [asc("score")], ["steps"]
    ).selectExpr("model", "score", "calibrated", "greatest(running_steps, 1) AS step")
    step_values = indexed.filter("calibrated IS NOT NULL").drop("score")
    score_lookup = lookup_join(
        indexed.drop("calibrated"), step_values, ["model", "step"]
    ).drop("step")
    return lookup_join(scores, score_lookup, ["model", "score"])


def _compute_isotonic_blocks(sliced_counts: DataFrame) -> DataFrame:
    """Compute the isotonic blocks, each with its minimum score, counts and slice range."""
    blocks = sliced_counts.selectExpr(
        "model",
        "score",
        "slice AS first_slice",
        "slice AS last_slice",
        "n_rows",
        "n_positive",
    )
    n_slices = sliced_counts.rdd.getNumPartitions()
    slices_per_group = 1
    while True:
        grouped_blocks = blocks.groupBy(
            "model", expr(f"first_slice DIV {slices_per_group}")
        )
        blocks = grouped_blocks.applyInArrow(_pool_adjacent_violators, blocks.schema)
        if slices_per_group >= n_slices:
            return blocks
        slices_per_group *= _SLICES_PER_MERGE


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until their purchase rates are strictly increasing."""
    blocks = blocks.sort_by("score")
    counts = np.stack([blocks["n_rows"].to_numpy(), blocks["n_positive"].to_numpy()])
    # Positives are rare, so most blocks form non-increasing runs. Merge those in one vectorized pass.
    starts = np.flatnonzero(np.diff(counts[1] / counts[0], prepend=-1) > 0)
    ends = np.append(starts[1:], len(blocks)) - 1
    pooled = []
    runs = np.r_[[starts, ends], np.add.reduceat(counts, starts, axis=1)]
    for first, last, rows, positives in runs.T.tolist():
        while pooled and pooled[-1][3] * rows >= positives * pooled[-1][2]:
            first, _, prev_rows, prev_positives = pooled.pop()
            rows = rows + prev_rows
            positives = positives + prev_positives
        pooled.append((first, last, rows, positives))
    first_indices, last_indices, n_rows, n_positive = map(
        pa.array, zip(*pooled, strict=True)
    )
    return (
        blocks.select(["model", "score", "first_slice"])
        .take(first_indices)
        .append_column("last_slice", blocks["last_slice"].take(last_indices))
        .append_column("n_rows", n_rows)
        .append_column("n_positive", n_positive)
    )
