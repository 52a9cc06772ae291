"""Exact binary classification metrics for how well scores separate buyers from other visitors.

Metric functions take rows with a `score` and a 0/1 `label`, plus the grouping columns. Rows are
first aggregated by distinct score, so heavily repeated scores cause no data skew and scores never
need to be binned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from comeback.functions import exprs
from comeback.functions.metrics import (
    DECISION_THRESHOLD,
    model_quality,
    predicted_class,
    as_decimal,
)
from comeback.operators.ordering import with_running_totals, with_slice_prefix_sums

HAS_BOTH_CLASSES = "total_positives > 0 AND total_negatives > 0"


def count_by_score(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the `positives` and `negatives` at each distinct score."""
    return scored.groupBy(*group_cols, "score").agg(
        *exprs("count_if(label = 1) AS positives", "count_if(label = 0) AS negatives")
    )


def cumulative_score_counts(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `count_by_score` with group totals and running totals by descending score."""
    counts = count_by_score(scored, group_cols)
    return with_running_totals(
        counts, group_cols, [desc("score")], ["positives", "negatives"]
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties as half.

    Returns `n_rows`, `n_positive` and `roc_auc`, which is null unless both classes are present.
    Pairwise wins are counted first within each slice of the score range, then across slices.
    """
    sliced = with_slice_prefix_sums(
        count_by_score(scored, group_cols), [*group_cols, "score"], ["negatives"]
    )
    per_score = sliced.selectExpr(
        "*", f"{as_decimal('positives')} * {as_decimal('negatives')} AS half_wins"
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    prefix_sum_expr = f"sum(negatives) OVER ({partition_clause} ORDER BY slice) - negatives AS earlier_negatives"
    per_slice = _aggregate_pairwise_wins(per_score, [*group_cols, "slice"]).selectExpr(
        "*", prefix_sum_expr
    )
    return _aggregate_pairwise_wins(per_slice, group_cols).selectExpr(
        *group_cols,
        "coalesce(positives + negatives, 0) AS n_rows",
        "coalesce(positives, 0) AS n_positive",
        "try_divide(CAST(half_wins AS DOUBLE), 2D * positives * negatives) AS roc_auc",
    )


def _aggregate_pairwise_wins(
    partial_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge score-ordered partial counts. In `half_wins`, a concordant pair counts 2 and a tie 1.

    `earlier_negatives` may include an offset from preceding groups. That offset equals its minimum
    within the group and is subtracted out.
    """
    raw_half_wins = f"sum(half_wins + {as_decimal('2 * positives')} * {as_decimal('earlier_negatives')})"
    cross_group_half_wins = (
        f"{as_decimal('2 * sum(positives)')} * {as_decimal('min(earlier_negatives)')}"
    )
    return partial_counts.groupBy(*group_cols).agg(
        *exprs(
            "sum(positives) AS positives",
            "sum(negatives) AS negatives",
            f"{raw_half_wins} - {cross_group_half_wins} AS half_wins",
        )
    )


def compute_graded_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `roc_auc` and add its `model_quality` grade."""
    return roc_auc(scored, group_cols).selectExpr(
        "*", f"{model_quality('roc_auc')} AS model_quality"
    )


def with_auc_gain(evaluations: DataFrame, order: str) -> DataFrame:
    """Add each model's ROC AUC gain over the previous model. Expects one row per model."""
    previous_auc = f"lag(roc_auc) OVER (ORDER BY {order})"
    return evaluations.selectExpr("*", f"roc_auc - {previous_auc} AS auc_gain")


def compute_confusion_matrix(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, TPR and FPR, treating scores above the threshold as positive."""
    return (
        scored.selectExpr("*", f"{predicted_class('score', threshold)} AS predicted")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count_if(label = 1 AND predicted = 1) AS tp",
                "count_if(label = 0 AND predicted = 1) AS fp",
                "count_if(label = 1 AND predicted = 0) AS fn",
                "count_if(label = 0 AND predicted = 0) AS tn",
            )
        )
        .selectExpr(
            "*", "try_divide(tp, tp + fn) AS tpr", "try_divide(fp, fp + tn) AS fpr"
        )
    )


def curve(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve, using each distinct score as an inclusive threshold."""
    return _roc_curve_points(scored, group_cols).selectExpr(
        *group_cols, "threshold", "tp", "fp", "tpr", "fpr"
    )


def find_best_threshold(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Find the ROC point that maximizes Youden's J (TPR - FPR), breaking ties by highest threshold.

    J values are compared as exact fractions. Groups without both classes are excluded.
    """
    scaled_youden_j = f"{as_decimal('tp')} * {as_decimal('total_negatives')} - {as_decimal('fp')} * {as_decimal('total_positives')}"
    point_expr = "struct(threshold, tp + fp AS n_selected, tpr, fpr)"
    return (
        _roc_curve_points(scored, group_cols)
        .filter(HAS_BOTH_CLASSES)
        .groupBy(*group_cols)
        .agg(
            expr(f"max_by({point_expr}, struct({scaled_youden_j}, threshold)) AS best")
        )
        .filter("best IS NOT NULL")
        .selectExpr(*group_cols, "best.*")
    )


def _roc_curve_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return cumulative_score_counts(scored, group_cols).selectExpr(
        *group_cols,
        "score AS threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
        "total_positives",
        "total_negatives",
    )
