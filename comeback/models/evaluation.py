"""Evaluation of trained models on labelled data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from comeback.functions import quote_identifier
from comeback.functions.metrics import log_loss, sigmoid
from comeback.models.classifier import Classifier
from comeback.operators.roc import compute_confusion_matrix, compute_graded_auc, roc_auc
from comeback.session import create_local_df
from comeback.sources.workspace import checkpoint

MEAN_LOG_LOSS = f"avg({log_loss('log_odds', 'label')})"

_ROWS_PER_PERMUTATION_GROUP = 5_000


def score_rows(
    model: Classifier, rows: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the passthrough columns plus `log_odds`, `label` and `score` for metric operators."""
    label_expr = f"{quote_identifier(model.encoding.label)} AS label"
    return with_score(
        model.log_odds(rows, "log_odds").selectExpr(
            *passthrough_columns, "log_odds", label_expr
        )
    )


def with_score(rows: DataFrame) -> DataFrame:
    """Add `score`, the probability computed from `log_odds`."""
    return rows.selectExpr("*", f"{sigmoid('log_odds')} AS score")


def evaluate(model: Classifier, rows: DataFrame) -> DataFrame:
    """Return a single row with the row counts, the model's exact ROC AUC and its grade."""
    return compute_graded_auc(score_rows(model, rows))


def compute_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute per-model ROC AUC, grade and log loss, plus precision, recall, accuracy and F1 at 0.5."""
    scores_df = checkpoint(scores_df)
    log_loss_df = scores_df.groupBy("model").agg(expr(f"{MEAN_LOG_LOSS} AS log_loss"))
    threshold_metrics_df = compute_confusion_matrix(scores_df, ["model"]).selectExpr(
        "model",
        "try_divide(tp, tp + fp) AS precision",
        "tpr AS recall",
        "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1_score",
    )
    return (
        compute_graded_auc(scores_df, ["model"])
        .join(log_loss_df, "model")
        .join(threshold_metrics_df, "model")
    )


def shuffle_losses(
    model: Classifier, rows: DataFrame, features: Sequence[str], seed: int = 42
) -> DataFrame:
    """Compute permutation importance: the drop in ROC AUC when each feature is permuted.

    Rows are randomly assigned to groups of bounded size, and each takes the value of the next row
    in its group, wrapping around at the end. This permutes all rows with a single shuffle, and
    each row is equally likely to receive its value from any other row.
    """
    label = quote_identifier(model.encoding.label)
    randomized_df = checkpoint(
        rows.selectExpr(label, *features, f"rand({seed}) AS _seat")
    )
    n_rows = randomized_df.count()
    n_groups = n_rows // _ROWS_PER_PERMUTATION_GROUP + 1
    window = f"OVER (PARTITION BY floor(_seat * {n_groups}) ORDER BY _seat)"
    feature_struct = f"struct({', '.join(features)})"
    permuted_df = (
        randomized_df.selectExpr(
            "*",
            f"coalesce(lead({feature_struct}) {window}, first({feature_struct}) {window}) AS _donor",
        )
        .withColumn("feature", explode(lit([*features, None])))
        .selectExpr(
            "feature",
            label,
            *(f"IF(feature = '{f}', _donor.{f}, {f}) AS {f}" for f in features),
        )
    )
    auc_df = roc_auc(score_rows(model, permuted_df, "feature"), ["feature"]).selectExpr(
        "*", "max(IF(feature IS NULL, roc_auc, NULL)) OVER () AS base_auc"
    )
    feature_names_df = create_local_df(
        rows.sparkSession, [(name,) for name in features], "feature STRING"
    )
    return feature_names_df.join(auc_df, "feature", "left").selectExpr(
        "feature",
        f"{n_rows}L AS n_rows",
        "base_auc",
        "roc_auc AS shuffled_auc",
        "base_auc - roc_auc AS importance",
    )
