"""Analytic ROC AUC confidence intervals that approximate a stratified bootstrap without resampling.

The AUC is the mean, over either class, of each row's fraction of correctly ranked pairs. The
variance (Hoeffding 1948) and skewness of its bootstrap distribution follow from the moments of
those fractions, and the Cornish-Fisher expansion converts them to percentiles. Misranked pairs are
counted instead of correctly ranked ones to preserve precision when the AUC is near 1.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions import exprs
from comeback.functions.metrics import double_literal, as_decimal
from comeback.operators.joins import lookup_join
from comeback.operators.roc import HAS_BOTH_CLASSES, cumulative_score_counts
from comeback.sources.workspace import checkpoint

_VARIANCE_EXPR = """(
    (n - 1) * (x2 - mean * mean) + (m - 1) * (y2 - mean * mean) + mean * (1 - mean) - tied / 4
) / m / n"""
_THIRD_CUMULANT_EXPR = """
    (x3 - 3 * mean * x2 + 2 * pow(mean, 3)) / m / m
    + (y3 - 3 * mean * y2 + 2 * pow(mean, 3)) / n / n"""


def auc_interval(
    scored: DataFrame, group_cols: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute the exact ROC AUC and a two-sided confidence interval for groups with both classes."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    skew_expr = f"coalesce(try_divide({_THIRD_CUMULANT_EXPR}, variance), 0)"
    return (
        _misranked_pair_moments(scored, group_cols)
        .selectExpr("*", f"greatest({_VARIANCE_EXPR}, 0) AS variance")
        .selectExpr(
            "*",
            f"({as_decimal('2 * m')} * {as_decimal('n')} - half_lost) / (2D * m * n) AS roc_auc",
            f"{double_literal(z)} * sqrt(variance) AS reach",
            f"{double_literal((z * z - 1) / 6)} * {skew_expr} AS lean",
        )
        .selectExpr(
            *group_cols,
            "m + n AS n_rows",
            "m AS n_positive",
            "roc_auc",
            "least(greatest(roc_auc - lean - reach, 0), 1) AS auc_low",
            "least(greatest(roc_auc - lean + reach, 0), 1) AS auc_high",
        )
    )


def auc_gain_confidence_interval(
    scored: DataFrame, key_cols: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute each model's ROC AUC gain over the previous one, with a two-sided confidence interval.

    Models are ordered by name and must all have scored the same rows. Their errors tend to be
    correlated, so the gain is estimated more precisely than either AUC; its variance follows
    DeLong et al. (1988).
    """
    scored = checkpoint(scored)
    model_window = f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY model)"
    class_stats = (
        lookup_join(scored, _misranked_fractions(scored, ["model"]), ["model", "score"])
        .withColumn("lost", expr("IF(label = 1, x, y)"))
        .withColumn("baseline", expr(f"lag(model) {model_window}"))
        .withColumn("gain", expr(f"lag(lost) {model_window} - lost"))
        .filter("gain IS NOT NULL")
        .groupBy("model", "baseline", "label")
        .agg(
            *exprs(
                "count(*) AS size", "avg(gain) AS gain", "var_samp(gain) AS variance"
            )
        )
    )
    # Sample variance is undefined for a single-row class, which makes the interval bounds null.
    standard_error_expr = (
        "IF(count(variance) = 2, sqrt(sum(variance / size)), NULL) AS standard_error"
    )
    margin_of_error = (
        f"{double_literal(NormalDist().inv_cdf((1 + confidence) / 2))} * standard_error"
    )
    return (
        class_stats.groupBy("model", "baseline")
        .agg(
            *exprs("sum(size) AS n_rows", "avg(gain) AS auc_gain", standard_error_expr)
        )
        .selectExpr(
            "*",
            f"auc_gain - {margin_of_error} AS gain_low",
            f"auc_gain + {margin_of_error} AS gain_high",
        )
    )


def _misranked_fractions(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the misranked-pair fraction of a positive (`x`) and a negative (`y`) at each score.

    `m` and `n` are the total numbers of positives and negatives.
    """
    counts = cumulative_score_counts(scored, group_cols).filter(HAS_BOTH_CLASSES)
    return counts.selectExpr(
        "*",
        "total_positives AS m",
        "total_negatives AS n",
        "2 * running_negatives - negatives AS half_losses",
        "(running_negatives - negatives / 2) / total_negatives AS x",
        "(total_positives - running_positives + positives / 2) / total_positives AS y",
    )


def _misranked_pair_moments(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        _misranked_fractions(scored, group_cols)
        .groupBy(*group_cols, "m", "n")
        .agg(
            *exprs(
                f"sum({as_decimal('positives')} * {as_decimal('half_losses')}) AS half_lost",
                "sum(positives / m * negatives / n) AS tied",
                *(
                    f"sum(positives / m * pow(x, {power})) AS x{power}"
                    for power in (2, 3)
                ),
                *(
                    f"sum(negatives / n * pow(y, {power})) AS y{power}"
                    for power in (2, 3)
                ),
            )
        )
        .selectExpr("*", "half_lost / (2D * m * n) AS mean")
    )
