"""Approximate metrics from sketches that are built per task and merged without shuffling rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from comeback.functions import exprs
from comeback.functions.dates import parse_day
from comeback.functions.metrics import double_literal
from comeback.functions.visits import (
    CONVERTED,
    FIRST_VISIT,
    HAS_VISITOR,
    LABEL,
    VISITOR_ID,
)
from comeback.operators.features import feature_exprs
from comeback.operators.joins import broadcast_if_small, lookup_join
from comeback.operators.labels import with_label
from comeback.operators.targeting import TARGET_PERCENT

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers give a distinct count a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Approximating a class with this many quantiles changes the ROC AUC by at most 0.0006.
_AUC_QUANTILES = 1_000


def estimate_rolling_conversion(
    sessions: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct visitors and purchasers over a trailing window from daily HLL sketches."""
    day = parse_day("date")
    daily_sketches = (
        sessions.filter(HAS_VISITOR)
        # Hash the ids because HLL sketches ignore empty strings.
        .selectExpr(
            "date", f"xxhash64({VISITOR_ID}) AS id", f"{CONVERTED} AS converted"
        )
        .groupBy("date")
        .agg(
            *exprs(
                "count(*) AS n_sessions",
                f"hll_sketch_agg(id, {_HLL_REGISTER_BITS}) AS visitors",
                f"hll_sketch_agg(IF(converted, id, NULL), {_HLL_REGISTER_BITS}) AS purchasers",
            )
        )
    )
    window_ends = f"sequence(unix_date({day}), unix_date({day}) + {window_days - 1})"
    return (
        daily_sketches.selectExpr(
            "*", f"posexplode({window_ends}) AS (age, window_end)"
        )
        .groupBy("window_end")
        .agg(
            *exprs(
                "max(date) FILTER (WHERE age = 0) AS date",
                "sum(n_sessions) AS n_sessions",
                "hll_sketch_estimate(hll_union_agg(visitors)) AS visitors",
                "hll_sketch_estimate(hll_union_agg(purchasers)) AS purchasers",
            )
        )
        .filter("date IS NOT NULL")
        .selectExpr(
            "* EXCEPT (window_end)",
            "try_divide(purchasers, visitors) AS conversion_rate",
        )
    )


def estimate_engagement_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate percentiles of first-visit time on site and page views for each label."""
    measures = ["time_on_site", "pageviews"]
    visits = sessions.filter(f"{FIRST_VISIT} AND {HAS_VISITOR}")
    percents = f"array({', '.join(f'{percent}L' for percent in PERCENTILES)})"
    estimates = _approx_quantiles_sql(
        "value", (percent / 100 for percent in PERCENTILES)
    )
    return (
        with_label(visits.selectExpr(VISITOR_ID, *feature_exprs(measures)), sessions)
        .unpivot(LABEL, measures, "measure", "value")
        .groupBy(LABEL, "measure")
        .agg(*exprs("count(value) AS n_values", f"{estimates} AS estimates"))
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            LABEL, "measure", f"{percents}[position] AS pct", "n_values", "estimate"
        )
    )


def estimate_auc(predictions: DataFrame) -> DataFrame:
    """Estimate each model's ROC AUC from evenly spaced score quantiles of the two classes.

    Quantiles adapt to the score density and preserve ties, so the error is bounded by their
    spacing regardless of the distribution.
    """
    midpoints = [(step + 0.5) / _AUC_QUANTILES for step in range(_AUC_QUANTILES)]
    sketches = ", ".join(
        _approx_quantiles_sql(f"IF(label = {n}, score, NULL)", midpoints)
        for n in (0, 1)
    )
    # Keeping both classes in one row lets all later steps reuse the partitioning by model.
    model_quantiles = predictions.groupBy("model").agg(
        *exprs(
            "count(*) AS n_rows",
            "sum(label) AS n_positive",
            f"array({sketches}) AS by_label",
        )
    )
    group_cols = ("model", "n_rows", "n_positive")
    cumulative_negatives = (
        "count_if(label = 0) OVER (PARTITION BY model ORDER BY score)"
    )
    tied_negatives = "count_if(label = 0) OVER (PARTITION BY model, score)"
    return (
        model_quantiles.selectExpr(
            *group_cols, "posexplode(by_label) AS (label, quantiles)"
        )
        .selectExpr(*group_cols, "label", "explode(quantiles) AS score")
        .selectExpr("*", f"{cumulative_negatives} - {tied_negatives} / 2 AS wins")
        .groupBy(*group_cols)
        .agg(
            expr(
                "try_divide(sum(wins * label), sum(label) * sum(1 - label)) AS roc_auc"
            )
        )
    )


def estimate_targeting_cutoff(
    scores: DataFrame, percent: float = TARGET_PERCENT
) -> DataFrame:
    """Estimate each model's top-`percent` score cutoff, with exact row counts above and at it."""
    cutoff = _approx_quantiles_sql("score", [1 - percent / 100]) + "[0]"
    cutoffs = broadcast_if_small(
        scores.groupBy("model").agg(expr(f"{cutoff} AS cutoff"))
    )
    return (
        lookup_join(scores, cutoffs, ["model"])
        .groupBy("model", "cutoff")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count_if(score > cutoff) AS n_above",
                "count_if(score = cutoff) AS n_tied",
            )
        )
        .selectExpr("model", "n_rows", "cutoff", "n_above", "n_tied")
    )


def find_frequent_visitor_ids(
    sessions: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find the visitor ids that account for at least `1 / inverse_support` of the sessions.

    A frequent-items sketch yields a bounded candidate list with no false negatives. Only the
    candidates are then counted individually; all other ids fall into a single null group.
    """
    ids = sessions.filter(HAS_VISITOR).select(VISITOR_ID)
    sketch = ids.freqItems([VISITOR_ID], support=1 / (2 * inverse_support)).toDF(
        "suspects"
    )
    candidates = broadcast(sketch.selectExpr("explode(suspects) AS suspect"))
    return (
        ids.join(candidates, expr(f"{VISITOR_ID} = suspect"), "left")
        .groupBy("suspect")
        .agg(expr("count(*) AS n_sessions"))
        .selectExpr(
            f"suspect AS {VISITOR_ID}",
            "sum(n_sessions) OVER () AS n_total",
            "n_sessions",
        )
        .filter(f"{HAS_VISITOR} AND n_sessions * {inverse_support} >= n_total")
    )


def _approx_quantiles_sql(column: str, probabilities: Iterable[float]) -> str:
    literals = ", ".join(map(double_literal, probabilities))
    return f"percentile_approx({column}, array({literals}), {_QUANTILE_ACCURACY})"
