"""Validation, enrichment and comparison of first-visit scores from external services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from comeback.functions.metrics import predicted_class
from comeback.functions.visits import HAS_VISIT_KEY, LABEL, VISIT_KEY, VISITOR_ID
from comeback.operators.joins import broadcast_if_small, lookup_join
from comeback.operators.labels import compute_visitor_labels
from comeback.sources.workspace import checkpoint

# A service that fails to score a visit sends null or a number outside this range.
IS_VALID_SCORE = "score >= 0 AND score <= 1"

SEGMENT_DIMENSIONS = {
    "channelgrouping": "channelgrouping",
    "devicecategory": "device.devicecategory",
    "country": "geonetwork.country",
}


def valid_scores(scores: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the distinct valid scores per model and visit, with any passthrough columns."""
    return (
        scores.filter(IS_VALID_SCORE)
        .selectExpr("model", *VISIT_KEY, "score", *passthrough_cols)
        .distinct()
    )


def with_outcome(scores: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the visitor's `label`. Visitors with no sessions have no label and are dropped.

    Nearly all visitors have label 0, so only return buyers and unknown visitors are joined back.
    """
    buyers_and_unknowns = (
        scores.select(VISITOR_ID)
        .distinct()
        .join(compute_visitor_labels(sessions), VISITOR_ID, "left")
        .filter(f"{LABEL} IS DISTINCT FROM 0")
        .selectExpr(VISITOR_ID, f"{LABEL} IS NOT NULL AS is_buyer")
    )
    return (
        lookup_join(scores, broadcast_if_small(buyers_and_unknowns), [VISITOR_ID])
        .filter("is_buyer IS NOT FALSE")
        .selectExpr(*scores.columns, "IF(is_buyer, 1L, 0L) AS label")
    )


def with_segments(scores: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each score to every distinct (`dimension`, `segment`) pair of its visit."""
    dimension_exprs = (f"{sql} AS {name}" for name, sql in SEGMENT_DIMENSIONS.items())
    visits = sessions.filter(HAS_VISIT_KEY).selectExpr(*VISIT_KEY, *dimension_exprs)
    scored_visits = lookup_join(
        visits, scores.select(*VISIT_KEY).distinct(), VISIT_KEY, "left_semi"
    )
    segments = scored_visits.unpivot(
        VISIT_KEY, list(SEGMENT_DIMENSIONS), "dimension", "segment"
    )
    return scores.join(segments.distinct(), VISIT_KEY)


def filter_common_visits(scores: DataFrame) -> DataFrame:
    """Keep the visits that every model scored. Expects one row per model and visit."""
    scores = checkpoint(scores)
    n_models = scores.selectExpr("count(DISTINCT model)").scalar()
    n_scores = expr(f"count(*) OVER (PARTITION BY {', '.join(VISIT_KEY)})")
    scores_with_counts = scores.withColumn("n_scores", n_scores)
    return scores_with_counts.filter(col("n_scores") == n_models).drop("n_scores")


def join_model_scores(scores: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Pair and compare two models' scores for the visits that both scored."""

    def aggregate_model_score(model: str, alias: str):
        return F.max(when(col("model") == model, col("score"))).alias(alias)

    score_pairs = (
        scores.filter(IS_VALID_SCORE)
        .filter(col("model").isin(model_a, model_b))
        .groupBy(*VISIT_KEY)
        .agg(
            aggregate_model_score(model_a, "prob_a"),
            aggregate_model_score(model_b, "prob_b"),
        )
        .filter("prob_a IS NOT NULL AND prob_b IS NOT NULL")
    )
    return with_agreement(score_pairs)


def with_agreement(score_pairs: DataFrame) -> DataFrame:
    """Add `delta` (`prob_b - prob_a`) and `agree`, whether both predict the same class."""
    agree_expr = f"{predicted_class('prob_a')} = {predicted_class('prob_b')} AS agree"
    return score_pairs.selectExpr("*", "prob_b - prob_a AS delta", agree_expr)
