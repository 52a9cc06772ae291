"""Score ranking, audience selection, and lift and gains metrics for marketing targeting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr

from comeback.functions import exprs
from comeback.functions.metrics import ceil_percent_of
from comeback.functions.visits import VISIT_KEY, VISITOR_ID
from comeback.operators.labels import select_return_buyers
from comeback.operators.ordering import with_rank

TARGET_PERCENT = 6


def rank_scores(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    ties: Sequence[str] = tuple(VISIT_KEY),
) -> DataFrame:
    """Add `score_rank` and `group_size`, ranking by descending score with `ties` as tiebreakers."""
    order_by = [desc("score"), *map(asc_nulls_last, ties)]
    return with_rank(scored, group_cols, order_by).withColumnRenamed(
        "rank", "score_rank"
    )


def flag_top_percent(ranked: DataFrame, percent: float = TARGET_PERCENT) -> DataFrame:
    """Flag the top `percent` of each group as `targeted`, rounding the row count up."""
    return ranked.selectExpr(
        "*", f"score_rank <= {ceil_percent_of('group_size', percent)} AS targeted"
    )


def lift(flagged: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the hit rate (precision), capture rate (recall) and lift of the targeted rows."""
    return (
        flagged.groupBy(*group_cols)
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count_if(label = 1) AS n_positive",
                "count_if(targeted) AS targeted",
                "count_if(targeted AND label = 1) AS n_reached",
            )
        )
        .selectExpr(
            "*",
            "try_divide(n_reached, targeted) AS hit_rate",
            "try_divide(n_reached, n_positive) AS capture",
            "try_divide(n_positive, n_rows) AS base_rate",
        )
        .selectExpr("*", "try_divide(hit_rate, base_rate) AS lift")
    )


def compute_cumulative_gains(
    ranked: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the score cutoff, buyers reached and lift for each group's top 1 to 100 percent."""
    percentile_bucket = expr("100 * (score_rank - 1) DIV group_size + 1 AS joins_at")
    bucket_stats = ranked.groupBy(*group_cols, percentile_bucket).agg(
        *exprs("count(*) AS size", "min(score) AS low", "count_if(label = 1) AS buyers")
    )
    audiences = (
        bucket_stats.selectExpr("*", "explode(sequence(joins_at, 100L)) AS top_percent")
        .groupBy(*group_cols, "top_percent")
        .agg(
            *exprs(
                "sum(size) AS targeted",
                "min(low) AS cutoff",
                "sum(buyers) AS n_reached",
            )
        )
    )
    group_window = Window.partitionBy(*group_cols)
    group_totals = {
        "n_rows": F.max("targeted").over(group_window),
        "buyers": F.max("n_reached").over(group_window),
    }
    return audiences.withColumns(group_totals).selectExpr(
        *audiences.columns,
        "try_divide(n_reached, buyers) AS capture",
        "try_divide(n_reached / targeted, buyers / n_rows) AS lift",
    )


def select_audience(
    scores: DataFrame, sessions: DataFrame, percent: float = TARGET_PERCENT
) -> DataFrame:
    """Select the top `percent` of visitors with no return purchase, ranked by their highest score."""
    best_scores = (
        scores.groupBy(VISITOR_ID)
        .agg(expr("min(struct(-score AS shortfall, visitid, score)) AS best"))
        .selectExpr(VISITOR_ID, "best.visitid", "best.score")
    )
    prospects = best_scores.join(
        select_return_buyers(sessions), VISITOR_ID, "left_anti"
    )
    flagged = flag_top_percent(rank_scores(prospects, ties=[VISITOR_ID]), percent)
    return flagged.filter("targeted").selectExpr(*VISIT_KEY, "score", "score_rank")
