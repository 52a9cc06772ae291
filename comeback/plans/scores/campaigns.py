"""Jobs that build campaign audiences and budgets from external model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.operators import estimates, scores, targeting
from comeback.operators.targeting import TARGET_PERCENT
from comeback.plans.scores.reading import BY_MODEL, read_labeled_scores, read_scores
from comeback.sources.inputs import read_input
from comeback.sources.sessions import read_sessions
from comeback.sources.tables import Table
from comeback.sources.workspace import resolve_output_dir


def rank_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's scored visits by descending score."""
    return targeting.rank_scores(read_scores(spark, data_dir), BY_MODEL).drop(
        "group_size"
    )


def targeting_lift(
    spark: SparkSession, data_dir: str, percent: float = TARGET_PERCENT
) -> DataFrame:
    """Compute each model's lift from targeting only the top `percent` percent of visits."""
    ranked_df = targeting.rank_scores(read_labeled_scores(spark, data_dir), BY_MODEL)
    return targeting.lift(targeting.flag_top_percent(ranked_df, percent), BY_MODEL)


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift for audience sizes from 1 to 100 percent."""
    ranked_df = targeting.rank_scores(read_labeled_scores(spark, data_dir), BY_MODEL)
    return targeting.compute_cumulative_gains(ranked_df, BY_MODEL)


def approx_targeting_cutoff(
    spark: SparkSession, data_dir: str, percent: float = TARGET_PERCENT
) -> DataFrame:
    """Estimate each model's score cutoff for the top `percent` percent without ranking visits."""
    return estimates.estimate_targeting_cutoff(read_scores(spark, data_dir), percent)


def export_target_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "scorer_3",
    percent: float = TARGET_PERCENT,
) -> DataFrame:
    """Overwrite the `audience` table with top-scoring visitors who have no return purchase yet."""
    scores_df = read_input(spark, data_dir, "outside_scores").filter(
        col("model") == model
    )
    audience_df = targeting.select_audience(
        scores_df.filter(scores.IS_VALID_SCORE), read_sessions(spark, data_dir), percent
    )
    job_dir = resolve_output_dir(spark, "export_target_audience", output_dir)
    return Table(spark, f"{job_dir}/audience").replace(audience_df)
