"""Jobs that evaluate and calibrate external model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.functions import exprs
from comeback.functions.dates import SECONDS_PER_DAY, floor_div, format_day
from comeback.functions.metrics import DECISION_THRESHOLD
from comeback.functions.visits import VISIT_KEY
from comeback.operators import calibration, estimates, roc, scores, uncertainty
from comeback.operators.features import DEFAULT_PERIODS
from comeback.plans.scores.reading import BY_MODEL, read_labeled_scores
from comeback.sources.inputs import read_input
from comeback.sources.sessions import read_sessions
from comeback.sources.tables import Table
from comeback.sources.workspace import checkpoint, resolve_output_dir


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade each model's exact ROC AUC."""
    return roc.compute_graded_auc(read_labeled_scores(spark, data_dir), BY_MODEL)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without sorting its scores."""
    return estimates.estimate_auc(read_labeled_scores(spark, data_dir))


def auc_confidence_interval(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each model's ROC AUC confidence interval to distinguish real gains from noise."""
    return uncertainty.auc_interval(
        read_labeled_scores(spark, data_dir), BY_MODEL, confidence
    )


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC per channel, device and country."""
    segmented_df = scores.with_segments(
        read_labeled_scores(spark, data_dir), read_sessions(spark, data_dir)
    )
    return roc.roc_auc(segmented_df, [*BY_MODEL, "dimension", "segment"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by ROC AUC, using only the visits scored by every model."""
    common_df = scores.filter_common_visits(read_labeled_scores(spark, data_dir))
    return roc.with_auc_gain(roc.compute_graded_auc(common_df, BY_MODEL), order="model")


def auc_gain_interval(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a paired confidence interval for each model's AUC gain over the previous model."""
    common_df = scores.filter_common_visits(read_labeled_scores(spark, data_dir))
    return uncertainty.auc_gain_confidence_interval(common_df, VISIT_KEY, confidence)


def compare_predictions(
    spark: SparkSession,
    data_dir: str,
    model_a: str = "scorer_2",
    model_b: str = "scorer_3",
) -> DataFrame:
    """Join the scores of two models on the visits that both scored."""
    return scores.join_model_scores(
        read_input(spark, data_dir, "outside_scores"), model_a, model_b
    )


def confusion_rates(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix at the given threshold."""
    return roc.compute_confusion_matrix(
        read_labeled_scores(spark, data_dir), BY_MODEL, threshold
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positive rates at every score threshold."""
    return roc.curve(read_labeled_scores(spark, data_dir), BY_MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes Youden's J (TPR - FPR) for each model."""
    return roc.find_best_threshold(read_labeled_scores(spark, data_dir), BY_MODEL)


def calibration_table(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compare each model's predicted and observed purchase rates by score band."""
    return calibration.compute_reliability_curve(
        read_labeled_scores(spark, data_dir), bands
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration for each model and write it to the `calibration` table."""
    mapping_df = calibration.fit_isotonic(read_labeled_scores(spark, data_dir))
    job_dir = resolve_output_dir(spark, "calibrate_scores", output_dir)
    return Table(spark, f"{job_dir}/calibration").replace(mapping_df)


def backtest_calibration(
    spark: SparkSession, data_dir: str, first_test_day: str = DEFAULT_PERIODS.score[0]
) -> DataFrame:
    """Fit a calibration on scores before `first_test_day` (UTC) and evaluate it on the rest."""
    day_expr = format_day(floor_div("unix_seconds(scored_at)", SECONDS_PER_DAY))
    labeled_df = checkpoint(
        read_labeled_scores(spark, data_dir, f"{day_expr} AS score_day")
    )
    is_test = col("score_day") >= first_test_day
    mapping_df = calibration.fit_isotonic(labeled_df.filter(~is_test))
    return (
        calibration.with_calibrated_score(labeled_df.filter(is_test), mapping_df)
        .groupBy(*BY_MODEL)
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "avg(label) AS observed_rate",
                "avg(score) AS mean_score",
                "avg(calibrated) AS mean_calibrated",
                "avg(pow(score - label, 2)) AS squared_error",
                "avg(pow(calibrated - label, 2)) AS calibrated_error",
            )
        )
    )
