"""Evaluate the named models. Each is loaded from `model_dir`, or trained if missing."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.models.evaluation import (
    evaluate,
    compute_metrics,
    score_rows,
    shuffle_losses,
)
from comeback.operators.features import DEFAULT_PERIODS, FEATURES, Periods
from comeback.plans.modelling.catalog import MAIN_MODELS, Experiment
from comeback.session import run_concurrently


def evaluate_logistic_basic(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute and grade the ROC AUC of `logistic_basic` on the evaluation period."""
    return _evaluate(Experiment(spark, data_dir, model_dir, periods), "logistic_basic")


def evaluate_logistic_rich(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute and grade the ROC AUC of `logistic_rich` on the evaluation period."""
    return _evaluate(Experiment(spark, data_dir, model_dir, periods), "logistic_rich")


def evaluate_boosted_forest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute and grade the ROC AUC of `boosted_forest` on the evaluation period."""
    return _evaluate(Experiment(spark, data_dir, model_dir, periods), "boosted_forest")


def model_scorecard(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute ROC AUC, log loss, precision, recall, accuracy and F1 for the three main models."""
    experiment = Experiment(spark, data_dir, model_dir, periods)

    def score_eval_split(name: str) -> DataFrame:
        return score_rows(
            experiment.model(name), experiment.held_out_rows(name)
        ).withColumn("model", lit(name))

    scores = run_concurrently(
        spark, [partial(score_eval_split, name) for name in MAIN_MODELS]
    )
    return compute_metrics(reduce(DataFrame.union, scores))


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Measure each feature's importance to `boosted_forest` as the ROC AUC drop when permuted."""
    experiment = Experiment(spark, data_dir, model_dir, periods)
    model = experiment.model("boosted_forest")
    return shuffle_losses(
        model, experiment.held_out_rows("boosted_forest"), list(FEATURES)
    )


def _evaluate(experiment: Experiment, name: str) -> DataFrame:
    return evaluate(experiment.model(name), experiment.held_out_rows(name))
