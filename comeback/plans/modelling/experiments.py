"""Feature selection, regularization and backtesting experiments for the logistic model."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from comeback.functions.visits import LABEL
from comeback.models.evaluation import MEAN_LOG_LOSS, evaluate, with_score
from comeback.models.logistic import LogisticModel, LogisticOptions, fit_logistic_family
from comeback.operators.backtesting import build_monthly_folds
from comeback.operators.features import (
    BASIC_FEATURES,
    DEFAULT_PERIODS,
    FEATURES,
    PROGRESS,
    Periods,
)
from comeback.operators.roc import roc_auc
from comeback.plans.modelling.catalog import (
    MODELS,
    materialize_splits,
    build_training_set,
)
from comeback.session import run_concurrently, create_local_df
from comeback.sources.sessions import read_sessions
from comeback.sources.workspace import checkpoint

L2_PENALTIES = (0.0001, 0.001, 0.01, 0.1)
BACKTEST_MONTHS = ("201702", "201703", "201704", "201705", "201706", "201707")

FEATURE_SETS = {
    "base": BASIC_FEATURES,
    "progress": (*BASIC_FEATURES, PROGRESS),
    "pageviews": (*BASIC_FEATURES, "pageviews"),
    "traffic": (*BASIC_FEATURES, "source", "medium", "channelgrouping"),
    "device": (*BASIC_FEATURES, "devicecategory"),
    "country": (*BASIC_FEATURES, "country"),
    "all": tuple(FEATURES),
}


def regularization_path(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = DEFAULT_PERIODS,
    penalties: Sequence[float] = L2_PENALTIES,
) -> DataFrame:
    """Fit the nine-feature logistic model under several L2 penalties, and evaluate each."""
    variants = {
        str(step): LogisticOptions(l2_reg=l2) for step, l2 in enumerate(penalties, 1)
    }
    models, scores = _fit_and_score_variants(
        read_sessions(spark, data_dir), periods, variants
    )
    train_metrics = create_local_df(
        spark,
        [
            (step, variants[step].l2_reg, model.objective)
            for step, model in models.items()
        ],
        "model STRING, l2_reg DOUBLE, objective DOUBLE",
    )
    scores = checkpoint(scores)
    loss = expr(f"{MEAN_LOG_LOSS} AS eval_log_loss")
    return (
        train_metrics.join(scores.groupBy("model").agg(loss), "model", "left")
        .join(roc_auc(scores, ["model"]), "model", "left")
        .selectExpr(
            "BIGINT(model) AS step", "l2_reg", "objective", "eval_log_loss", "roc_auc"
        )
        .orderBy("step")
    )


def feature_group_gains(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Measure each feature group's ROC AUC gain over bounce and time on site, on the same rows."""
    variants = {
        name: LogisticOptions(features=features)
        for name, features in FEATURE_SETS.items()
    }
    models, scores = _fit_and_score_variants(
        read_sessions(spark, data_dir), periods, variants
    )
    train_metrics = create_local_df(
        spark,
        [
            (name, model.encoding.n_rows, model.objective)
            for name, model in models.items()
        ],
        "model STRING, n_train BIGINT, train_log_loss DOUBLE",
    )
    return train_metrics.join(roc_auc(scores, ["model"]), "model", "left").selectExpr(
        "model AS feature_set",
        "n_train",
        "coalesce(n_rows, 0) AS n_eval",
        "train_log_loss",
        "roc_auc",
        "roc_auc - max(IF(model = 'base', roc_auc, NULL)) OVER () AS auc_gain",
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    first_day: str = DEFAULT_PERIODS.train[0],
    months: Sequence[str] = BACKTEST_MONTHS,
) -> DataFrame:
    """Retrain `logistic_rich` on data available before each month, and test it on that month."""
    folds = build_monthly_folds(read_sessions(spark, data_dir), first_day, months)

    def evaluate_fold(month: str) -> tuple:
        training_set = build_training_set(folds[month].train)
        test_df = folds[month].test
        if training_set.has_both_classes:
            metrics = evaluate(
                MODELS["logistic_rich"].recipe.fit(training_set), test_df
            )
        else:
            metrics = test_df.selectExpr("count(*)", f"count_if({LABEL} = 1)", "NULL")
        return (
            month,
            training_set.encoding.n_rows,
            training_set.encoding.n_positive,
            *metrics.first()[:3],
        )

    return create_local_df(
        spark,
        run_concurrently(spark, [partial(evaluate_fold, month) for month in months]),
        """month STRING, n_train BIGINT, train_positive BIGINT, n_test BIGINT, test_positive BIGINT,
           roc_auc DOUBLE""",
    )


def _fit_and_score_variants(
    sessions: DataFrame, periods: Periods, variants: Mapping[str, LogisticOptions]
) -> tuple[dict[str, LogisticModel], DataFrame]:
    train_df, eval_df = materialize_splits(sessions, periods, ["train", "eval"])
    family = fit_logistic_family(build_training_set(train_df), variants)
    return family.models, with_score(family.log_odds(eval_df))
