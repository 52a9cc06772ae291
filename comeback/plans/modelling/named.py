"""Train, apply, query and explain any model by its name in the model store."""

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.functions.visits import LABEL, VISIT_KEY
from comeback.models import explanation
from comeback.models.boosting import BoostedModel
from comeback.models.classifier import Classifier
from comeback.models.encoding import ModelInputs, TrainingSet
from comeback.models.evaluation import MEAN_LOG_LOSS, evaluate, score_rows
from comeback.models.training import ModelSpec
from comeback.operators import targeting
from comeback.operators.features import (
    DEFAULT_PERIODS,
    FEATURES,
    DEDUP_FEATURES,
    SESSION_ID,
    Periods,
    build_scoring_features,
    build_session_features,
)
from comeback.operators.labels import build_buyer_labels
from comeback.operators.updates import UPDATE_VERSION_COLUMNS
from comeback.plans.modelling.catalog import Experiment, load_pinned_model
from comeback.plans.modelling.tuning import tune_model
from comeback.session import run_concurrently, create_local_df
from comeback.sources.inputs import read_input
from comeback.sources.sessions import read_sessions, sessions_fingerprint
from comeback.sources.tables import Table
from comeback.sources.visit_table import DELIVERIES_PER_BATCH, VisitTable
from comeback.sources.workspace import checkpoint, resolve_output_dir
from comeback.views import register_model_views

_BUYERS_BY_CHANNEL_SQL = f"""
    SELECT model, channelgrouping, count(*) AS n_rows,
           count_if({LABEL} = 1) AS n_positive,
           count_if(predicted_{LABEL} = 1) AS n_predicted,
           sum(predicted_{LABEL}_probs[0].prob) AS expected_buyers,
           max(predicted_{LABEL}_probs[0].prob) AS max_prob,
           roc_auc, model_quality
    FROM model_predictions JOIN model_evaluations USING (model)
    GROUP BY model, channelgrouping, roc_auc, model_quality"""


def train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    name: str = "custom",
    model_type: str = "logistic_reg",
    label: str = LABEL,
    features: Sequence[str] = tuple(FEATURES),
    options: str = "{}",
) -> DataFrame:
    """Train a model with the given type, features and options, then save, reload and evaluate it.

    `options` is a JSON object. `label` must be a 0/1 column of the dataset not in `features`.
    """
    spec = ModelSpec(model_type, **json.loads(options))
    if unknown := sorted({*features} - FEATURES.keys() | {label} - {LABEL, *FEATURES}):
        raise ValueError(
            f"Unknown columns {unknown}; the features are {list(FEATURES)}"
        )
    if label in features:
        raise ValueError(f"{label} cannot be both the label and a feature")
    experiment = Experiment(spark, data_dir, model_dir, periods)
    features_df = checkpoint(
        build_session_features(experiment.sessions, periods, ["train", "eval"])
    )
    train_df = features_df.filter("split = 'train'")
    eval_df = features_df.filter("split = 'eval'")
    training_set = TrainingSet.learn(
        train_df, label, ModelInputs.from_columns(features_df, features)
    )
    experiment.keep(name, spec.fit(training_set), spec.describe())

    model = experiment.store.load(name)
    card = experiment.store.card(name)
    summary = (
        *(name, model.model_type, *card.period, model.encoding.inputs.size),
        *(model.encoding.n_rows, model.encoding.n_positive),
        model.depth if isinstance(model, BoostedModel) else None,
        score_rows(model, train_df).selectExpr(MEAN_LOG_LOSS).first()[0],
        evaluate(model, eval_df).first().roc_auc,
    )
    return create_local_df(
        spark,
        [summary],
        """model STRING, model_type STRING, train_from STRING, train_to STRING, n_features BIGINT,
           n_rows BIGINT, n_positive BIGINT, max_depth BIGINT, log_loss DOUBLE, roc_auc DOUBLE""",
    )


def train_named_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and compare a logistic model on recent data, a shallow forest and a small network."""
    model_configs = {
        "recent_logistic": {
            "model_type": "logistic_reg",
            "features": [name for name in FEATURES if name != "source"],
            "periods": replace(DEFAULT_PERIODS, train=("20161101", "20170430")),
        },
        "shallow_forest": {
            "model_type": "BOOSTED_TREE_CLASSIFIER",
            "options": '{"l2_reg": 0.1, "num_parallel_tree": 2, "max_tree_depth": 4}',
        },
        "small_network": {
            "model_type": "neural_net",
            "options": '{"hidden_units": [8]}',
        },
    }
    train = partial(train_model, spark, data_dir, model_dir)
    runs = [
        partial(train, name=name, **config) for name, config in model_configs.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, runs))


def apply_named_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    name: str = "tuned",
    percent: float = targeting.TARGET_PERCENT,
) -> DataFrame:
    """Evaluate a stored model, score new visitors with it, and flag the top `percent` of them.

    Overwrites `evaluation`, `predictions`, `targets` (in rank order) and `lift`. If the `tuned`
    model is requested but missing, tuning runs first; any other model must already be stored.
    """
    experiment = Experiment(spark, data_dir, model_dir, periods)
    job_dir = resolve_output_dir(spark, "apply_named_model", output_dir)
    if name == "tuned" and not experiment.store.has(name):
        tune_model(spark, data_dir, job_dir, model_dir, periods)
    model = experiment.store.load(name)
    eval_df = experiment.held_out_rows(name)
    scoring_df = build_session_features(experiment.sessions, periods, ["score"]).drop(
        "split"
    )
    evaluation, predictions = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{job_dir}/evaluation")
            .replace(evaluate(model, eval_df))
            .first(),
            lambda: Table(spark, f"{job_dir}/predictions").replace(
                model.predict(scoring_df)
            ),
        ],
    )
    prediction_col = f"predicted_{model.encoding.label}"
    scores = predictions.selectExpr(
        *scoring_df.columns,
        f"{model.encoding.label} AS label",
        f"{prediction_col}_probs[0].prob AS score",
        f"{prediction_col} AS predicted",
    )
    ranked = targeting.rank_scores(scores, ties=[SESSION_ID, LABEL, *DEDUP_FEATURES])
    flagged = targeting.flag_top_percent(ranked, percent)
    visits = flagged.selectExpr(
        *scoring_df.columns, "score AS prob", "predicted", "score_rank", "targeted"
    )
    targets = visits.filter("targeted").orderBy("score_rank")
    run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{job_dir}/targets").replace(targets),
            lambda: Table(spark, f"{job_dir}/lift").replace(targeting.lift(flagged)),
        ],
    )
    auc = lit(evaluation.roc_auc).cast("double")
    quality = lit(evaluation.model_quality)
    return visits.withColumns({"eval_auc": auc, "model_quality": quality})


def query_model_views(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    names: Sequence[str] = ("logistic_rich", "boosted_forest"),
) -> DataFrame:
    """Query the stored models' SQL views for the expected number of return buyers per channel."""
    register_model_views(spark, data_dir, names, model_dir, periods)
    return spark.sql(_BUYERS_BY_CHANNEL_SQL)


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    name: str = "logistic_rich",
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
) -> DataFrame:
    """Incrementally refresh the `predictions` table, rescoring only the visits in each delivery.

    The job pins a copy of the model so that all predictions in the table come from the same one.
    """
    job_dir = resolve_output_dir(spark, "refresh_predictions", output_dir)
    table = VisitTable(spark, f"{job_dir}/predictions")
    config_tag = f"{name} {' '.join(periods.score)}"
    if table.base.exists() and config_tag not in table.base.sources():
        raise ValueError(f"{job_dir} holds the predictions of another model or period")
    model = load_pinned_model(
        spark, job_dir, name, partial(Experiment, spark, data_dir, model_dir, periods)
    )
    visits = build_scoring_features(read_sessions(spark, data_dir), periods)
    sources = [config_tag, sessions_fingerprint(spark, data_dir)]
    table.base.keep_up(sources, lambda _: model.score(visits))
    updates = read_input(spark, data_dir, "session_updates")
    table.apply(
        updates, deliveries_per_batch, partial(_rescore_updates, model, periods)
    )
    predictions = table.read().filter("prob IS NOT NULL")
    return predictions.selectExpr(
        *VISIT_KEY, *FEATURES, "update_id IS NOT NULL AS updated", "prob"
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute feature contributions to each new visitor's log-odds for the imported trees."""
    sessions = read_sessions(spark, data_dir)
    scoring_df, baseline = _prepare_explanation_inputs(
        sessions, periods, build_buyer_labels(sessions)
    )
    trees = read_input(spark, data_dir, "imported_trees")
    return explanation.explain_imported(scoring_df, trees, baseline)


def explain_stored_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    name: str = "boosted_forest",
) -> DataFrame:
    """Compute feature contributions to each new visitor's log-odds for a stored boosted model."""
    experiment = Experiment(spark, data_dir, model_dir, periods)
    scoring_df, baseline = _prepare_explanation_inputs(
        experiment.sessions, periods, experiment.buyers
    )
    return explanation.explain_boosted(
        scoring_df, name, experiment.model(name), baseline
    )


def _rescore_updates(
    model: Classifier, periods: Periods, updates: DataFrame
) -> DataFrame:
    """Return one scored row per update. A null `prob` is a tombstone for an ineligible visit."""
    updates = checkpoint(updates)
    scores = model.score(build_scoring_features(updates, periods))
    return updates.select(*UPDATE_VERSION_COLUMNS, *VISIT_KEY).join(
        scores, VISIT_KEY, "left"
    )


def _prepare_explanation_inputs(
    sessions: DataFrame, periods: Periods, buyers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    train_df, scoring_df = (
        build_session_features(sessions, periods, [split], buyers)
        for split in ("train", "score")
    )
    return scoring_df.drop("split"), explanation.compute_baseline_visit(train_df)
