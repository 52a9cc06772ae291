"""Batch scoring jobs. Named models are loaded from `model_dir`, or trained if missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from comeback.functions.visits import HAS_VISIT_KEY, LABEL
from comeback.models import imported
from comeback.models.evaluation import score_rows
from comeback.operators import targeting
from comeback.operators.features import (
    DEFAULT_PERIODS,
    FEATURES,
    SESSION_ID,
    Periods,
    extract_visit_features,
)
from comeback.operators.scores import with_agreement
from comeback.plans.modelling.catalog import Experiment
from comeback.session import run_concurrently
from comeback.sources.inputs import read_input
from comeback.sources.sessions import read_sessions
from comeback.sources.tables import Table
from comeback.sources.workspace import resolve_output_dir


def predict_logistic_rich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Predict new visitors' return purchases with `logistic_rich`, and write `predictions`."""
    return _predict_and_store(
        Experiment(spark, data_dir, model_dir, periods), "logistic_rich", output_dir
    )


def predict_boosted_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Predict new visitors' return purchases with `boosted_forest`, and write `predictions`."""
    return _predict_and_store(
        Experiment(spark, data_dir, model_dir, periods), "boosted_forest", output_dir
    )


def compare_stored_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    model_a: str = "logistic_rich",
    model_b: str = "boosted_forest",
) -> DataFrame:
    """Compare two stored models' predicted probabilities for the scoring period's new visitors."""
    experiment = Experiment(spark, data_dir, model_dir, periods)
    scoring_df = experiment.rows("logistic_rich", "score")
    scores = experiment.model(model_b).score(
        experiment.model(model_a).score(scoring_df, "prob_a"), "prob_b"
    )
    return with_agreement(scores.selectExpr(SESSION_ID, LABEL, "prob_a", "prob_b"))


def target_new_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    percent: float = targeting.TARGET_PERCENT,
) -> DataFrame:
    """Rank the scoring period's first visits with `logistic_rich`, and flag the top `percent`.

    Overwrites the tables `targets`, whose files are in rank order, and `lift`.
    """
    experiment = Experiment(spark, data_dir, model_dir, periods)
    scores = score_rows(
        experiment.model("logistic_rich"),
        experiment.rows("logistic_rich", "score"),
        SESSION_ID,
    )
    flagged = targeting.flag_top_percent(
        targeting.rank_scores(scores, ties=[SESSION_ID]), percent
    )
    visits = flagged.selectExpr(
        SESSION_ID, f"label AS {LABEL}", "score AS prob", "score_rank", "targeted"
    )
    targets = visits.filter("targeted").orderBy("score_rank")
    job_dir = resolve_output_dir(spark, "target_new_visitors", output_dir)
    run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{job_dir}/targets").replace(targets),
            lambda: Table(spark, f"{job_dir}/lift").replace(targeting.lift(flagged)),
        ],
    )
    return visits


def score_imported_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all first visits with the linear and neural models in `imported_networks`."""
    networks = read_input(spark, data_dir, "imported_networks")
    return imported.score_visits(
        _read_keyed_visit_features(spark, data_dir), networks, imported.DenseNetwork
    )


def score_imported_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all first visits with the tree ensembles in `imported_trees`."""
    trees = read_input(spark, data_dir, "imported_trees")
    return imported.score_visits(
        _read_keyed_visit_features(spark, data_dir), trees, imported.TreeEnsemble
    )


def _read_keyed_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_visit_features(read_sessions(spark, data_dir).filter(HAS_VISIT_KEY))


def _predict_and_store(
    experiment: Experiment, name: str, output_dir: str | None
) -> DataFrame:
    """Write predictions with nested probabilities; return them flattened, positive class first."""
    spark = experiment.sessions.sparkSession
    prediction_col = f"predicted_{LABEL}"
    predictions = experiment.model(name).predict(
        experiment.rows(name, "score").drop("split")
    )
    job_dir = resolve_output_dir(spark, f"predict_{name}", output_dir)
    stored_predictions = Table(spark, f"{job_dir}/predictions").replace(predictions)
    flattened = stored_predictions.selectExpr(
        SESSION_ID,
        LABEL,
        *FEATURES,
        prediction_col,
        f"{prediction_col}_probs[0].prob AS prob_1",
        f"{prediction_col}_probs[1].prob AS prob_0",
    )
    # Sorting by class alone would skew nearly all rows into a single partition.
    return flattened.orderBy(desc(prediction_col), desc("prob_1"), SESSION_ID)
