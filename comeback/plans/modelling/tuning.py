"""Hyperparameter tuning and model selection jobs."""

import time

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.visits import LABEL
from comeback.models.encoding import ModelInputs
from comeback.models.search import search
from comeback.models.selection import build_leaderboard, run_trials
from comeback.models.training import ModelSpec
from comeback.operators.features import (
    DEFAULT_PERIODS,
    NUMERIC_FEATURES,
    PROGRESS,
    SPLITS,
    TEXT_FEATURES,
    Periods,
)
from comeback.plans.modelling.catalog import (
    Experiment,
    materialize_splits,
    build_training_set,
)
from comeback.sources.tables import Table
from comeback.sources.workspace import resolve_output_dir

CANDIDATES = {
    "logistic": ModelSpec("logistic_reg"),
    "logistic_l2": ModelSpec("logistic_reg", l2_reg=0.0003),
    "neural_net": ModelSpec("neural_net"),
    "trees_3": ModelSpec("boosted_tree_classifier", max_tree_depth=3),
    "trees_6": ModelSpec("boosted_tree_classifier", max_tree_depth=6),
    "trees_10": ModelSpec("boosted_tree_classifier", max_tree_depth=10),
}

# Use raw features, or log-transform long-tailed ones and treat progress as categorical, either
# alone or crossed with device.
_TEXT_INPUTS = {name: name for name in TEXT_FEATURES}
_LOG_INPUTS = {
    name: f"ln(1 + abs({name}))" for name in ("bounces", "time_on_site", "pageviews")
}
FEATURE_TRANSFORMS = {
    "raw": ModelInputs({name: name for name in NUMERIC_FEATURES}, _TEXT_INPUTS),
    "logarithms": ModelInputs(_LOG_INPUTS, _TEXT_INPUTS | {PROGRESS: PROGRESS}),
    "crossed": ModelInputs(
        _LOG_INPUTS,
        _TEXT_INPUTS
        | {"progress_on_device": f"concat_ws('/', {PROGRESS}, devicecategory)"},
    ),
}
PROBE_SPEC = ModelSpec("logistic_reg", l2_reg=0.001)
CANDIDATE_SEQUENCES = (
    {
        f"logistic_{l2}": ModelSpec("logistic_reg", l2_reg=l2)
        for l2 in (0.0003, 0.0001, 0.00003)
    },
    {
        "trees_3": CANDIDATES["trees_3"],
        "forest_6": ModelSpec(
            "boosted_tree_classifier", num_parallel_tree=8, max_tree_depth=6
        ),
    },
    {"neural_net": CANDIDATES["neural_net"]},
)


def tune_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Fit six candidates on the same rows, and store the one with the best ROC AUC as `tuned`.

    Overwrites the table `leaderboard`, which also records each candidate's options.
    """
    experiment = Experiment(spark, data_dir, model_dir, periods)
    train_df, eval_df, test_df = materialize_splits(
        experiment.sessions, periods, SPLITS
    )
    trials = run_trials(CANDIDATES, build_training_set(train_df), eval_df)
    experiment.keep("tuned", trials[0].model, trials[0].options)
    leaderboard = Table(
        spark, f"{resolve_output_dir(spark, 'tune_model', output_dir)}/leaderboard"
    )
    return leaderboard.replace(build_leaderboard(trials, test_df)).drop(
        "status", "options"
    )


def automatic_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    budget_seconds: float = 600.0,
) -> DataFrame:
    """Search feature transforms, model types and ensembles, and store the best as `searched`.

    All training ends within the time budget. Overwrites the table `leaderboard` with every planned
    candidate and its status; the job fails if no candidate completes.
    """
    deadline = time.monotonic() + budget_seconds
    experiment = Experiment(spark, data_dir, model_dir, periods)
    train_df, eval_df, test_df = materialize_splits(
        experiment.sessions, periods, SPLITS
    )
    trials = search(
        train_df,
        eval_df,
        LABEL,
        FEATURE_TRANSFORMS,
        PROBE_SPEC,
        CANDIDATE_SEQUENCES,
        deadline,
    )
    experiment.keep("searched", trials[0].model, trials[0].options)
    job_dir = resolve_output_dir(spark, "automatic_model_search", output_dir)
    return Table(spark, f"{job_dir}/leaderboard").replace(
        build_leaderboard(trials, test_df)
    )
