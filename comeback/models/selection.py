"""Model selection by ROC AUC on a validation set."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from comeback.models.classifier import Classifier
from comeback.models.encoding import TrainingSet
from comeback.models.evaluation import evaluate
from comeback.models.training import ModelSpec
from comeback.session import run_concurrently, create_local_df

_LEADERBOARD_SCHEMA = """
    candidate STRING, n_train BIGINT, n_eval BIGINT, roc_auc DOUBLE, place BIGINT, test_auc DOUBLE,
    status STRING, options STRING"""


@dataclass(frozen=True, eq=False)
class Trial:
    """A candidate's options and status, plus its model and validation metrics if it finished."""

    name: str
    options: Mapping[str, Any]
    status: str
    model: Classifier | None = None
    n_eval: int | None = None
    roc_auc: float | None = None


def rank_trials(trials: Iterable[Trial]) -> list[Trial]:
    """Sort finished trials first, then by descending ROC AUC with nulls last, then by name."""
    return sorted(
        trials,
        key=lambda t: (not t.model, t.roc_auc is None, -(t.roc_auc or 0), t.name),
    )


def run_trials(
    specs: Mapping[str, ModelSpec], training: TrainingSet, held_out: DataFrame
) -> list[Trial]:
    """Fit the model specs concurrently on the same training set and rank the results."""
    tasks = (partial(run_trial, *item, training, held_out) for item in specs.items())
    return rank_trials(run_concurrently(held_out.sparkSession, tasks))


def build_leaderboard(trials: Sequence[Trial], test_df: DataFrame) -> DataFrame:
    """Build a DataFrame from ranked trials.

    Only the best model is evaluated on the test set, so test data cannot influence selection.
    """
    test_auc = evaluate(trials[0].model, test_df).first().roc_auc
    rows = [
        (
            trial.name,
            trial.model and trial.model.encoding.n_rows,
            trial.n_eval,
            trial.roc_auc,
            trial.model and rank,
            test_auc if rank == 1 else None,
            trial.status,
            json.dumps(trial.options),
        )
        for rank, trial in enumerate(trials, 1)
    ]
    return create_local_df(test_df.sparkSession, rows, _LEADERBOARD_SCHEMA)


def run_trial(
    name: str, recipe: ModelSpec, training: TrainingSet, held_out: DataFrame
) -> Trial:
    """Fit a model spec and evaluate it on the validation set."""
    return measure(name, recipe.describe(), recipe.fit(training), held_out)


def measure(
    name: str, options: Mapping[str, Any], model: Classifier, validation_df: DataFrame
) -> Trial:
    """Evaluate a fitted model on the validation set."""
    metrics = evaluate(model, validation_df).first()
    return Trial(name, options, "finished", model, metrics.n_rows, metrics.roc_auc)
