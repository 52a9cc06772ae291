"""Search over feature preprocessing, model types and ensembles within a time budget."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from comeback.models.classifier import Classifier
from comeback.models.encoding import ModelInputs, TrainingSet
from comeback.models.ensemble import Ensemble
from comeback.models.selection import Trial, measure, rank_trials
from comeback.models.training import ModelSpec
from comeback.session import run_concurrently, run_with_deadline

# Named specs of one model type, ordered from most conservative to most aggressive.
CandidateSequence = Mapping[str, ModelSpec]


def search(
    train_df: DataFrame,
    validation_df: DataFrame,
    label: str,
    feature_sets: Mapping[str, ModelInputs],
    probe_spec: ModelSpec,
    sequences: Sequence[CandidateSequence],
    deadline: float,
) -> list[Trial]:
    """Return all planned trials, ranked: `finished`, `cancelled` at the deadline, or `skipped`.

    A cheap probe model is fitted on every feature set, within half the time budget, to select the
    best set (or the first, if no probe finishes). Using that set, each candidate sequence is tried
    in order until it stops improving, and the sequences' best models are then averaged. No fit
    runs past the `time.monotonic` deadline. Raises `ValueError` if none finishes.
    """
    spark = train_df.sparkSession
    probe_deadline = (time.monotonic() + deadline) / 2
    training_sets = {}

    def run_candidate(
        name: str,
        options: Mapping[str, Any],
        fit: Callable[[], Classifier] | None,
        trial_deadline: float,
    ) -> Trial:
        if fit is None or time.monotonic() >= trial_deadline:
            return Trial(name, options, "skipped")
        result = run_with_deadline(
            spark, trial_deadline, lambda: measure(name, options, fit(), validation_df)
        )
        return result or Trial(name, options, "cancelled")

    def fit_model(feature_set: str, spec: ModelSpec) -> Classifier:
        if feature_set not in training_sets:
            training_sets[feature_set] = TrainingSet.learn(
                train_df, label, feature_sets[feature_set]
            )
        return spec.fit(training_sets[feature_set])

    def run_probe(name: str) -> Trial:
        return run_candidate(
            f"{name}/probe",
            probe_spec.describe(),
            partial(fit_model, name, probe_spec),
            probe_deadline,
        )

    probe_trials = run_concurrently(
        spark, [partial(run_probe, name) for name in feature_sets]
    )
    best_probe = rank_trials(probe_trials)[0]
    selected_set = list(feature_sets)[
        probe_trials.index(best_probe) if best_probe.model else 0
    ]

    def run_sequence(sequence: CandidateSequence) -> list[Trial]:
        results, is_improving = [], True
        for name, spec in sequence.items():
            fit = partial(fit_model, selected_set, spec) if is_improving else None
            results.append(
                run_candidate(f"{selected_set}/{name}", spec.describe(), fit, deadline)
            )
            is_improving = rank_trials(results)[0] is results[-1]
        return rank_trials(results)

    sequence_results = run_concurrently(
        spark, [partial(run_sequence, sequence) for sequence in sequences]
    )
    best_trials = rank_trials(
        results[0] for results in sequence_results if results[0].model
    )

    def run_ensemble(size: int) -> Trial:
        members = best_trials[:size] if len(best_trials) >= size else []
        options = {
            "model_type": Ensemble.model_type,
            "members": [trial.name for trial in members],
        }
        fit = partial(Ensemble, [trial.model for trial in members]) if members else None
        return run_candidate(f"ensemble_of_{size}", options, fit, deadline)

    ensemble_trials = run_concurrently(
        spark, [partial(run_ensemble, size) for size in range(2, len(sequences) + 1)]
    )
    trials = rank_trials(
        [
            *probe_trials,
            *(trial for results in sequence_results for trial in results),
            *ensemble_trials,
        ]
    )
    if not trials[0].model:
        raise ValueError("No candidate could be fitted within the time budget")
    return trials
