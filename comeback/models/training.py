"""Classifier training by model type name."""

from collections.abc import Callable
from dataclasses import fields
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from comeback.functions.visits import LABEL
from comeback.models.boosting import BoostedModel, BoostingOptions, fit_boosted
from comeback.models.classifier import Classifier
from comeback.models.encoding import ModelInputs, TrainingSet
from comeback.models.logistic import LogisticModel, LogisticOptions, fit_logistic
from comeback.models.neural import NeuralModel, NeuralOptions, fit_neural


class ModelFamily(NamedTuple):
    """A model class, its options class and its fit function."""

    model: type[Classifier]
    options: type
    fit: Callable[[TrainingSet, Any], Classifier]


FAMILIES = {
    family.model.model_type: family
    for family in (
        ModelFamily(LogisticModel, LogisticOptions, fit_logistic),
        ModelFamily(BoostedModel, BoostingOptions, fit_boosted),
        ModelFamily(NeuralModel, NeuralOptions, fit_neural),
    )
}


class ModelSpec:
    """A model type and options, validated before any data is read. Names are case-insensitive."""

    def __init__(self, model_type: str, **options: Any):
        self.model_type = model_type.lower()
        if self.model_type not in FAMILIES:
            raise ValueError(
                f"Unknown model type {model_type!r}; choose from {sorted(FAMILIES)}"
            )
        self._family = FAMILIES[self.model_type]
        normalized = {name.lower(): value for name, value in options.items()}
        valid_names = [field.name for field in fields(self._family.options)]
        if unknown := sorted(normalized.keys() - valid_names):
            raise ValueError(
                f"{self.model_type} has no options {unknown}; it takes {valid_names}"
            )
        self.options = self._family.options(**normalized)

    def fit(self, training: TrainingSet) -> Classifier:
        """Fit a model. Raises `ValueError` unless the training set contains both classes."""
        return self._family.fit(training, self.options)

    def describe(self) -> dict[str, Any]:
        """Return the model type and all options, including defaults."""
        return {"model_type": self.model_type, **vars(self.options)}


def train(
    df: DataFrame, model_type: str, label: str = LABEL, **options: Any
) -> Classifier:
    """Train a classifier for a 0/1 label. All other columns are features, so drop IDs first."""
    spec = ModelSpec(model_type, **options)
    inputs = ModelInputs.from_columns(df, df.drop(label).columns)
    return spec.fit(TrainingSet.learn(df, label, inputs))
