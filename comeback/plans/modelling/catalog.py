"""Catalog of named models, and the `Experiment` that trains them on a data directory."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.visits import LABEL
from comeback.models.classifier import Classifier
from comeback.models.encoding import ModelInputs, TrainingSet
from comeback.models.store import FORMAT_VERSION, ModelCard, ModelStore
from comeback.models.training import ModelSpec
from comeback.operators.features import (
    DEFAULT_PERIODS,
    FEATURES,
    SESSION_ID,
    Periods,
    build_basic_features,
    build_session_features,
)
from comeback.operators.labels import build_buyer_labels
from comeback.sources import files
from comeback.sources.sessions import read_sessions, sessions_fingerprint
from comeback.sources.tables import UNTAGGED
from comeback.sources.workspace import get_shared_dir, stage_as_parquet


class NamedModel(NamedTuple):
    """A model's feature builder (given sessions, periods, splits and buyers) and training spec."""

    feature_rows: Callable[..., DataFrame]
    recipe: ModelSpec


MODELS = {
    "logistic_basic": NamedModel(build_basic_features, ModelSpec("logistic_reg")),
    "logistic_rich": NamedModel(build_session_features, ModelSpec("logistic_reg")),
    "boosted_forest": NamedModel(
        build_session_features,
        ModelSpec(
            "boosted_tree_classifier",
            l2_reg=0.1,
            num_parallel_tree=8,
            max_tree_depth=10,
        ),
    ),
    "boosted_trees": NamedModel(
        build_session_features, ModelSpec("boosted_tree_classifier", max_tree_depth=10)
    ),
    "neural_net": NamedModel(build_session_features, ModelSpec("neural_net")),
}

# Each model is expected to outperform the previous one.
MAIN_MODELS = ("logistic_basic", "logistic_rich", "boosted_forest")


def build_training_set(df: DataFrame) -> TrainingSet:
    """Build a training set, excluding IDs and other non-feature columns from the model inputs."""
    features = [name for name in FEATURES if name in df.columns]
    return TrainingSet.learn(df, LABEL, ModelInputs.from_columns(df, features))


def materialize_splits(
    sessions: DataFrame, periods: Periods, splits: Sequence[str]
) -> list[DataFrame]:
    """Materialize the label and nine features of each split for reuse across models."""
    features_df = stage_as_parquet(
        build_session_features(sessions, periods, splits).drop(SESSION_ID), ["split"]
    )
    return [features_df.filter(f"split = '{split}'") for split in splits]


class Experiment:
    """A data directory's sessions, the periods used to split them, and a model store.

    Without `model_dir`, models are stored under the shared directory, keyed by input fingerprint
    and periods, so a model is never reused on data it was not intended for.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        periods: Periods = DEFAULT_PERIODS,
    ):
        self.sessions = read_sessions(spark, data_dir)
        self.periods = periods
        fingerprint = sessions_fingerprint(spark, data_dir)
        specs = [named_model.recipe.describe() for named_model in MODELS.values()]
        self.identity = files.digest(fingerprint, periods, specs, FORMAT_VERSION)
        default_dir = f"{get_shared_dir(spark)}/comeback/models/{self.identity}"
        self.store = ModelStore(spark, model_dir or default_dir)

    @cached_property
    def buyers(self) -> DataFrame:
        """Return-buyer labels, built once and shared across all models and splits."""
        return build_buyer_labels(self.sessions)

    def rows(self, name: str, *splits: str) -> DataFrame:
        """Build a model's features for the given splits. Models not in `MODELS` get all nine."""
        build_features = (
            MODELS[name].feature_rows if name in MODELS else build_session_features
        )
        return build_features(self.sessions, self.periods, splits, self.buyers)

    def held_out_rows(self, name: str) -> DataFrame:
        """Return a stored model's evaluation split, or raise if it overlaps the training period."""
        card, (eval_start, eval_end) = self.store.card(name), self.periods.eval
        if card and eval_start <= card.period[1] and card.period[0] <= eval_end:
            raise ValueError(
                f"{name} was trained on {' to '.join(card.period)},"
                f" so it cannot be evaluated on {eval_start} to {eval_end}"
            )
        return self.rows(name, "eval")

    def train(
        self, name: str, features_df: DataFrame | None = None, **options: float
    ) -> Classifier:
        """Fit a named model with any option overrides, and overwrite it in the store.

        Pass `features_df` to reuse precomputed features.
        """
        spec = ModelSpec(**MODELS[name].recipe.describe() | options)
        features_df = (
            self.rows(name, "train")
            if features_df is None
            else features_df.filter("split = 'train'")
        )
        return self.keep(
            name, spec.fit(build_training_set(features_df)), spec.describe()
        )

    def keep(
        self,
        name: str,
        model: Classifier,
        options: Mapping[str, Any],
        tag: str = UNTAGGED,
    ) -> Classifier:
        """Save a model with a model card recording its options and training period."""
        return self.store.save(name, model, ModelCard(options, self.periods.train), tag)

    def model(self, name: str) -> Classifier:
        """Load a model from the store, or train it if it is missing and defined in `MODELS`."""
        if name in MODELS and not self.store.has(name):
            return self.train(name)
        return self.store.load(name)


def load_pinned_model(
    spark: SparkSession,
    job_dir: str,
    name: str,
    experiment_factory: Callable[[], Experiment],
) -> Classifier:
    """Load a job's pinned copy of a model, saved on first use and unaffected by retraining."""
    job_store = ModelStore(spark, f"{job_dir}/models")
    return (
        job_store.load(name)
        if job_store.has(name)
        else job_store.save(name, experiment_factory().model(name))
    )
