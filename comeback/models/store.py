"""Storage for named models on a shared file system."""

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import SparkSession

from comeback.models.classifier import Classifier
from comeback.models.encoding import FeatureEncoding
from comeback.models.ensemble import Ensemble
from comeback.models.training import FAMILIES
from comeback.sources import files
from comeback.sources.tables import UNTAGGED, VersionedDirectory

# Increment whenever models saved by an earlier release can no longer be read.
FORMAT_VERSION = 3

Model = TypeVar("Model", bound=Classifier | FeatureEncoding)

_MODEL_CLASSES = {
    model_class.model_type: model_class
    for model_class in (
        *(family.model for family in FAMILIES.values()),
        Ensemble,
        FeatureEncoding,
    )
}


class ModelCard(NamedTuple):
    """Training metadata: the model type, all options, and the first and last training date."""

    options: Mapping[str, Any]
    period: Sequence[str]


class ModelStore:
    """A directory of named models, created on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folder(self, name: str) -> VersionedDirectory:
        """Where a model lives. Dots in its name separate namespaces, as in `shop.returns`."""
        if not re.fullmatch(r"[\w-]+(\.[\w-]+)*", name):
            raise ValueError(f"{name!r} is not a model name of words joined by dots")
        return VersionedDirectory(self.spark, f"{self.root}/{name.replace('.', '/')}")

    def save(
        self,
        name: str,
        model: Model,
        card: ModelCard | None = None,
        tag: str = UNTAGGED,
    ) -> Model:
        """Atomically replace the model with this name and return it reloaded from storage."""
        with self.folder(name).new_version(tag=tag) as path:
            metadata = {
                "format": FORMAT_VERSION,
                "type": model.model_type,
                "model": model.save(path),
            }
            files.write_text(self.spark, f"{path}/model.json", json.dumps(metadata))
            files.write_text(
                self.spark, f"{path}/card.json", json.dumps(card and card._asdict())
            )
        return self._read(path)

    def has(self, name: str) -> bool:
        """Return whether a model was ever saved under this name."""
        return self.folder(name).exists()

    def load(self, name: str) -> Classifier | FeatureEncoding:
        """Load the latest model saved under this name."""
        return self._read(self._latest(name))

    def card(self, name: str) -> ModelCard | None:
        """Return the model card saved with the model, if any."""
        card_data = json.loads(
            files.read_text(self.spark, f"{self._latest(name)}/card.json")
        )
        return card_data and ModelCard(**card_data)

    def _latest(self, name: str) -> str:
        versions = self.folder(name).current()
        if not versions:
            raise FileNotFoundError(f"No model named {name!r} in {self.root}")
        return versions[0].path

    def _read(self, path: str) -> Classifier | FeatureEncoding:
        metadata = json.loads(files.read_text(self.spark, f"{path}/model.json"))
        if metadata.get("format") != FORMAT_VERSION:
            raise ValueError(
                f"The model in {path} is not in format {FORMAT_VERSION}; train it again"
            )
        return _MODEL_CLASSES[metadata["type"]].load(
            self.spark, path, metadata["model"]
        )
