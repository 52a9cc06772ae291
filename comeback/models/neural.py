"""A feed-forward neural network, trained by MLlib on one dense value per input."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from comeback.models.classifier import Classifier
from comeback.models.encoding import FeatureEncoding, TrainingSet


@dataclass(frozen=True)
class NeuralOptions:
    """Network hyperparameters. `hidden_units` gives the width of each hidden sigmoid layer."""

    hidden_units: tuple[int, ...] = (8,)
    max_iterations: int = 40
    seed: int = 42

    def __post_init__(self):
        if not self.hidden_units or min(*self.hidden_units, self.max_iterations) < 1:
            raise ValueError(
                "hidden_units and max_iterations must be given and positive"
            )


@dataclass(frozen=True)
class NeuralModel(Classifier):
    """A network over standardized numeric features and target-encoded categorical features."""

    model_type: ClassVar[str] = "neural_net"
    encoding: FeatureEncoding
    network: MultilayerPerceptronClassificationModel

    def log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        predictions_df = self.network.transform(_with_feature_vector(df, self.encoding))
        logits = vector_to_array(col("_outputs"))
        return predictions_df.withColumn(output_col, logits[1] - logits[0]).drop(
            "_vector", "_outputs"
        )

    def save(self, path: str) -> dict[str, Any]:
        self.network.save(f"{path}/network")
        return {"encoding": self.encoding.save(path)}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: Mapping[str, Any]) -> Self:
        network = MultilayerPerceptronClassificationModel.load(f"{path}/network")
        return cls(FeatureEncoding.load(spark, path, metadata["encoding"]), network)


def fit_neural(training: TrainingSet, options: NeuralOptions) -> NeuralModel:
    """Fit the network on unaggregated rows, as MLlib's trainer does not support sample weights."""
    training.require_both_classes()
    encoding = training.encoding
    trainer = MultilayerPerceptronClassifier(
        layers=[encoding.inputs.size, *options.hidden_units, 2],
        maxIter=options.max_iterations,
        seed=options.seed,
        blockSize=1024,
        featuresCol="_vector",
        labelCol=encoding.label,
        probabilityCol="",
        predictionCol="",
        rawPredictionCol="_outputs",
    )
    train_df = _with_feature_vector(training.rows, encoding).select(
        "_vector", encoding.label
    )
    return NeuralModel(encoding, trainer.fit(train_df))


def _with_feature_vector(df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Add the `_vector` column. `asinh` compresses long numeric tails to avoid saturating units."""
    inputs = encoding.inputs
    feature_exprs = [
        *(f"asinh({value})" for value in encoding.standardized_numbers()),
        *(f"coalesce({column}, 0)" for column in inputs.value_columns),
    ]
    encoded_df = encoding.with_level_values(inputs.read(df), encoding.level_evidence())
    vector = array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    return inputs.discard(encoded_df.withColumn("_vector", vector))
