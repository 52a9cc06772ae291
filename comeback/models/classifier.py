"""Base class for trained classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from comeback.functions import quote_identifier
from comeback.functions.metrics import predicted_class, sigmoid
from comeback.models.encoding import FeatureEncoding


class Classifier(ABC):
    """A fitted binary classifier and its feature encoding."""

    model_type: ClassVar[str]
    encoding: FeatureEncoding

    @abstractmethod
    def log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log-odds of label 1 to a batch or streaming DataFrame. No label is required."""

    @abstractmethod
    def save(self, path: str) -> dict[str, Any]:
        """Write large artifacts to a new directory and return the rest as serializable values."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, saved: Mapping[str, Any]) -> Self:
        """Load a model from the artifacts at `path` and the values returned by `save`."""

    def score(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add the probability of label 1."""
        return self.log_odds(df, output_col).withColumn(
            output_col, expr(sigmoid(quote_identifier(output_col)))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_<label>` and `predicted_<label>_probs`, which lists label 1 first."""
        prediction_col = f"predicted_{self.encoding.label}"
        prob_structs = (
            "struct(1L AS label, _prob AS prob), struct(0L AS label, 1 - _prob AS prob)"
        )
        return self.score(df, "_prob").selectExpr(
            "* EXCEPT (_prob)",
            f"{predicted_class('_prob')} AS {quote_identifier(prediction_col)}",
            f"array({prob_structs}) AS {quote_identifier(prediction_col + '_probs')}",
        )
