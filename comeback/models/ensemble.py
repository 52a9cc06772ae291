"""Soft-voting ensemble of classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from comeback.functions.metrics import log_loss, log_sum_exp
from comeback.models.classifier import Classifier
from comeback.models.encoding import FeatureEncoding
from comeback.models.training import FAMILIES


@dataclass(frozen=True)
class Ensemble(Classifier):
    """Averages the probabilities of its members, which are non-ensemble models of the same label."""

    model_type: ClassVar[str] = "ensemble"
    members: Sequence[Classifier]

    @property
    def encoding(self) -> FeatureEncoding:
        return self.members[0].encoding

    def log_odds(self, df: DataFrame, output_column: str) -> DataFrame:
        member_columns = [f"_vote_{index}" for index in range(len(self.members))]
        for member, column in zip(self.members, member_columns, strict=True):
            df = member.log_odds(df, column)
        log_positive, log_negative = (
            log_sum_exp([f"-{log_loss(column, label)}" for column in member_columns])
            for label in "10"
        )
        return df.withColumn(
            output_column, expr(f"{log_positive} - {log_negative}")
        ).drop(*member_columns)

    def save(self, path: str) -> dict[str, Any]:
        indexed_members = enumerate(self.members)
        return {
            "members": [
                (m.model_type, m.save(f"{path}/member_{i}")) for i, m in indexed_members
            ]
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: Mapping[str, Any]) -> Self:
        return cls(
            [
                FAMILIES[model_type].model.load(
                    spark, f"{path}/member_{index}", member_metadata
                )
                for index, (model_type, member_metadata) in enumerate(
                    metadata["members"]
                )
            ]
        )
