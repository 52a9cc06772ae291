"""Readers for external model scores, shared by the jobs in this package."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.scores import valid_scores, with_outcome
from comeback.sources.inputs import read_input
from comeback.sources.sessions import read_sessions

BY_MODEL = ("model",)


def read_scores(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read valid scores, deduplicated by model and visit."""
    return valid_scores(read_input(spark, data_dir, "outside_scores"), *extra_columns)


def read_labeled_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read valid scores for known visitors and add the `label` column."""
    return with_outcome(
        read_scores(spark, data_dir, *extra_columns), read_sessions(spark, data_dir)
    )
