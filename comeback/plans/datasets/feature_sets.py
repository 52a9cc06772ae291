"""Jobs that build, encode and profile feature sets."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions import exprs
from comeback.functions.visits import LABEL, VISIT_KEY
from comeback.models import one_hot
from comeback.models.encoding import ModelInputs, TrainingSet
from comeback.models.store import ModelStore
from comeback.operators import features, journeys, profiles
from comeback.operators.features import (
    DEFAULT_PERIODS,
    FEATURES,
    SESSION_ID,
    SPLITS,
    Periods,
)
from comeback.sources.sessions import read_sessions
from comeback.sources.tables import Table
from comeback.sources.workspace import checkpoint, resolve_output_dir


def first_visit_split(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Assign first visits to the training, evaluation and scoring periods."""
    visits = features.select_first_visits(read_sessions(spark, data_dir), periods)
    return visits.selectExpr("split", *VISIT_KEY, "date")


def basic_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Write the two-feature training and evaluation sets to the `basic_features` table."""
    features_df = features.build_basic_features(read_sessions(spark, data_dir), periods)
    output_path = resolve_output_dir(spark, "basic_features", output_dir)
    return Table(spark, f"{output_path}/basic_features").replace(
        features_df, partition_by=["split"]
    )


def checkout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest checkout step that each visit reached."""
    return features.visit_progress(read_sessions(spark, data_dir))


def session_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Write the nine-feature sets for all three periods to the `session_features` table."""
    features_df = features.build_session_features(
        read_sessions(spark, data_dir), periods
    )
    output_path = resolve_output_dir(spark, "session_features", output_dir)
    return Table(spark, f"{output_path}/session_features").replace(
        features_df, partition_by=["split"]
    )


def visitor_history_features(
    spark: SparkSession, data_dir: str, recent_days: int = 30
) -> DataFrame:
    """Build point-in-time visitor history features for each visit, avoiding data leakage."""
    return journeys.visit_history(read_sessions(spark, data_dir), recent_days)


def encode_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Fit a one-hot encoding on the training split, encode all rows, and sum each input per split.

    Saves the encoding as `encoding` and writes the sparse rows to the `encoded_rows` table.
    """
    output_path = resolve_output_dir(spark, "encode_features", output_dir)
    features_df = checkpoint(
        features.build_session_features(read_sessions(spark, data_dir), periods)
    )
    inputs = ModelInputs.from_columns(features_df, FEATURES)
    fitted_encoding = TrainingSet.learn(
        features_df.filter("split = 'train'"), LABEL, inputs
    ).encoding
    encoding = ModelStore(spark, output_path).save("encoding", fitted_encoding)
    encoded = Table(spark, f"{output_path}/encoded_rows").replace(
        one_hot.encode(encoding, features_df).selectExpr(
            "split", SESSION_ID, LABEL, "indices", "values"
        ),
        partition_by=["split"],
    )
    sums_by_index = (
        encoded.selectExpr(
            "split", "inline(arrays_zip(indices, values)) AS (index, value)"
        )
        .groupBy("index")
        .agg(
            *exprs(
                *(f"sum(value) FILTER (WHERE split = '{s}') AS {s}_sum" for s in SPLITS)
            )
        )
    )
    input_summary = (
        one_hot.build_input_dictionary(encoding)
        .join(sums_by_index, "index", "left")
        .drop("index")
    )
    return input_summary.fillna(0.0, [f"{split}_sum" for split in SPLITS])


def return_rate_by_feature(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute the return-buyer rate for each feature value in the training set."""
    train_df = features.build_session_features(
        read_sessions(spark, data_dir), periods, ["train"]
    )
    return profiles.return_rate_by_bucket(train_df)


def feature_drift(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Measure each feature's distribution drift relative to the training period."""
    return profiles.compute_feature_drift(
        features.build_session_features(read_sessions(spark, data_dir), periods)
    )
