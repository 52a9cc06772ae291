"""Approximate reports on the session table, cheap enough to run often."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import estimates
from comeback.sources.sessions import read_sessions


def approx_rolling_conversion(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct visitors and purchasers over a trailing window for each day."""
    return estimates.estimate_rolling_conversion(read_sessions(spark, data_dir), days)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of first-visit time on site and page views for buyers and non-buyers."""
    return estimates.estimate_engagement_quantiles(read_sessions(spark, data_dir))


def approx_shared_visitor_ids(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find heavy-hitter visitor IDs whose session counts suggest shared kiosks or bots."""
    return estimates.find_frequent_visitor_ids(read_sessions(spark, data_dir), one_in)
