"""Materialize intermediate results with a minimal memory and disk footprint."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from comeback.llm.arrays import SLICE_BYTES
from comeback.operators import joins
from comeback.sources import workspace

# Clean up shuffle files eagerly: they are never reused, but would remain until the next full GC.
# Tasks process small slices, so large Arrow batches would only waste JVM and Python worker memory.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 19 // 10),
}
_SMALL_INPUT_BYTES = 2 * 2**20


@contextmanager
def low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings for a write whose plan runs only once. Results are unaffected."""
    previous_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and stage it as Parquet in the shared workspace, to survive executor loss."""
    with low_footprint_conf(df.sparkSession):
        return workspace.stage_as_parquet(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Like `joins.broadcast_if_small`, for a DataFrame derived from staged tables of known size.

    If it comes from only a few small files, the broadcast hint is added without measuring it again.
    """
    is_small = joins.estimate_size_bytes(df) <= _SMALL_INPUT_BYTES
    return broadcast(df) if is_small else joins.broadcast_if_small(df)
