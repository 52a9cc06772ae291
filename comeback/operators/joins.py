"""Helpers for skew-tolerant joins and size-aware broadcasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from comeback.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
_AUTOMATIC_BROADCAST_BYTES = 10 * 2**20
_MIN_VALUE_BYTES = 8

# A conservative (high) estimate of row size that works for any schema.
ROW_BYTES_EXPR = "octet_length(to_json(struct(*)))"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream step relies on the join's partitioning. A join adjacent to a
    `groupBy` on the same key meets neither condition, so a hot key such as a shared kiosk id silently
    stays in one task. Adding the key's hash to the join keys gives the join its own partitioning.

    The keys must have the same types on both sides. Spark still broadcasts a small lookup table.
    """
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its measured size is small enough.

    Without the hint, Spark only discovers that an aggregate of a large input is small after it has
    also shuffled the other side of the join. A DataFrame that Spark already estimates to be small
    is returned unchanged.
    """
    if estimate_size_bytes(df) <= _AUTOMATIC_BROADCAST_BYTES:
        return df
    df = checkpoint(df)
    if df.count() * len(df.columns) * _MIN_VALUE_BYTES > MAX_BROADCAST_BYTES:
        return df
    size_bytes = df.selectExpr(f"sum({ROW_BYTES_EXPR})").first()[0]
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def materialize_for_joins(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that executors can reuse it across joins.

    A broadcast lasts for only one action, so each later action would fetch all the data again.
    A DataFrame that Spark already estimates to be small is returned unchanged.
    """
    return (
        df if estimate_size_bytes(df) <= _AUTOMATIC_BROADCAST_BYTES else checkpoint(df)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
