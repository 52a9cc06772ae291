"""Compute global token offsets across partitions without shuffling their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast


def with_global_start(df: DataFrame) -> DataFrame:
    """Add `global_start`, the total number of tokens in all preceding rows.

    Expects rows materialized by a first pass with `part` (partition id), `local_start` (token
    offset within the partition) and `n_ids`. This second pass takes a prefix sum of the partition
    totals, so only one row per partition is broadcast, regardless of partition size.
    """
    partition_totals_df = df.groupBy("part").agg(F.sum("n_ids").alias("total"))
    partition_offsets_df = partition_totals_df.selectExpr(
        "part", "sum(total) OVER (ORDER BY part) - total AS base"
    )
    joined_df = df.join(broadcast(partition_offsets_df), "part")
    return joined_df.selectExpr("* EXCEPT (base)", "base + local_start AS global_start")
