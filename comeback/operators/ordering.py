"""Exact ranks and running totals over groups that are too large for one task.

A window function sorts each group in a single task. Here the rows are first range-partitioned into
slices of roughly equal size; each slice is processed independently and then offset by the totals
of the preceding slices. Partition boundaries affect only load balancing, never the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from comeback.functions import exprs
from comeback.operators.joins import broadcast_if_small
from comeback.sources.workspace import checkpoint

_GROUP_PARTITION_CLAUSE = "PARTITION BY _group"
_PRECEDING_SLICES_WINDOW = f"{_GROUP_PARTITION_CLAUSE} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_range_slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `slice`.

    Slice IDs are non-decreasing in sort order. Spark resamples the range boundaries on each
    evaluation, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())


def with_slice_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], count_cols: Sequence[str]
) -> DataFrame:
    """Add `slice` and `earlier_<col>`, each count column's exclusive prefix sum within the slice.

    Uses `mapInArrow` because a window partitioned by slice would require a second full shuffle.
    """
    sorted_df = with_range_slice(df, order_by).sortWithinPartitions(*order_by)

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(count_cols, 0)
        for batch in batches:
            for col_name in count_cols:
                values = batch[col_name].to_numpy()
                prefix_sums = totals[col_name] + np.cumsum(values) - values
                batch = batch.append_column(
                    f"earlier_{col_name}", pa.array(prefix_sums)
                )
                totals[col_name] += values.sum()
            yield batch

    output_schema = sorted_df.selectExpr(
        "*", *(f"0L AS earlier_{c}" for c in count_cols)
    ).schema
    return sorted_df.mapInArrow(add_prefix_sums, output_schema)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group, and `group_size`.

    `order_by` should end with unique tiebreaker columns so that ties can be split across slices.
    """
    numbered = checkpoint(
        with_range_slice(df, [*group_cols, *order_by])
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumn("_serial", monotonically_increasing_id())
    ).withColumn("_group", _null_safe_group_key(group_cols))
    offsets = broadcast_if_small(
        numbered.groupBy("_group", "slice")
        .agg(*exprs("count(*) AS size", "min(_serial) AS first_serial"))
        .selectExpr(
            "_group",
            "slice",
            f"coalesce(sum(size) OVER ({_PRECEDING_SLICES_WINDOW}), 0) + 1 - first_serial AS _offset",
            f"sum(size) OVER ({_GROUP_PARTITION_CLAUSE}) AS group_size",
        )
    )
    ranked = numbered.join(offsets, ["_group", "slice"])
    return ranked.selectExpr(*df.columns, "_serial + _offset AS rank", "group_size")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add each count column's inclusive cumulative sum `running_<col>` and group sum `total_<col>`."""
    sliced = checkpoint(
        with_slice_prefix_sums(df, [*group_cols, *order_by], count_cols)
    )
    sliced = sliced.withColumn("_group", _null_safe_group_key(group_cols))
    offsets = (
        sliced.groupBy("_group", "slice")
        .agg(
            *exprs(*(f"sum({c}) AS {c}" for c in count_cols)),
            *exprs(*(f"min(earlier_{c}) AS others_{c}" for c in count_cols)),
        )
        .selectExpr(
            "_group",
            "slice",
            *(
                f"nvl(sum({c}) OVER ({_PRECEDING_SLICES_WINDOW}), 0) - others_{c} shift_{c}"
                for c in count_cols
            ),
            *(
                f"sum({c}) OVER ({_GROUP_PARTITION_CLAUSE}) AS total_{c}"
                for c in count_cols
            ),
        )
    )
    running_total_exprs = (
        f"shift_{c} + earlier_{c} + {c} AS running_{c}" for c in count_cols
    )
    joined = sliced.join(broadcast_if_small(offsets), ["_group", "slice"])
    return joined.selectExpr(
        *df.columns, *running_total_exprs, *(f"total_{c}" for c in count_cols)
    )


def _null_safe_group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return struct(*group_cols) if group_cols else lit(0)
