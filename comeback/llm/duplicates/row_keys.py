"""Clustering support for rows that may share an id but differ in content."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
)

from comeback.llm.selection import deduplicate_rows, find_duplicate_ids
from comeback.llm.staging import broadcast_if_small, materialize
from comeback.operators.joins import lookup_join


def content_digest(content_column: str) -> Column:
    """Return a SHA-256 digest, aliased as `variant`, that distinguishes rows sharing an id."""
    return unhex(sha2(to_json(array(content_column)), 256)).alias("variant")


def cluster_rows(
    df: DataFrame,
    id_column: str,
    content_column: str,
    cluster_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `cluster_fn`, which requires unique ids, to the distinct (id, content) pairs.

    `component_id` is the smallest id in a row's cluster, and `kept` flags one row with that id per
    cluster. If any id is duplicated, rows are clustered by surrogate key and the result also
    includes the `variant` digest.
    """
    df = df.filter(col(id_column).isNotNull())
    if not find_duplicate_ids(df, id_column).count():
        return cluster_fn(df).selectExpr("*", f"{id_column} = component_id AS kept")

    distinct_df = deduplicate_rows(df, id_column, content_column)
    keyed_df = materialize(
        distinct_df.withColumn("row_key", monotonically_increasing_id())
    )
    clustered_df = cluster_fn(
        keyed_df.selectExpr(f"row_key AS {id_column}", content_column)
    )
    key_mapping_df = keyed_df.select(
        "row_key", id_column, content_digest(content_column)
    )
    with_ids_df = materialize(
        clustered_df.withColumnRenamed(id_column, "row_key").join(
            key_mapping_df, "row_key"
        )
    )
    representative_col = F.min(struct(id_column, "variant", "row_key")).alias("head")
    representatives_df = broadcast_if_small(
        with_ids_df.groupBy("component_id").agg(representative_col)
    )
    return (
        lookup_join(with_ids_df, representatives_df, ["component_id"])
        .withColumn("component_id", col("head")[id_column])
        .selectExpr(*clustered_df.columns, "row_key = head.row_key AS kept", "variant")
    )
