"""Connected components, computed locally within a tile or distributed over an edge DataFrame."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from comeback.llm.staging import broadcast_if_small, materialize
from comeback.operators.joins import lookup_join

_ID_ORDERED_STEPS = 2


class UnionFind:
    """Track the smallest id connected to each row of a tile.

    A tile emits these roots instead of its matching pairs, which limits output to one edge per row.
    """

    def __init__(self, ids: np.ndarray):
        self.roots = ids.copy()

    def join(
        self, row_indices: np.ndarray, col_indices: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Merge components using an adjacency matrix. The indices map its axes to tile rows."""
        for i in np.flatnonzero(adjacency.any(axis=1)):
            linked_roots = np.append(
                self.roots[col_indices[adjacency[i]]], self.roots[row_indices[i]]
            )
            if len(roots_to_merge := linked_roots[linked_roots != linked_roots.min()]):
                self.roots[np.isin(self.roots, roots_to_merge)] = linked_roots.min()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each linked `node` of the (`node`, `root`) edges with its `component`'s smallest id.

    Each iteration contracts every node into its lowest-ranked neighbour (itself included) and drops
    self-loops. The first iterations rank by id, which collapses star graphs immediately. Later ones
    rank by a new hash each time, so even long chains shrink by a constant factor (Bögeholz, Brand
    and Todor, 2020). Neighbours are only aggregated, never collected, so any node degree is safe.
    """
    edges_df = edges_df.selectExpr("node AS a", "root AS b").filter("a != b")
    mappings = []
    for step in count():
        rank_template = (
            "{}"
            if step < _ID_ORDERED_STEPS
            else f"struct(xxhash64({{0}}, {step}), {{0}})"
        )
        endpoints_df = edges_df.selectExpr("explode(array(a, b)) AS node", "a", "b")
        neighbours_df = endpoints_df.selectExpr("node", "explode(array(a, b)) AS near")
        target_col = expr(f"min_by(near, {rank_template.format('near')}) AS target")
        mappings.append(materialize(neighbours_df.groupBy("node").agg(target_col)))
        contracted_df = _relabel_endpoint(
            _relabel_endpoint(edges_df, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        edges_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if edges_df.isEmpty():
            break

    # A contracted node's id can still label a different group, so qualify labels with their step.
    labels_df = mappings[-1].selectExpr(
        "node", f"struct(target, {len(mappings)} AS step) AS group"
    )
    for step, mapping_df in reversed(list(enumerate(mappings[:-1], 1))):
        target_labels_df = broadcast_if_small(
            labels_df.withColumnRenamed("node", "target")
        )
        group_expr = f"coalesce(group, struct(target, {step} AS step)) AS group"
        labels_df = materialize(
            lookup_join(mapping_df, target_labels_df, ["target"]).selectExpr(
                "node", group_expr
            )
        )
    min_ids_df = broadcast_if_small(
        labels_df.groupBy("group").agg(F.min("node").alias("component"))
    )
    return materialize(
        lookup_join(labels_df, min_ids_df, ["group"], "inner").select(
            "node", "component"
        )
    )


def _relabel_endpoint(
    edges_df: DataFrame, endpoint: str, mapping_df: DataFrame
) -> DataFrame:
    targets_df = broadcast_if_small(mapping_df.withColumnRenamed("node", endpoint))
    return (
        lookup_join(edges_df, targets_df, [endpoint], "inner")
        .drop(endpoint)
        .withColumnRenamed("target", endpoint)
    )
