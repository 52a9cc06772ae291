"""Near-duplicate embedding detection by exact range join, with no false negatives."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from comeback.functions import exprs
from comeback.llm.duplicates.cells import assign_cells, to_scaled_matrix
from comeback.llm.duplicates.components import UnionFind, connected_components
from comeback.llm.duplicates.row_keys import cluster_rows
from comeback.llm.inputs import repartition_if_small
from comeback.llm.staging import broadcast_if_small, materialize
from comeback.operators.joins import lookup_join

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(x) < DOUBLE('inf'), FALSE))"
    " AND exists(embedding, x -> x != 0)"
)
_EMBEDDING_DIGEST = (
    "struct(xxhash64(embedding) AS a, xxhash64(1, reverse(embedding)) AS b)"
)
_RESIDENT, _NEIGHBOUR, _VISITOR = range(3)
_MATMUL_BATCH_ROWS = 256
_EDGE_SCHEMA = "node BIGINT, root BIGINT, n_links BIGINT"


def cluster_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    chunk_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links` and `component_id`.

    `n_links` counts the other vectors with a cosine similarity of at least `threshold`, and
    `component_id` is the smallest id in the vector's connected component.

    Exact duplicates are collapsed before comparison. One pivot is used per `chunk_rows / 2` vectors,
    up to `max_pivots`. Cells of any size are searched in tiles of about `chunk_rows` indexed vectors
    and four times as many query vectors. Tiles emit counts and a spanning forest, never all pairs.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, match
    nothing. Vectors of different lengths never match. Rows with a null id are dropped. Rows with
    the same id and vector are deduplicated; different vectors that share an id each get a row.
    Empty input gives empty output, and other columns are ignored.
    """
    return mark_duplicate_vectors(vectors_df, threshold, chunk_rows, max_pivots).drop(
        "kept"
    )


def mark_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    chunk_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Return the `cluster_vectors` output, with `kept` flagging one smallest-id row per cluster."""
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    df = vectors_df.selectExpr("BIGINT(vec_id) AS vec_id", "embedding")
    return cluster_rows(
        df,
        "vec_id",
        "embedding",
        lambda unique_df: _cluster_unique_vectors(
            unique_df, threshold, chunk_rows, max_pivots
        ),
    ).drop("variant")


def _cluster_unique_vectors(
    df: DataFrame, threshold: float, chunk_rows: int, max_pivots: int
) -> DataFrame:
    """Implement `cluster_vectors` for rows with unique ids."""
    df = repartition_if_small(df)
    df = df.selectExpr(
        "*", f"if({_IS_VALID_EMBEDDING}, {_EMBEDDING_DIGEST}, NULL) AS digest"
    )
    dedup_aggs = exprs(
        "min(vec_id) AS node", "count(*) AS copies", "first(embedding) AS embedding"
    )
    points_df = materialize(
        df.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
    )
    if not (n_points := points_df.count()):
        return df.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")

    n_pivots = min(-(-2 * n_points // chunk_rows), max_pivots)
    assigned_df = assign_cells(points_df.drop("digest"), threshold, n_pivots)
    tiles = _replicate_to_tiles(assigned_df, chunk_rows).groupBy(
        "host", "chunk", "lane", "width"
    )
    edges_df = materialize(
        tiles.applyInArrow(lambda tile: _search_tile(tile, threshold), _EDGE_SCHEMA)
    )

    link_counts_df = broadcast_if_small(
        edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    nodes_df = lookup_join(points_df.drop("embedding"), link_counts_df, ["node"])
    nodes_df = lookup_join(
        nodes_df, broadcast_if_small(connected_components(edges_df)), ["node"]
    )
    matched_df = materialize(nodes_df.filter("copies > 1 OR n_links > 0"))
    return lookup_join(
        df.drop("embedding"), broadcast_if_small(matched_df), ["digest"]
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
    )


def _replicate_to_tiles(assigned_df: DataFrame, chunk_rows: int) -> DataFrame:
    """Replicate points to (host, chunk, lane) tiles so each pair in a cell is compared in just one.

    A cell's own points form the index side and are hash-partitioned into chunks. All points that
    query the cell, including its own, are hash-partitioned into lanes.
    """
    replicas_df = assigned_df.selectExpr(
        "* EXCEPT (hosts)", "explode(array_append(hosts, cell)) AS host"
    )
    # One row per pivot, so this is small enough to broadcast.
    grid_sizes_df = replicas_df.groupBy("host").agg(
        expr(f"ceil(count_if(host = cell) / {chunk_rows}) AS n_chunks"),
        expr(f"ceil(count(*) / {4 * chunk_rows}) AS n_lanes"),
    )
    chunk_expr = "pmod(xxhash64(node, 1), n_chunks)"
    lane_expr = "pmod(xxhash64(node, 2), n_lanes)"
    role_expr = f"if(host = cell AND c = {chunk_expr}, {_NEIGHBOUR}, {_VISITOR})"
    query_tiles_expr = (
        f"transform(sequence(if(host = cell, {chunk_expr}, 0), n_chunks - 1),"
        f" c -> struct(c AS chunk, {lane_expr} AS lane, {role_expr} AS role))"
    )
    index_tiles_expr = (
        "transform(sequence(0, n_lanes - 1),"
        f" l -> struct({chunk_expr} AS chunk, l AS lane, {_RESIDENT} AS role))"
    )
    return replicas_df.join(broadcast(grid_sizes_df), "host").selectExpr(
        "host",
        f"inline(concat({query_tiles_expr}, if(host = cell, {index_tiles_expr}, array())))",
        "size(embedding) AS width",
        "node",
        "copies",
        "embedding",
    )


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copy_counts, roles = (
        tile[name].to_numpy() for name in ("node", "copies", "role")
    )
    embeddings = tile["embedding"].combine_chunks()
    index_rows = np.flatnonzero(roles == _RESIDENT)
    query_rows = np.flatnonzero(roles != _RESIDENT)
    union_find = UnionFind(nodes)
    n_links = np.zeros(len(tile), np.int64)
    if len(index_rows):
        index_matrix = to_scaled_matrix(embeddings.take(index_rows))
        index_norms = np.linalg.norm(index_matrix, axis=1)
        index_unit_vectors = np.ascontiguousarray(index_matrix.T / index_norms)
        for start in range(0, len(query_rows), _MATMUL_BATCH_ROWS):
            batch_rows = query_rows[start : start + _MATMUL_BATCH_ROWS]
            query_matrix = to_scaled_matrix(embeddings.take(batch_rows))
            query_norms = np.linalg.norm(query_matrix, axis=1)
            # Few queries are close to any indexed vector, so prefilter before computing cosines.
            is_candidate = (query_matrix @ index_unit_vectors).max(axis=1) >= (
                threshold - 1e-9
            ) * query_norms
            batch_rows = batch_rows[is_candidate]
            is_match = (
                query_matrix[is_candidate]
                @ index_matrix.T
                / np.outer(query_norms[is_candidate], index_norms)
                >= threshold
            )
            # Within a chunk, exclude self-matches and count each pair in only one direction.
            is_match &= (roles[batch_rows, None] == _VISITOR) | (
                nodes[batch_rows, None] < nodes[index_rows]
            )
            n_links[batch_rows] += is_match @ copy_counts[index_rows]
            n_links[index_rows] += copy_counts[batch_rows] @ is_match
            union_find.join(batch_rows, index_rows, is_match)
    return pa.table(
        {"node": nodes, "root": union_find.roots, "n_links": n_links}
    ).filter(n_links > 0)
