"""Exact Jaccard verification for candidate groups of any size, computed in bounded-size tiles."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions import exprs
from comeback.llm.duplicates.components import UnionFind
from comeback.llm.duplicates.shingles import encode_shingles
from comeback.llm.staging import broadcast_if_small, materialize
from comeback.operators.joins import lookup_join

# Every text counts as at least this many bytes, which bounds the number of rows per tile.
MIN_ROW_WEIGHT = 2048
_MATMUL_BATCH_COLUMNS = 4096


def verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    width: int,
    chunk_bytes: int,
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connected components as the similar pairs.

    Large candidate groups are split into chunks, with the leader replicated to each chunk. Texts
    found to be connected to the leader need not be compared with each other, so a group of
    near-duplicates takes linear work. Every remaining pair has a text not connected to the leader
    (`is_stray`) and a probe text (`probes`); the smaller of these two sides is then replicated to
    all chunks.
    """

    def compare_tiles(tiles: DataFrame, *keys: str) -> DataFrame:
        with_text = lookup_join(
            tiles, texts.select("doc_id", "text"), ["doc_id"], "inner"
        )
        schema = (
            with_text.drop("text")
            .selectExpr("*", "doc_id AS root", "visits AS is_stray")
            .schema
        )
        grouped = with_text.groupBy("leader", *keys)
        return materialize(
            grouped.applyInArrow(
                lambda tile: _compare_tile(tile, threshold, width), schema
            )
        )

    weight_expr = f"greatest(octet_length(text), {MIN_ROW_WEIGHT}) / {chunk_bytes}"
    weights = broadcast_if_small(
        texts.selectExpr("doc_id", f"least({weight_expr}, 1) AS weight")
    )
    non_leaders = materialize(
        lookup_join(members.filter("doc_id != leader"), weights, ["doc_id"], "inner")
    )
    chunk_counts = materialize(
        non_leaders.groupBy("leader").agg(expr("ceil(sum(weight)) AS n_chunks"))
    )
    chunked = lookup_join(
        non_leaders, broadcast_if_small(chunk_counts), ["leader"], "inner"
    ).selectExpr("*", "pmod(xxhash64(doc_id), n_chunks) AS chunk")
    explode_chunks = "explode(sequence(0, n_chunks - 1)) AS chunk"
    leaders = chunk_counts.selectExpr(
        "*", "leader AS doc_id", "FALSE AS probes", "0D AS weight", explode_chunks
    )
    intra_chunk = compare_tiles(
        chunked.unionByName(leaders).selectExpr("*", "TRUE AS visits"), "chunk"
    )
    edges = intra_chunk.selectExpr("doc_id AS node", "root")

    multi_chunk_members = intra_chunk.filter("n_chunks > 1 AND doc_id != leader")
    if multi_chunk_members.filter("is_stray").isEmpty():
        return edges
    side_weights = multi_chunk_members.groupBy("leader").agg(
        *exprs(
            "sum(if(is_stray, weight, 0)) AS strays",
            "sum(if(probes, weight, 0)) AS probers",
        )
    )
    plans = materialize(
        side_weights.selectExpr(
            "leader",
            "strays <= probers AS strays_visit",
            "ceil(least(strays, probers)) AS n_lanes",
        ).filter("n_lanes > 0")
    )
    with_plan = lookup_join(
        multi_chunk_members, broadcast_if_small(plans), ["leader"], "inner"
    )
    targets = with_plan.selectExpr(
        "leader",
        "doc_id",
        "chunk",
        "explode(sequence(0, n_lanes - 1)) AS lane",
        "FALSE AS visits",
    )
    queries = with_plan.filter("if(strays_visit, is_stray, probes)").selectExpr(
        "leader",
        "doc_id",
        explode_chunks,
        "pmod(xxhash64(doc_id, 1), n_lanes) lane",
        "TRUE AS visits",
    )
    cross_chunk = compare_tiles(targets.union(queries), "chunk", "lane")
    return edges.union(cross_chunk.selectExpr("doc_id AS node", "root"))


def _compare_tile(tile: pa.Table, threshold: Fraction, width: int) -> pa.Table:
    """Compare the query rows (`visits`) with all rows, using exact shingles rather than hashes."""
    shingle_sets = encode_shingles(tile["text"].combine_chunks(), width)
    ids = tile["doc_id"].to_numpy()
    query_indices = np.flatnonzero(tile["visits"].to_numpy())
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    intersection = _intersection_sizes(shingle_sets, sizes, query_indices)
    union = sizes[query_indices, np.newaxis] + sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    union_find = UnionFind(ids)
    union_find.join(query_indices, np.arange(len(ids)), is_similar)
    is_disconnected = ~np.isin(
        union_find.roots, union_find.roots[ids == tile["leader"][0].as_py()]
    )
    tile = tile.drop_columns("text").append_column("root", pa.array(union_find.roots))
    return tile.append_column("is_stray", pa.array(is_disconnected))


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Count shared shingles by multiplying incidence matrices, skipping those unique to one set."""
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingles = np.concatenate(shingle_sets)
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    rows = rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    counts = np.zeros((len(query_indices), len(shingle_sets)), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _MATMUL_BATCH_COLUMNS):
        incidence = np.zeros(
            (len(shingle_sets), min(_MATMUL_BATCH_COLUMNS, n_columns - start)),
            np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _MATMUL_BATCH_COLUMNS)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence[query_indices] @ incidence.T).astype(np.int64)
    return counts
