"""Partition vectors into Voronoi cells that can be searched for similar pairs independently.

For unit vectors, a cosine similarity of at least t is a distance of at most r = sqrt(2 - 2t). Each
vector is assigned to the cell of its nearest pivot. For each pair of cells, one acts as the host.
Vectors from the other are replicated to it unless the triangle inequality rules out a match there.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import ArrayType, LongType, StructType

from comeback.llm.arrays import Batches
from comeback.llm.staging import materialize

# Distances derived from dot products are only accurate to about 1e-8, so widen every bound by this.
_DISTANCE_TOLERANCE = 1e-6
_MATMUL_BATCH_ROWS = 512


def to_scaled_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Return a zero-padded float64 matrix, scaling each row by a power of two to avoid overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_width)))
    value_mask = np.arange(matrix.shape[1]) < lengths[:, np.newaxis]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def assign_cells(points_df: DataFrame, threshold: float, n_pivots: int) -> DataFrame:
    """Add each point's `cell` and the `hosts` it is replicated to. Pivots are sampled by hash."""
    pivot_table = (
        points_df.orderBy(xxhash64("node"))
        .limit(n_pivots)
        .select("embedding")
        .toArrow()
    )
    pivots = _normalize_rows(pivot_table["embedding"].combine_chunks())
    search_radius = math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE

    def assign_nearest_pivot(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, distances in _iter_pivot_distances(batches, pivots):
            batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    schema = (
        StructType(points_df.schema.fields[:])
        .add("cell", "long")
        .add("distance", "double")
    )
    assigned_df = materialize(points_df.mapInArrow(assign_nearest_pivot, schema))
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in assigned_df.groupBy("cell").max("distance").collect():
        radii[cell] = radius

    def add_host_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, distances in _iter_pivot_distances(batches, pivots):
            cells = batch["cell"].to_numpy()
            own_distance = batch["distance"].to_numpy()[:, np.newaxis]
            # To have a match in another cell, a point must be within the search radius of both the
            # hyperplane bisecting the two pivots and that cell's bounding ball.
            inter_pivot_distances = _pivot_distances(pivots[cells], pivots)
            near_boundary = (
                distances**2 - own_distance**2
                <= 2 * search_radius * inter_pivot_distances + _DISTANCE_TOLERANCE
            )
            near_ball = distances <= radii + search_radius
            row_indices, hosts = np.nonzero(
                near_boundary & near_ball & _host_mask(cells, len(pivots))
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            yield batch.append_column("hosts", pa.ListArray.from_arrays(offsets, hosts))

    schema = StructType(assigned_df.schema.fields[:]).add(
        "hosts", ArrayType(LongType())
    )
    return materialize(assigned_df.mapInArrow(add_host_cells, schema).drop("distance"))


def _host_mask(cells: np.ndarray, n_cells: int) -> np.ndarray:
    """Return a mask of the cells that act as host for each given cell.

    For any two cells, the lower index is the host if their sum is odd, otherwise the higher.
    """
    own_cells = cells[:, np.newaxis]
    other_cells = np.arange(n_cells)
    return (other_cells != own_cells) & (
        (other_cells < own_cells) == ((other_cells + own_cells) % 2 == 1)
    )


def _iter_pivot_distances(
    batches: Batches, pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    n_dims = pivots.shape[1]
    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
            yield chunk, _pivot_distances(
                _normalize_rows(chunk["embedding"], n_dims)[:, :n_dims], pivots
            )


def _normalize_rows(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    matrix = to_scaled_matrix(vectors, min_width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pivot_distances(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ pivots.T, 0))
