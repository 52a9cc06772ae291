"""Training data stored as Arrow blocks for efficient iterative fitting."""

from collections.abc import Callable, Iterable, Iterator
from math import prod
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructType

from comeback.sources.workspace import checkpoint

ROWS_PER_BLOCK = 100_000
# Maximum number of partial sums to collect directly; larger results are reduced by a shuffle first.
# The limit applies per pass, and a fit may run hundreds of passes.
MAX_FETCHED_VALUES = 100_000

_BLOCK_SCHEMA = StructType().add("block", BinaryType())
_SPARSE_ENTRY_SCHEMA = StructType().add("slot", LongType()).add("value", DoubleType())
_KEYED_SUMS_SCHEMA = StructType().add("key", LongType()).add("sums", BinaryType())

Batches = Iterable[pa.RecordBatch]
# Parallel arrays of (indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]


class ArrowBlocks:
    """A DataFrame of serialized Arrow tables, which avoids per-row conversion on every pass.

    Blocks are checkpointed so they survive executor loss. Use the instance as a context manager to
    cache them.
    """

    def __init__(self, blocks_df: DataFrame):
        self._packed = checkpoint(blocks_df)
        self.n_tasks = self._packed.rdd.getNumPartitions()

    @classmethod
    def of(cls, df: DataFrame, group_col: str | None = None) -> Self:
        """Pack rows into blocks without a shuffle.

        Consecutive rows with the same `group_col` value stay in the same block.
        """

        def pack_partition(batches: Batches) -> Batches:
            return map(_serialize_block, _coalesce_batches(batches, group_col))

        return cls(df.mapInArrow(pack_partition, _BLOCK_SCHEMA))

    def __enter__(self) -> Self:
        self._packed.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._packed.unpersist()

    def map(self, func: Callable[[pa.Table], pa.Table]) -> Self:
        """Apply `func` to each block and return the results as new blocks."""

        def map_partition(batches: Batches) -> Batches:
            return (
                _serialize_block(func(block)) for block in _deserialize_blocks(batches)
            )

        return type(self)(self._packed.mapInArrow(map_partition, _BLOCK_SCHEMA))

    def rows(
        self, func: Callable[[pa.Table], pa.RecordBatch], columns: str
    ) -> DataFrame:
        """Apply `func` to each block and return the rows as a DataFrame with schema `columns`."""
        return self._packed.mapInArrow(
            lambda batches: map(func, _deserialize_blocks(batches)), columns
        )

    def can_fetch(self, n_values: int) -> bool:
        """Return whether `n_values` per task can be collected without a shuffle.

        Always true for a single task, where a shuffle would not reduce the result size.
        """
        return self.n_tasks == 1 or self.n_tasks * n_values <= MAX_FETCHED_VALUES

    def task_sums(
        self, func: Callable[[pa.Table], np.ndarray], keys: np.ndarray
    ) -> DataFrame:
        """Sum the per-key arrays from `func` within each partition, serialized as float64 bytes."""

        def sum_partition(batches: Batches) -> Batches:
            total = sum(map(func, _deserialize_blocks(batches)))
            if np.ndim(total):
                yield pa.record_batch(
                    {"key": keys, "sums": [sums.tobytes() for sums in total]}
                )

        return self._packed.mapInArrow(sum_partition, _KEYED_SUMS_SCHEMA)

    def sum(
        self, func: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...] = ()
    ) -> np.ndarray:
        """Sum the fixed-shape arrays from `func` over all blocks, sending only non-zero entries."""

        def to_sparse(block: pa.Table) -> Iterator[SparseVector]:
            values = np.ravel(func(block))
            indices = np.flatnonzero(values != 0)
            yield indices, values[indices]

        size = prod(shape)
        return np.bincount(*self.sum_sparse(to_sparse, size), size).reshape(shape)

    def sum_sparse(
        self, func: Callable[[pa.Table], Iterable[SparseVector]], max_indices: int
    ) -> SparseVector:
        """Sum the sparse vectors from `func`, which use at most `max_indices` distinct indices."""

        def sum_partition(batches: Batches) -> Batches:
            total = np.empty(0, np.int64), np.empty(0)
            for block in _deserialize_blocks(batches):
                total = _sum_sparse([total, *func(block)])
            yield pa.record_batch(list(total), ["slot", "value"])

        sums_df = self._packed.mapInArrow(sum_partition, _SPARSE_ENTRY_SCHEMA)
        if not self.can_fetch(max_indices):
            sums_df = sums_df.groupBy("slot").sum("value")
        return _sum_sparse(
            [[column.to_numpy() for column in sums_df.toArrow().columns]]
        )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a C-contiguous (list length, n_rows) matrix."""
    flat = pc.list_flatten(lists).to_numpy()
    return np.ascontiguousarray(flat.reshape(len(lists), -1).T)


def _sum_sparse(vectors: Iterable[SparseVector]) -> SparseVector:
    indices, values = (
        np.concatenate(column, axis=None) for column in zip(*vectors, strict=True)
    )
    encoded = pc.dictionary_encode(indices)
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), values
    ).astype(float)


def _coalesce_batches(batches: Batches, group_col: str | None) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        boundaries = (
            np.flatnonzero(np.diff(batch[group_col].to_numpy())) + 1
            if group_col
            else [len(batch)]
        )
        if n_rows + len(batch) >= ROWS_PER_BLOCK and len(boundaries):
            yield pa.Table.from_batches([*buffer, batch[: boundaries[-1]]])
            buffer = []
            n_rows = 0
            batch = batch[boundaries[-1] :]
        buffer.append(batch)
        n_rows += len(batch)
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _serialize_block(block: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as writer:
        writer.write_table(block.combine_chunks())
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_blocks(batches: Batches) -> Iterator[pa.Table]:
    for batch in batches:
        for serialized in batch["block"]:
            yield pa.ipc.open_stream(serialized.as_buffer()).read_all()
