"""Moving between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Work on text needs some ten times the text's size, so Arrow's batches are cut down to this.
SLICE_BYTES = 2 * 2**20


class RaggedArray(NamedTuple):
    """Lists of differing lengths: list i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Cut the values into consecutive lists of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """A view of a text or binary column as lists of numbers. Null is the empty list."""
        column = column.cast(pa.binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, ((offsets - offsets[0]) // values.itemsize).astype(np.int64))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        """Each list as a view of its own."""
        return np.split(self.values, self.offsets[1:])[:-1]

    def to_binary(self) -> pa.Array:
        """A binary column with the bytes of each list."""
        return to_binary_array(self.values, self.offsets * self.values.itemsize)


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """A binary column that is a view of the data, cut at the offsets."""
    offsets = pa.array(byte_offsets).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Batches, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about `size` bytes of a text or binary column. No row is cut."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        firsts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for first, length in zip(
            firsts, np.diff(firsts, append=len(ends)), strict=True
        ):
            yield batch.slice(first, length)
