"""Conversions between Arrow columns and NumPy matrices, for code that runs on executors."""

import numpy as np
import pyarrow as pa

_PACKED_DTYPE = np.dtype("<f4")


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a read-only matrix. Every list must have `width` elements."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row as float32 bytes. Spark copies binary values in bulk, but lists element by element."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, _PACKED_DTYPE))
    rows = pa.Array.from_buffers(
        pa.binary(_PACKED_DTYPE.itemsize * matrix.shape[1]), len(matrix), [None, buffer]
    )
    return rows.cast(pa.binary())


def from_packed(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack the output of `to_packed` into a read-only matrix with `width` columns."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    rows = packed.cast(pa.binary(_PACKED_DTYPE.itemsize * width))
    values = np.frombuffer(
        rows.buffers()[1],
        _PACKED_DTYPE,
        len(rows) * width,
        rows.offset * rows.type.byte_width,
    )
    return values.reshape(len(rows), width)
